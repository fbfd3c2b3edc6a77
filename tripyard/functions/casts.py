"""Lenient casts that return null for NaN and for values that do not fit the target type.

Casts are built as SQL strings rather than Columns so that catalog views can reuse the same expressions. Results do not
depend on ANSI mode or the session time zone.
"""

from __future__ import annotations

from tripyard.services import Schema

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

FLOAT_TYPES = frozenset({"float", "double"})
INTEGER_TYPES = frozenset({"tinyint", "smallint", "int", "bigint"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def cast_sql(expr: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts ``expr`` from ``source_type`` to ``target_type``."""
    if source_type == "string":
        return _parse_sql(expr, target_type)
    if source_type in FLOAT_TYPES:
        expr = f"nanvl({expr}, CAST(NULL AS {source_type}))"
    if source_type == target_type:
        return expr
    if target_type in INTEGER_TYPES and (
        source_type in FLOAT_TYPES or source_type.startswith("decimal")
    ):
        return _integer_cast_sql(expr, target_type)
    return f"try_cast({expr} AS {target_type})"


def _integer_cast_sql(expr: str, target_type: str) -> str:
    return f"CASE WHEN {expr} % 1 = 0 THEN try_cast({expr} AS {target_type}) END"


def _parse_sql(expr: str, target_type: str) -> str:
    """Build SQL that validates and casts a string, since Spark's casts also accept ``5d``, ``inf`` or a bare year."""
    if target_type == "string":
        return expr
    if target_type == "timestamp_ntz":
        return f"CASE WHEN {expr} RLIKE r'^{TIME_PATTERN}$' THEN try_cast({expr} AS timestamp_ntz) END"
    if target_type not in FLOAT_TYPES | INTEGER_TYPES:
        return f"try_cast({expr} AS {target_type})"
    if target_type in FLOAT_TYPES:
        cast_expr = f"try_cast({expr} AS {target_type})"
    else:
        # A double represents every 32-bit integer exactly, but can lose precision for 64-bit integers.
        intermediate_type = "decimal(38, 18)" if target_type == "bigint" else "double"
        cast_expr = _integer_cast_sql(
            f"try_cast({expr} AS {intermediate_type})", target_type
        )
    return rf"CASE WHEN {expr} RLIKE r'^\s*{DECIMAL_PATTERN}\s*$' THEN {cast_expr} END"
