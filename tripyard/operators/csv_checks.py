"""Validation and type inference for raw CSV text before loading.

Inputs have one row per line, with columns ``file_name``, ``line_no`` (0 is the header) and ``line_text``, as stored in
a line archive or returned by ``sources.csv_files.read_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.casts import DECIMAL_PATTERN, cast_sql, quoted, text_literal
from tripyard.functions.names import extract_dataset_name
from tripyard.services import Schema

# Matches one cell and its trailing comma. Possessive quantifiers avoid regex recursion on long quoted values.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Bit flags for cell types, so that the types seen in a column can be combined with a bitwise OR.
_INTEGER, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8


def split_cells(line_col: str) -> Column:
    """Split a CSV line into a variable-length array of cells, removing quoting and preserving whitespace."""
    text = F.col(line_col)
    cells = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_CELL_PATTERN), 1)
    return F.when(text.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(text, ",")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells, and count those cells, per dataset and column.

    Cells are aggregated by file and position before the header join, so the raw lines are never joined or shuffled.
    """
    is_header = F.col("line_no") == 0
    header_df = _explode_cells(lines.filter(is_header)).select(
        "file_name", "position", F.lower("cell").alias("column_name")
    )
    stats_df = (
        _explode_cells(lines.filter(~is_header))
        .filter(F.col("cell") != "")
        .groupBy("file_name", "position")
        .agg(
            F.bit_or(_infer_cell_type()).alias("kinds"), F.count("*").alias("n_values")
        )
    )
    type_mask = F.bit_or("kinds")
    inferred_type = (
        F.when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_DECIMAL, _INTEGER | _DECIMAL), "double")
        .when(type_mask == _TIME, "timestamp")
        .otherwise("string")
    )
    return (
        header_df.join(stats_df, ["file_name", "position"], "left")
        .groupBy(extract_dataset_name("file_name").alias("dataset"), "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.coalesce(F.sum("n_values"), F.lit(0)).alias("n_values"),
        )
    )


def check_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse data lines into typed columns and flag those that would lose data in a permissive load.

    ``reason`` is ``cell_count`` for the wrong number of cells, or else ``bad_time`` or ``bad_number`` for the first
    non-empty cell that parses to null, which ``bad_column`` identifies. Both are null for a valid line.
    """
    data_df = lines.filter((F.col("line_no") > 0) & F.col("line_text").rlike(r"\S"))
    cell_sql = {name: f"get(cells, {position})" for position, name in enumerate(schema)}
    typed_df = data_df.withColumn("cells", split_cells("line_text")).selectExpr(
        "*",
        *(
            f"{_value_sql(cell_sql[name], dtype)} AS {quoted(name)}"
            for name, dtype in schema.items()
        ),
    )
    cast_checks = (
        f"WHEN {quoted(name)} IS NULL AND {cell_sql[name]} != '' THEN {text_literal(name)}"
        for name in schema
    )
    cell_count_ok = F.size("cells") == len(schema)
    timestamp_cols = [
        name for name, dtype in schema.items() if dtype == "timestamp_ntz"
    ]
    reason = (
        F.when(~cell_count_ok, "cell_count")
        .when(F.col("bad_column").isin(timestamp_cols), "bad_time")
        .when(F.col("bad_column").isNotNull(), "bad_number")
    )
    flagged_df = typed_df.withColumn(
        "bad_column", F.when(cell_count_ok, F.expr(f"CASE {' '.join(cast_checks)} END"))
    )
    return flagged_df.withColumn("reason", reason).drop("cells")


def _value_sql(cell: str, dtype: str) -> str:
    return (
        f"nullif({cell}, '')" if dtype == "string" else cast_sql(cell, "string", dtype)
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)


def _explode_cells(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per cell.

    Every line has at least one cell. The outer explode only stops Spark from splitting each line a second time to
    check for an empty array.
    """
    cells_df = lines.select("file_name", split_cells("line_text").alias("cells"))
    return cells_df.select(
        "file_name", F.posexplode_outer("cells").alias("position", "cell")
    )


def _infer_cell_type() -> Column:
    cell = F.col("cell")
    return (
        F.when(
            cell.rlike("^[+-]?[0-9]+$") & cell.try_cast("bigint").isNotNull(), _INTEGER
        )
        .when(cell.rlike(f"^{DECIMAL_PATTERN}$"), _DECIMAL)
        .when(F.expr(cast_sql("cell", "string", "timestamp_ntz")).isNotNull(), _TIME)
        .otherwise(_TEXT)
    )
