"""Schema enforcement and schema drift handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tripyard.functions.casts import FLOAT_TYPES, INTEGER_TYPES, cast_sql, quoted
from tripyard.services import Schema, Service

_TIME_TYPES = frozenset({"date", "timestamp", "timestamp_ntz"})


def conform_sql(source: Schema, target: Schema) -> list[str]:
    """Build the SQL select expressions that convert the ``source`` schema to ``target``. See ``conform``."""
    source_names = {name.lower(): name for name in source}

    def build_cast(name: str, dtype: str) -> str:
        match = source_names.get(name.lower())
        return (
            f"CAST(NULL AS {dtype})"
            if match is None
            else cast_sql(quoted(match), source[match], dtype)
        )

    return [
        f"{build_cast(name, dtype)} AS {quoted(name)}" for name, dtype in target.items()
    ]


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly, without dropping rows.

    Names match case-insensitively; missing columns are filled with null and extra columns are dropped. NaN,
    unparsable strings, and fractional or overflowing values in an integer column become null.
    """
    return df.selectExpr(*conform_sql(dict(df.dtypes), schema))


def retype(df: DataFrame, types: Schema) -> DataFrame:
    """Cast the columns in ``types`` using ``conform``, retaining all columns with their names and order."""
    target_types = {name.lower(): dtype for name, dtype in types.items()}
    return conform(
        df, {name: target_types.get(name.lower(), dtype) for name, dtype in df.dtypes}
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column, so that missing values have a single representation."""
    return retype(df, {})


def parse_trip_times(trips: DataFrame, service: Service | None) -> DataFrame:
    """Cast the service's pickup and drop-off columns to ``timestamp_ntz``. Without a service, types are unchanged."""
    return retype(
        trips,
        (
            dict.fromkeys((service.pickup, service.dropoff), "timestamp_ntz")
            if service
            else {}
        ),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_schema_drift(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different columns and types by conforming them to their ``widest_schema``."""
    schema = widest_schema(dict(df.dtypes) for df in dfs)
    return union_all(conform(df, schema) for df in dfs)


def widest_schema(schemas: Iterable[Schema]) -> Schema:
    """Merge schemas, lowercasing column names and widening conflicting types. ``dataset`` is placed last."""
    dtypes: dict[str, set[str]] = {}
    for schema in schemas:
        for name, dtype in schema.items():
            dtypes.setdefault(name.lower(), set()).add(dtype)
    return {
        name: _widest_type(dtypes[name])
        for name in sorted(dtypes, key=lambda name: name == "dataset")
    }


def _widest_type(dtypes: set[str]) -> str:
    dtypes = dtypes - {"void"}
    if len(dtypes) <= 1:
        return next(iter(dtypes), "string")
    if dtypes <= INTEGER_TYPES:
        return "bigint" if "bigint" in dtypes else "int"
    if dtypes <= INTEGER_TYPES | FLOAT_TYPES:
        return "double"
    return "timestamp_ntz" if dtypes <= _TIME_TYPES else "string"
