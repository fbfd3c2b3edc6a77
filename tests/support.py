"""Shared test helpers."""

from __future__ import annotations

import gzip
import math
import os
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "yellow_trips",
    "green_trips",
    "green_reissues",
    "fhv_trips",
    "fhvhv_trips",
    "csv_lines",
    "zone_lookup",
)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def data_dir(name: str) -> str:
    """Return the path of a shared test dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(tables_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by value."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values, then by rounded floats, so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if value is None or isinstance(value, float) else repr(value)
            for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing doubles with a 1e-9 tolerance."""
    actual_rows = collect_sorted(df)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result for ``sql``."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a text file, gzip-compressed if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def parquet_row_counts(directory: Path | str) -> dict[str, int]:
    """Return the row count of each Parquet file under ``directory``, keyed by relative path."""
    root = Path(str(directory).removeprefix("file:"))
    files = sorted(path for path in root.rglob("*.parquet") if path.is_file())
    return {
        str(path.relative_to(root)): pq.read_metadata(path).num_rows for path in files
    }


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, (int, float)):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
