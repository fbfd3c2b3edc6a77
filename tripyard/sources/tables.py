"""Load tables from a data directory with one ``<name>.parquet`` per table.

The tables are ``<service>_trips`` for each service, ``green_reissues``, ``zone_lookup`` and the line archive
``csv_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.logic import any_of
from tripyard.services import SERVICES
from tripyard.session import run_in_parallel


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def load_trips(
    spark: SparkSession, data_dir: str, services: Sequence[str] = tuple(SERVICES)
) -> dict[str, DataFrame]:
    """Load each service's trip table, keyed by service name."""
    tables = run_in_parallel(
        spark, lambda service: load_table(spark, data_dir, f"{service}_trips"), services
    )
    return dict(zip(services, tables))


def load_lines(spark: SparkSession, data_dir: str, *prefixes: str) -> DataFrame:
    """Load all lines of the archived CSV files whose names start with one of ``prefixes``."""
    return load_table(spark, data_dir, "csv_lines").filter(
        any_of(map(F.col("file_name").startswith, prefixes))
    )
