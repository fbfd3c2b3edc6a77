"""Readers for deliveries in a landing directory, with the format detected from the file extension.

A delivery is a file such as ``green_tripdata_2019-01.csv.gz``, or a directory of that name containing ``part-*`` files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.casts import to_ddl
from tripyard.operators.conform import union_with_schema_drift
from tripyard.services import Schema
from tripyard.session import create_local_df
from tripyard.sources.csv_files import read_with_schema, read_text, with_origin
from tripyard.sources.parquet_files import scans_by_schema
from tripyard.sources.storage import Storage, base_name


def detect_format(name: str) -> str:
    """Return ``csv`` for names ending in ``.csv`` or ``.csv.gz``, otherwise ``parquet``."""
    return "csv" if name.rstrip("/").endswith((".csv", ".csv.gz")) else "parquet"


def find_deliveries(spark: SparkSession, pattern: str) -> list[str]:
    """List the deliveries matching a path or glob pattern. Raise ``FileNotFoundError`` if there are none."""
    paths = Storage(spark, pattern).glob(pattern)
    if not paths:
        raise FileNotFoundError(pattern)
    return paths


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], csv_schema: Schema
) -> DataFrame:
    """Union CSV and Parquet deliveries using their widest schema, adding source columns and converting NaN to null."""
    csv_paths = [path for path in paths if detect_format(path) == "csv"]
    scans = [read_with_schema(spark, csv_paths, csv_schema)] if csv_paths else []
    parquet_paths = (path for path in paths if detect_format(path) == "parquet")
    scans += map(with_origin, scans_by_schema(spark, parquet_paths))
    fallback_schema = {**csv_schema, "file_name": "string", "dataset": "string"}
    return union_with_schema_drift(
        scans or [create_local_df(spark, [], to_ddl(fallback_schema))]
    )


def read_trips(spark: SparkSession, pattern: str, csv_schema: Schema) -> DataFrame:
    """Read trips from all deliveries matching ``pattern``, adding a ``dataset`` column and converting NaN to null."""
    return read_deliveries(spark, find_deliveries(spark, pattern), csv_schema).drop(
        "file_name"
    )


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup table, such as the zones, from Parquet or from CSV with a header."""
    return (
        read_text(spark, [path])
        if detect_format(path) == "csv"
        else spark.read.parquet(path)
    )


def delivery_sizes(
    spark: SparkSession, landing_dir: str, csv_schema: Schema
) -> DataFrame:
    """Return the format, row count and total distance of each delivery in ``landing_dir``, including empty ones."""
    paths = Storage(spark, landing_dir).glob(f"{landing_dir}/*")
    trips = read_deliveries(spark, paths, csv_schema)
    stats = trips.groupBy("file_name").agg(
        F.count("*").alias("n_rows"), F.sum("trip_distance").alias("total_distance")
    )
    file_formats = [(base_name(path), detect_format(path)) for path in paths]
    files_df = create_local_df(
        spark, file_formats, "file_name string, file_format string"
    )
    return files_df.join(stats, "file_name", "left").na.fill(0, ["n_rows"])
