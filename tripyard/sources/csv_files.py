"""Readers and writers for plain or gzipped CSV files.

Declared columns are read as strings and then cast. Spark's typed CSV reader would parse ``1.0`` in an integer
column as null, and some monthly files use that format throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.datasets import observe_dataset_counts
from tripyard.functions.casts import to_ddl
from tripyard.functions.names import extract_dataset_name, source_file_name
from tripyard.operators.conform import retype
from tripyard.services import Schema
from tripyard.session import many_folders_settings
from tripyard.sources.positions import with_positions
from tripyard.workspace import Workspace

DIALECT = {"quote": '"', "escape": '"'}
"""Fields may be enclosed in double quotes; embedded quotes are escaped by doubling."""

_LOSSLESS = {
    **DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def text_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares all ``columns`` as strings."""
    return to_ddl(dict.fromkeys(columns, "string"))


def with_origin(scan: DataFrame) -> DataFrame:
    """Add the source ``file_name`` column and derive ``dataset`` from it, unless that column already exists."""
    df = scan.withColumn("file_name", source_file_name())
    return (
        df
        if "dataset" in scan.columns
        else df.withColumn("dataset", extract_dataset_name("file_name"))
    )


def read_as_strings(
    spark: SparkSession, paths: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Read CSV files with headers into string ``columns``, adding ``file_name`` and ``dataset``.

    Fields are mapped by position. Blank lines and extra fields are skipped; missing and empty fields become null.
    """
    with many_folders_settings(spark):
        return with_origin(
            spark.read.csv(list(paths), text_schema(columns), header=True, **DIALECT)
        )


def read_with_schema(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read files with ``read_as_strings`` and cast to ``schema``. Values that cannot be cast become null."""
    return retype(read_as_strings(spark, paths, schema), schema)


def read_text(
    spark: SparkSession, paths: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read CSV files as string columns, taking the column names from the header.

    ``multiline`` allows line breaks in quoted fields but makes files unsplittable; disable it for large files.
    """
    with many_folders_settings(spark):
        return spark.read.csv(list(paths), header=True, multiLine=multiline, **DIALECT)


def read_inferred(
    spark: SparkSession, paths: Sequence[str], parse_times: bool = False
) -> DataFrame:
    """Read CSV files with a schema inferred from all their values, which requires an extra pass over the data."""
    with many_folders_settings(spark):
        inferred_df = spark.read.csv(
            list(paths), header=True, inferSchema=True, **DIALECT
        )
        overrides = (
            {"timestamp": "timestamp_ntz"}
            if parse_times
            else dict.fromkeys(("timestamp", "date"), "string")
        )
        schema = {
            name: overrides.get(dtype, dtype) for name, dtype in inferred_df.dtypes
        }
        return spark.read.csv(list(paths), to_ddl(schema), header=True, **DIALECT)


def read_lines(
    spark: SparkSession, paths: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Read all lines, including blank ones, as ``file_name``, ``line_no`` and ``line_text``. The header is line 0."""
    with many_folders_settings(spark):
        scan = spark.read.text(list(paths))
    lines = scan.select(
        source_file_name().alias("file_name"), F.col("value").alias("line_text")
    )
    return with_positions(lines, "line_no", workspace, has_headers=True).select(
        "file_name", "line_no", "line_text"
    )


def text_to_parquet(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = True
) -> DataFrame:
    """Convert CSV to Parquet with string columns and read it back. Fails if ``output_path`` exists."""
    df = read_text(spark, [input_path], multiline)
    df.write.parquet(output_path)
    return spark.read.schema(df.schema).parquet(output_path)


def export_csv(
    df: DataFrame, path: str, header: bool = True, mode: str = "error"
) -> None:
    """Write a CSV directory for ``read_export``, preserving microseconds and leading and trailing whitespace."""
    df.write.options(**_LOSSLESS).csv(path, mode, header=header)


def read_export(
    spark: SparkSession, path: str, schema: Schema, header: bool = True
) -> DataFrame:
    """Read ``export_csv`` output written with the same ``header``. Lossless, except that empty strings become null.

    Strings may contain line breaks, so files are not split; each is written and read by a single task.
    """
    return spark.read.options(**_LOSSLESS).csv(
        path, to_ddl(schema), header=header, multiLine=True
    )


def export_months(
    trips: DataFrame, columns: Iterable[str], path: str, header: bool = True
) -> Observation:
    """Export ``columns``, in the given order, as CSV partitioned by ``dataset``. ``path`` must not exist.

    Rows are counted during the write. Pass the observation to ``count_rows_by_dataset`` to avoid parsing the export.
    """
    observation = Observation()
    with many_folders_settings(trips.sparkSession):
        writer = observe_dataset_counts(
            trips.select(*columns, "dataset"), observation
        ).write.partitionBy("dataset")
        writer.options(**_LOSSLESS).csv(path, header=header)
    return observation


def read_exported_months(
    spark: SparkSession, path: str, schema: Schema, header: bool = True
) -> DataFrame:
    """Read ``export_months`` output with the declared ``schema``, preserving integers formatted as ``1.0``."""
    intermediate_types = {"int": "double", "bigint": "string"}
    read_schema = {
        name: intermediate_types.get(dtype, dtype) for name, dtype in schema.items()
    }
    with many_folders_settings(spark):
        return retype(
            read_export(spark, path, {**read_schema, "dataset": "string"}, header),
            schema,
        )
