"""Stage trips as evenly sized Parquet files conformed to their declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import count_rows_by_dataset
from tripyard.functions.casts import to_ddl
from tripyard.operators.conform import conform
from tripyard.operators.spread import repartition_round_robin, repartition_gzip_files
from tripyard.operators.time_parsing import TimeParser
from tripyard.services import Schema, Service
from tripyard.session import many_folders_settings
from tripyard.sources.csv_files import read_as_strings
from tripyard.sources.deliveries import find_deliveries

# Files per staged month, by service.
DEFAULT_FILES = {"green": 4, "yellow": 8, "fhv": 12, "fhvhv": 12}


def stage_trips(
    trips: DataFrame,
    service: Service,
    output: str,
    files: int | None = None,
    rows_per_file: int | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stage ``trips`` with the service's declared schema and return the staged data.

    If the result of ``count_rows_by_dataset`` is already available, pass it as ``sizes`` to avoid an extra scan.
    """
    return stage(
        trips,
        service.schema,
        output,
        files or DEFAULT_FILES[service.name],
        rows_per_file,
        sizes,
    )


def stage_csv(
    spark: SparkSession,
    pattern: str,
    service: Service,
    output: str,
    files: int | None = None,
    rows_per_file: int | None = None,
    any_time_format: bool = False,
) -> DataFrame:
    """Stage the CSV deliveries matching ``pattern`` with the service's CSV schema and return the staged data.

    Rows are counted before casting. Large gzip files are repartitioned so that casting does not run in a single task.
    """
    time_parser = TimeParser(service, any_time_format)
    raw_df = read_as_strings(
        spark, find_deliveries(spark, pattern), service.csv_schema
    ).drop("file_name")
    trips = time_parser.apply(repartition_gzip_files(raw_df))
    sizes = count_rows_by_dataset(raw_df)
    staged_df = stage(
        trips,
        service.csv_schema,
        output,
        files or DEFAULT_FILES[service.name],
        rows_per_file,
        sizes,
    )
    # On empty input, Spark optimizes away the parser's metrics along with the rest of the plan.
    if not staged_df.isEmpty():
        time_parser.report()
    return staged_df


def stage(
    trips: DataFrame,
    schema: Schema,
    output: str,
    files: int,
    rows_per_file: int | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write each dataset to its own partition of ``files`` evenly sized files. Fails if ``output`` already exists.

    Each file is written by one task, so large runs should set ``rows_per_file`` to split big months into more files.
    """
    spark = trips.sparkSession
    staged_schema = {**schema, "dataset": "string"}
    repartition_round_robin(
        conform(trips, staged_schema), files, rows_per_file, sizes
    ).write.partitionBy("dataset").parquet(output)
    with many_folders_settings(spark):
        return spark.read.schema(to_ddl(staged_schema)).parquet(output)
