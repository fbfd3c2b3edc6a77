"""Jobs that enrich trips with pickup and dropoff zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.spread import file_count
from tripyard.operators.zones import enrich_trips, zone_names
from tripyard.services import GREEN, Service
from tripyard.sources.deliveries import read_lookup_table, read_trips
from tripyard.sources.warehouse import Table

DEFAULT_FILES = 4


def enrich_to_parquet(
    spark: SparkSession,
    source_pattern: str,
    zones_path: str,
    output_path: str,
    service: Service = GREEN,
    n_files: int = DEFAULT_FILES,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write each trip's zone names and distance to evenly sized Parquet files and return the written data.

    Fails if ``output_path`` exists. Each file is written by a single task, so set ``rows_per_file`` for large inputs
    to increase the file count as needed.
    """
    trips_df = read_trips(spark, source_pattern, service.csv_schema)
    enriched_df = enrich_trips(
        trips_df, zone_names(read_lookup_table(spark, zones_path)), service
    ).drop("pickup_date", "dropoff_date")
    n_rows = trips_df.count() if rows_per_file else 0
    enriched_df.repartition(file_count(n_rows, n_files, rows_per_file)).write.parquet(
        output_path
    )
    return spark.read.schema(enriched_df.schema).parquet(output_path)


def enrich_to_table(
    spark: SparkSession,
    source_pattern: str,
    zones_path: str,
    table: Table,
    service: Service = GREEN,
) -> Table:
    """Save each trip's dates, zone names and distance as a new table. Fails if ``table`` exists."""
    trips_df = read_trips(spark, source_pattern, service.csv_schema)
    return table.create(
        enrich_trips(
            trips_df, zone_names(read_lookup_table(spark, zones_path)), service
        )
    )
