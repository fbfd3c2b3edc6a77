"""Plans that run a streaming job until all available input is processed, then return its output.

Trips are replayed as monthly files over several micro-batches, so that later batches run against existing state.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tripyard.models.store import ModelStore
from tripyard.models.tips import fit_on_all_trips
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import load_zones, restore_landing
from tripyard.plans.tips import MODEL_NAME
from tripyard.services import FHV, FHVHV, GREEN, YELLOW
from tripyard.sources.landing import replay_parquet_months, restore_parquet_months
from tripyard.sources.storage import Storage
from tripyard.sources.tables import load_table
from tripyard.streaming import trip_streams
from tripyard.streaming.arrivals import watch_csv, watch_parquet
from tripyard.streaming.sinks import StreamRun, await_queries
from tripyard.workspace import Workspace

BATCHES = 3


def stream_clean_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream green CSV files into the lake, cleaning each file as it arrives."""
    workspace = Workspace(spark)
    lake = workspace.lake()
    landing_dir = restore_landing(spark, data_dir, workspace, "green_tripdata_")
    trips = watch_csv(
        spark, landing_dir, GREEN, _files_per_batch(spark, f"{landing_dir}/*")
    )
    await_queries(trip_streams.clean_into_lake(trips, lake, _run(workspace)))
    return lake.read(schema=GREEN.csv_schema)


STREAM_CLEAN_CSV_TO_LAKE_SQL = f"""
    SELECT * EXCLUDE (file_name, line_no) FROM {sql.csv_rows("green_tripdata_", GREEN.csv_schema)}
    WHERE passenger_count IS DISTINCT FROM 0
"""


def stream_enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream high-volume trips into a table, enriching them with dates and zone names."""
    workspace = Workspace(spark)
    table = workspace.table("fhvhv_enriched")
    trips = _open_trip_stream(spark, data_dir, workspace, "fhvhv_trips")
    await_queries(
        trip_streams.append_enriched(
            trips, FHVHV, load_zones(spark, data_dir), table, _run(workspace)
        )
    )
    return table.read()


STREAM_ENRICH_ZONES_SQL = f"""
    SELECT pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
           pu.zone_name AS puzone, dr.zone_name AS dozone, trip_miles
    FROM {sql.FHVHV_ROWS} {sql.ZONE_JOINS}
"""


def stream_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running for-hire trip counts per pickup day and return the final counts."""
    workspace = Workspace(spark)
    table = workspace.table("fhv_daily_counts")
    trips = _open_trip_stream(spark, data_dir, workspace, "fhv_trips")
    await_queries(trip_streams.keep_daily_counts(trips, FHV, table, _run(workspace)))
    return table.read()


STREAM_DAILY_TRIP_COUNTS_SQL = """
    SELECT pickup_datetime::DATE::TIMESTAMP AS pickup_day, count(*) AS n_trips FROM fhv_trips GROUP BY ALL
"""


def stream_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly revenue report from a stream of yellow trips and return the final report."""
    workspace = Workspace(spark)
    table = workspace.table("yellow_revenue")
    trips = _open_trip_stream(spark, data_dir, workspace, "yellow_trips")
    await_queries(
        trip_streams.keep_monthly_revenue(trips, YELLOW, table, _run(workspace))
    )
    return table.read()


STREAM_MONTHLY_ZONE_REVENUE_SQL = sql.revenue_report(sql.YELLOW_ROWS, YELLOW.pickup)


def stream_hourly_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time high-volume trips per hour and pickup location, resuming the stream as each month arrives."""
    workspace = Workspace(spark)
    table = workspace.table("fhvhv_hourly_counts")
    quarantine_table = workspace.table("fhvhv_set_aside")
    source_trips = load_table(spark, data_dir, "fhvhv_trips")
    landing_dir = workspace.path("landing")
    trips = watch_parquet(
        spark, f"{landing_dir}/*.parquet", dict(source_trips.drop("dataset").dtypes)
    )

    def run_stream() -> None:
        await_queries(
            trip_streams.maintain_hourly_counts(
                trips, FHVHV, table, quarantine_table, _run(workspace)
            )
        )

    for _ in replay_parquet_months(source_trips, landing_dir):
        run_stream()
    if not table.exists():
        # Even with no input files, the stream must run once to create the tables.
        run_stream()
    return table.read()


STREAM_HOURLY_ZONE_TRIPS_SQL = """
    SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pulocationid, count(*) AS n_trips
    FROM fhvhv_trips WHERE strftime(pickup_datetime, '%Y-%m') = dataset[-7:] GROUP BY ALL
"""


def stream_append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream green trips into a table, deduplicating within and across micro-batches."""
    workspace = Workspace(spark)
    table = workspace.table("green_distinct")
    trips = _open_trip_stream(spark, data_dir, workspace, "green_trips")
    await_queries(trip_streams.append_new_trips(trips, GREEN, table, _run(workspace)))
    return table.read()


STREAM_APPEND_NEW_TRIPS_SQL = (
    f"SELECT DISTINCT * EXCLUDE (dataset) FROM {sql.GREEN_ROWS}"
)


def stream_tip_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream green trips into a table, scoring them with a saved model trained on yellow trips."""
    workspace = Workspace(spark)
    store = ModelStore(spark, workspace.path("models"))
    store.save(
        MODEL_NAME, fit_on_all_trips(load_table(spark, data_dir, "yellow_trips"))
    )
    table = workspace.table("green_scored")
    trips = _open_trip_stream(spark, data_dir, workspace, "green_trips")
    await_queries(
        trip_streams.append_predicted_tips(
            trips, GREEN, store, MODEL_NAME, table, _run(workspace)
        )
    )
    return table.read()


def _open_trip_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace, name: str
) -> DataFrame:
    source_trips = load_table(spark, data_dir, name)
    landing_dir = workspace.path("landing")
    restore_parquet_months(source_trips, landing_dir)
    schema = dict(source_trips.drop("dataset").dtypes)
    return watch_parquet(
        spark,
        f"{landing_dir}/*.parquet",
        schema,
        _files_per_batch(spark, f"{landing_dir}/*.parquet/*"),
    )


def _files_per_batch(spark: SparkSession, pattern: str) -> int:
    return max(1, math.ceil(len(Storage(spark, pattern).glob(pattern)) / BATCHES))


def _run(workspace: Workspace) -> StreamRun:
    return StreamRun(workspace.path("checkpoint"))
