"""Plans that enrich trips with zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs.enrichment import enrich_to_parquet, enrich_to_table
from tripyard.jobs.warehouse_loads import build_all_services_table
from tripyard.operators.conform import without_nan
from tripyard.operators.lookup import fits_broadcast
from tripyard.operators.sql import run_sql
from tripyard.operators.zones import (
    largest_tips_from,
    pickup_zone_counts,
    route_totals,
    top_pickup_zones_per_month,
)
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import load_zones
from tripyard.services import YELLOW
from tripyard.sources.tables import load_table, load_trips, table_path
from tripyard.workspace import Workspace

ZONE_NAMES_QUERY = """
    SELECT pickup.zone_name AS puzone, dropoff.zone_name AS dozone, trips.trip_distance
    FROM trips
    LEFT JOIN zones AS pickup ON try_cast(pickup.locationid AS bigint) = trips.pulocationid
    LEFT JOIN zones AS dropoff ON try_cast(dropoff.locationid AS bigint) = trips.dolocationid
"""


def enrich_zones_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pickup and dropoff zone names to green trips, write four evenly sized Parquet files and read them back."""
    trips_path = table_path(data_dir, "green_trips")
    zones_path = table_path(data_dir, "zone_lookup")
    return enrich_to_parquet(
        spark, trips_path, zones_path, Workspace(spark).path("enriched")
    )


ENRICH_ZONES_TO_PARQUET_SQL = f"""
    SELECT pu.zone_name AS puzone, dr.zone_name AS dozone, trip_distance FROM {sql.GREEN_ROWS} {sql.ZONE_JOINS}
"""


def enrich_zones_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dates and zone names to all green trips, save them as a warehouse table and read it back."""
    trips_path = table_path(data_dir, "green_trips")
    zones_path = table_path(data_dir, "zone_lookup")
    return enrich_to_table(
        spark, trips_path, zones_path, Workspace(spark).table("green_enriched")
    ).read()


ENRICH_ZONES_TO_TABLE_SQL = f"""
    SELECT lpep_pickup_datetime::DATE AS pickup_date, lpep_dropoff_datetime::DATE AS dropoff_date,
           pu.zone_name AS puzone, dr.zone_name AS dozone, trip_distance
    FROM {sql.GREEN_ROWS} {sql.ZONE_JOINS}
"""


def all_services_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one warehouse table for cross-service queries, with standardized timestamp columns and zone names."""
    table = Workspace(spark).table("all_trips")
    return build_all_services_table(
        load_trips(spark, data_dir), load_zones(spark, data_dir), table
    ).read()


ALL_SERVICES_TRIP_TABLE_SQL = f"""
    SELECT service, dataset, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
           pu.zone_name AS puzone, dr.zone_name AS dozone, trip_distance
    FROM {sql.ALL_TRIPS} {sql.ZONE_JOINS}
"""


def zone_names_by_sql(
    spark: SparkSession, data_dir: str, text: str = ZONE_NAMES_QUERY
) -> DataFrame:
    """Run the SQL ``text`` against yellow ``trips`` and ``zones``. The default query looks up both zone names."""
    zones = load_table(spark, data_dir, "zone_lookup")
    trips = without_nan(load_table(spark, data_dir, "yellow_trips"))
    return run_sql(
        spark,
        text,
        {
            "trips": trips,
            "zones": F.broadcast(zones) if fits_broadcast(zones) else zones,
        },
    )


ZONE_NAMES_BY_SQL_SQL = f"""
    SELECT pu.zone_name AS puzone, dr.zone_name AS dozone, trip_distance FROM {sql.YELLOW_ROWS} {sql.ZONE_JOINS}
"""


def zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-volume for-hire trips per pickup zone, sorted by descending count."""
    counts = pickup_zone_counts(
        load_table(spark, data_dir, "fhvhv_trips"), load_zones(spark, data_dir)
    )
    return counts.orderBy(F.desc("n_trips"), F.asc_nulls_last("zone_name"))


ZONE_TRIP_COUNTS_SQL = f"""
    SELECT zone_name, count(pulocationid) AS n_trips FROM fhvhv_trips LEFT JOIN {sql.ZONES} ON id = pulocationid
    GROUP BY ALL ORDER BY n_trips DESC
"""


def largest_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff zone of the green trip from Astoria with the largest tip."""
    return largest_tips_from(
        load_table(spark, data_dir, "green_trips"),
        load_zones(spark, data_dir),
        "Astoria",
    )


LARGEST_TIP_DROPOFF_ZONE_SQL = f"""
    SELECT dr.zone_name AS dropoff_zone, tip_amount AS largest_tip FROM {sql.GREEN_ROWS} {sql.ZONE_JOINS}
    WHERE pu.zone_name = 'Astoria' AND dr.id IS NOT NULL AND tip_amount IS NOT NULL
    ORDER BY largest_tip DESC, dropoff_zone NULLS LAST LIMIT 1
"""


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trip count, average distance and total amount for each pickup and dropoff zone pair."""
    return route_totals(
        load_table(spark, data_dir, "yellow_trips"), load_zones(spark, data_dir)
    )


ROUTE_SUMMARY_SQL = f"""
    SELECT pu.zone_name AS puzone, dr.zone_name AS dozone, count(*) AS n_trips,
           avg(trip_distance) AS avg_distance, sum(total_amount) AS total_amount
    FROM {sql.YELLOW_ROWS} {sql.ZONE_JOINS} GROUP BY ALL
"""


def top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by yellow trip count for each month."""
    trips = load_table(spark, data_dir, "yellow_trips")
    return top_pickup_zones_per_month(
        trips, load_zones(spark, data_dir), YELLOW.pickup, top=3
    )


TOP_ZONES_PER_MONTH_SQL = f"""
    SELECT pickup_month,
           (row_number() OVER (PARTITION BY pickup_month ORDER BY n_trips DESC, zone_name))::INT AS zone_rank,
           zone_name, n_trips
    FROM (
        SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, zone_name, count(*) AS n_trips
        FROM yellow_trips JOIN {sql.ZONES} ON id = pulocationid
        WHERE tpep_pickup_datetime IS NOT NULL AND zone_name IS NOT NULL GROUP BY ALL
    )
    QUALIFY zone_rank <= 3
"""
