"""Plans that stage trips with their declared schemas and build reports from files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import count_rows_by_dataset
from tripyard.jobs.revenue_reports import write_service_revenue
from tripyard.jobs.staging import stage_csv, stage_trips
from tripyard.operators.counts import delivery_summary
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import load_zones, restore_landing
from tripyard.services import FHVHV, GREEN, YELLOW, Service
from tripyard.session import run_in_parallel
from tripyard.sources.csv_files import export_months, read_exported_months
from tripyard.sources.tables import load_table, table_path
from tripyard.workspace import Workspace


def stage_green_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage green trips with the declared schema in four evenly sized files per month, and read them back."""
    return stage_trips(
        load_table(spark, data_dir, "green_trips"),
        GREEN,
        Workspace(spark).path("staged"),
    )


STAGE_GREEN_TYPED_SQL = (
    f"SELECT {sql.declared_columns(GREEN.schema)}, dataset FROM {sql.GREEN_ROWS}"
)


def stage_yellow_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage yellow trips with the declared schema in eight evenly sized files per month, and read them back."""
    return stage_trips(
        load_table(spark, data_dir, "yellow_trips"),
        YELLOW,
        Workspace(spark).path("staged"),
    )


STAGE_YELLOW_TYPED_SQL = (
    f"SELECT {sql.declared_columns(YELLOW.schema)}, dataset FROM {sql.YELLOW_ROWS}"
)


def stage_fhvhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage high-volume trips with the declared schema in twelve evenly sized files per month, and read them back."""
    return stage_trips(
        load_table(spark, data_dir, "fhvhv_trips"),
        FHVHV,
        Workspace(spark).path("staged"),
    )


STAGE_FHVHV_TRIPS_SQL = f"SELECT * FROM {sql.FHVHV_ROWS}"


def export_then_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly CSV files (green with headers, yellow without), stage them, and return the staged trips."""
    workspace = Workspace(spark)

    def export_and_stage_service(service: Service) -> DataFrame:
        export_dir = workspace.path(f"{service.name}_export")
        header = service is GREEN
        counts = export_months(
            load_table(spark, data_dir, f"{service.name}_trips"),
            service.schema,
            export_dir,
            header,
        )
        exported = read_exported_months(spark, export_dir, service.schema, header)
        dataset_sizes = count_rows_by_dataset(exported, counts)
        staged = stage_trips(
            exported,
            service,
            workspace.path(f"{service.name}_staged"),
            sizes=dataset_sizes,
        )
        return staged.withColumnsRenamed(
            {service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"}
        )

    green_trips, yellow_trips = run_in_parallel(
        spark, export_and_stage_service, [GREEN, YELLOW]
    )
    return green_trips.unionByName(yellow_trips, allowMissingColumns=True)


EXPORT_THEN_STAGE_SQL = " UNION ALL BY NAME ".join(
    f"""
    SELECT * REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag)
             RENAME ({service.pickup} AS pickup_datetime, {service.dropoff} AS dropoff_datetime)
    FROM ({staging_sql})
    """
    for service, staging_sql in (
        (GREEN, STAGE_GREEN_TYPED_SQL),
        (YELLOW, STAGE_YELLOW_TYPED_SQL),
    )
)


def fhvhv_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the high-volume CSV files and report the 2021-06-15 trip count, longest duration and top pickup zone."""
    workspace = Workspace(spark)
    landing_dir = restore_landing(spark, data_dir, workspace, "fhvhv_tripdata_")
    staged = stage_csv(
        spark, f"{landing_dir}/fhvhv_tripdata_*", FHVHV, workspace.path("staged")
    )
    return delivery_summary(
        staged, load_zones(spark, data_dir), FHVHV, date(2021, 6, 15)
    )


FHVHV_CSV_REPORT_SQL = f"""
    WITH trips AS {sql.csv_rows("fhvhv_tripdata_", FHVHV.csv_schema)},
         busiest AS (
             SELECT zone_name, count(*) AS n_trips FROM trips LEFT JOIN {sql.ZONES} ON id = pulocationid
             WHERE pulocationid IS NOT NULL GROUP BY ALL ORDER BY n_trips DESC, zone_name NULLS LAST LIMIT 1
         )
    SELECT count(*) FILTER (pickup_datetime::DATE = '2021-06-15') AS trips_on_day,
           max({sql.seconds_between("pickup_datetime", "dropoff_datetime")}) / 3600 AS longest_trip_hours,
           (SELECT zone_name FROM busiest) AS top_zone, coalesce((SELECT n_trips FROM busiest), 0) AS top_zone_trips
    FROM trips
"""


def service_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a combined green and yellow revenue report, grouped by service, pickup location and month."""
    green_path = table_path(data_dir, "green_trips")
    yellow_path = table_path(data_dir, "yellow_trips")
    return write_service_revenue(
        spark, green_path, yellow_path, Workspace(spark).path("report")
    )


SERVICE_REVENUE_REPORT_SQL = f"""
    {sql.revenue_report(sql.GREEN_ROWS, GREEN.pickup, by=["'green' AS service"])}
    UNION ALL {sql.revenue_report(sql.YELLOW_ROWS, YELLOW.pickup, by=["'yellow' AS service"])}
"""
