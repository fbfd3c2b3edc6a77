"""Plans that apply reissued months of green trips to the lake, the warehouse and the revenue report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs.lake_loads import publish_reissues, publish_trips
from tripyard.jobs.reissues import merge_reissues
from tripyard.jobs.revenue_reports import StoredRevenueReport
from tripyard.operators.audits import control_totals
from tripyard.operators.conform import without_nan
from tripyard.plans import sql_parts as sql
from tripyard.services import GREEN
from tripyard.sources.tables import load_table
from tripyard.sources.warehouse import Layout
from tripyard.workspace import Workspace


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish green trips to the lake, fully overwrite each reissued month, and return the result."""
    lake = Workspace(spark).lake()
    trips = load_table(spark, data_dir, "green_trips")
    schema = dict(trips.dtypes)
    publish_trips(trips, lake)
    publish_reissues(load_table(spark, data_dir, "green_reissues"), lake, schema)
    return lake.read(schema=schema)


REPLACE_REISSUED_MONTHS_SQL = f"SELECT * FROM {sql.CURRENT_GREEN_ROWS}"


def merge_reissues_into_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reissues into a day-partitioned green table and return control totals per day and dataset."""
    table = Workspace(spark).table("green_tripdata_partitioned")
    table.create(
        without_nan(load_table(spark, data_dir, "green_trips")),
        Layout(GREEN.pickup, cluster_by=("dataset",)),
    )
    merge_reissues(table, load_table(spark, data_dir, "green_reissues"))
    return control_totals(
        table.read(), [F.to_date(GREEN.pickup).alias("pickup_date"), "dataset"]
    )


MERGE_REISSUES_INTO_DAY_TABLE_SQL = f"""
    SELECT lpep_pickup_datetime::DATE AS pickup_date, dataset, count(*) AS n_trips, sum(total_amount) AS total_amount
    FROM {sql.CURRENT_GREEN_ROWS} GROUP BY ALL
"""


def refresh_revenue_after_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the green revenue report, then refresh it incrementally from only the reissued months."""
    report = StoredRevenueReport(Workspace(spark).table("green_revenue"), GREEN)
    report.build(load_table(spark, data_dir, "green_trips"))
    report.refresh(load_table(spark, data_dir, "green_reissues"))
    return report.table.read()


REFRESH_REVENUE_AFTER_REISSUE_SQL = sql.revenue_report(
    sql.CURRENT_GREEN_ROWS, GREEN.pickup
)
