"""Plans that build external, plain, partitioned and clustered tables, and query them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.datasets import select_datasets
from tripyard.jobs.layout_study import ScanMetrics, measure_scan
from tripyard.jobs.warehouse_loads import append_parquet_months
from tripyard.operators.audits import column_totals
from tripyard.operators.conform import union_all, without_nan
from tripyard.operators.counts import base_profile
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import (
    TWO_YELLOW_YEARS,
    partition_yellow_csv,
    restore_landing,
)
from tripyard.services import FHV, YELLOW
from tripyard.session import create_local_df, run_in_parallel
from tripyard.sources.external import define_csv_table, define_parquet_table
from tripyard.sources.landing import restore_parquet_months
from tripyard.sources.storage import base_name
from tripyard.sources.tables import load_table, table_path
from tripyard.sources.warehouse import Layout, Table, describe_columns
from tripyard.workspace import Workspace

LAYOUTS = {
    "yellow": {
        "plain": None,
        "partitioned": Layout(YELLOW.pickup),
        "clustered": Layout(YELLOW.pickup, cluster_by=("vendorid",)),
    },
    "fhv": {
        "plain": None,
        "clustered": Layout(FHV.dropoff, cluster_by=("dispatching_base_num",)),
    },
}

# Date ranges, vendor and dispatch bases used as filters in the layout comparison queries.
JUNE_2019 = date(2019, 6, 1), date(2019, 6, 30)
JUNE_2019_TO_END_OF_2020 = date(2019, 6, 1), date(2020, 12, 31)
WATCHED_VENDOR = 1
WATCHED_BASES = ("B00987", "B02279", "B02060")

JUNE_TRIPS_TEXT = (
    "SELECT * FROM yellow_tripdata_between(DATE '2019-06-01', DATE '2019-06-30')"
)


def external_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and read an external table over the yellow CSV files for 2019 and 2020."""
    workspace = Workspace(spark)
    landing_dir = restore_landing(spark, data_dir, workspace, "yellow_tripdata_")
    table = workspace.table("yellow_tripdata_external")
    return define_csv_table(
        table, landing_dir, TWO_YELLOW_YEARS, YELLOW.csv_schema
    ).read()


EXTERNAL_CSV_TABLE_SQL = f"""
    SELECT * EXCLUDE (file_name, line_no, dataset)
    FROM {sql.csv_rows("yellow_tripdata_(2019|2020)-", YELLOW.csv_schema)}
"""


def csv_to_partitioned_sql(
    spark: SparkSession, data_dir: str, text: str = JUNE_TRIPS_TEXT
) -> DataFrame:
    """Load the external yellow table into daily partitions and run the SQL ``text`` (default: June 2019 trips).

    The query can call ``yellow_tripdata_between(first, last)`` to read a date range with partition pruning.
    """
    partition_yellow_csv(spark, data_dir, Workspace(spark)).define_range_function()
    return spark.sql(text)


CSV_TO_PARTITIONED_SQL_SQL = f"""
    FROM ({EXTERNAL_CSV_TABLE_SQL}) WHERE tpep_pickup_datetime >= '2019-06-01' AND tpep_pickup_datetime < '2019-07-01'
"""


def append_drifted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the latest green month, append all earlier months, and return totals per month and column."""
    workspace = Workspace(spark)
    landing_dir = workspace.path("landing")
    table = workspace.table("green_tripdata")
    original, reissued = (
        load_table(spark, data_dir, name) for name in ("green_trips", "green_reissues")
    )
    paths = restore_parquet_months(original, landing_dir) + restore_parquet_months(
        reissued, landing_dir, "_reissued"
    )
    datasets = select_datasets(map(base_name, paths), "green")
    for batch in (datasets[-1:], datasets[:-1]):
        append_parquet_months(landing_dir, batch, table)
    return column_totals(table.read() if datasets else original)


APPEND_DRIFTED_MONTHS_SQL = f"""
    SELECT dataset, column_name,
           CASE WHEN column_name IN ('vendorid', 'pulocationid', 'dolocationid') THEN 'bigint' ELSE 'double' END
               AS data_type,
           count(*) AS n_rows, count(value) AS n_values, sum(value) AS total
    FROM (
        SELECT * EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag)
        FROM (FROM {sql.GREEN_ROWS} UNION ALL BY NAME FROM {sql.REISSUED_ROWS})
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dataset)))) GROUP BY ALL
"""


def external_csv_detected_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred schema of an external table over the yellow CSV files.

    A single malformed value causes a column to be inferred as string, so this shows which need an explicit type.
    """
    workspace = Workspace(spark)
    landing_dir = restore_landing(spark, data_dir, workspace, "yellow_tripdata_")
    table = define_csv_table(
        workspace.table("yellow_tripdata_detected"), landing_dir, ["yellow_tripdata_*"]
    )
    return describe_columns(spark, {table.short_name: table.read()})


def external_parquet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips, distinct bases and trips missing both locations in the external for-hire table."""
    return base_profile(_external(Workspace(spark), data_dir, "fhv").read())


EXTERNAL_PARQUET_PROFILE_SQL = """
    SELECT count(*) AS n_trips, count(DISTINCT dispatching_base_num) AS n_bases,
           count(*) FILTER (pulocationid IS NULL AND dolocationid IS NULL) AS n_without_locations
    FROM fhv_trips
"""


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows from the yellow table. The scan stops once the limit is reached."""
    return without_nan(_external(Workspace(spark), data_dir, "yellow").read()).limit(10)


def materialize_plain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the external for-hire table, writing it twice to simulate a nightly rebuild."""
    workspace = Workspace(spark)
    trips = _external(workspace, data_dir, "fhv").read()
    return workspace.table("fhv_tripdata_plain").replace(trips).replace(trips).read()


MATERIALIZE_PLAIN_TABLE_SQL = "SELECT * FROM fhv_trips"


def materialize_day_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow trips to a table partitioned by pickup day and read it back by name."""
    return _build_layout_tables(spark, data_dir, "yellow", "partitioned")[
        "partitioned"
    ].read()


MATERIALIZE_DAY_PARTITIONED_SQL = f"SELECT * FROM {sql.YELLOW_ROWS}"


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per daily partition of the yellow table, largest first, to reveal skew and outlier dates."""
    return _build_layout_tables(spark, data_dir, "yellow", "partitioned")[
        "partitioned"
    ].partition_sizes()


PARTITION_ROW_COUNTS_SQL = """
    SELECT 'yellow_tripdata_partitioned' AS table_name, strftime(tpep_pickup_datetime, '%Y%m%d') AS partition_id,
           count(*) AS total_rows
    FROM yellow_trips GROUP BY partition_id ORDER BY total_rows DESC
"""


def vendors_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct June 2019 vendors from the plain table and, with pruning, from the partitioned table."""
    tables = _build_layout_tables(spark, data_dir, "yellow", "plain", "partitioned")
    return _union_with_labels(
        "layout",
        {layout: _query_june_vendors(table) for layout, table in tables.items()},
    )


VENDORS_IN_DATE_RANGE_SQL = """
    SELECT DISTINCT unnest(['plain', 'partitioned']) AS layout, vendorid FROM yellow_trips
    WHERE tpep_pickup_datetime >= '2019-06-01' AND tpep_pickup_datetime < '2019-07-01'
"""


def clustered_vendor_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one vendor's trips from June 2019 through 2020 in a table partitioned by day and clustered by vendor."""
    return _count_watched_vendor_trips(
        _build_layout_tables(spark, data_dir, "yellow", "clustered")["clustered"]
    )


CLUSTERED_VENDOR_TRIP_COUNT_SQL = """
    SELECT count(*) AS trips FROM yellow_trips
    WHERE vendorid = 1 AND tpep_pickup_datetime >= '2019-06-01' AND tpep_pickup_datetime < '2021-01-01'
"""


def clustered_base_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three bases' drop-offs from 2019-01-01 to 2019-03-31 00:00:00 inclusive, in plain and clustered tables."""
    counts = {}
    for layout, table in _build_layout_tables(
        spark, data_dir, "fhv", "plain", "clustered"
    ).items():
        trips = table.read_instants(
            FHV.dropoff, datetime(2019, 1, 1), datetime(2019, 3, 31)
        )
        filtered_trips = trips.filter(
            F.col("dispatching_base_num").isin(*WATCHED_BASES)
        )
        counts[layout] = filtered_trips.agg(F.count("*").alias("trips"))
    return _union_with_labels("layout", counts)


CLUSTERED_BASE_TRIP_COUNT_SQL = f"""
    SELECT unnest(['plain', 'clustered']) AS layout, count(*) AS trips FROM fhv_trips
    WHERE dispatching_base_num IN {WATCHED_BASES} AND dropoff_datetime BETWEEN '2019-01-01' AND '2019-03-31 00:00:00'
"""


def layout_scan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scan metrics for the date-range and vendor queries across table layouts. See ``ScanMetrics``."""
    tables = _build_layout_tables(spark, data_dir, "yellow", *LAYOUTS["yellow"])
    queries = {
        "vendors_in_date_range": _query_june_vendors,
        "vendor_trip_count": _count_watched_vendor_trips,
    }
    metric_rows = [
        (name, layout, *measure_scan(query(table)))
        for name, query in queries.items()
        for layout, table in tables.items()
    ]
    metrics_ddl = ", ".join(f"{name} bigint" for name in ScanMetrics._fields)
    return create_local_df(
        spark, metric_rows, f"query string, layout string, {metrics_ddl}"
    )


def _query_june_vendors(table: Table) -> DataFrame:
    return table.read_dates(YELLOW.pickup, *JUNE_2019).select("vendorid").distinct()


def _count_watched_vendor_trips(table: Table) -> DataFrame:
    trips = table.read_dates(YELLOW.pickup, *JUNE_2019_TO_END_OF_2020)
    return trips.filter(F.col("vendorid") == WATCHED_VENDOR).agg(
        F.count("*").alias("trips")
    )


def _external(workspace: Workspace, data_dir: str, service: str) -> Table:
    table = workspace.table(f"{service}_tripdata_external")
    return define_parquet_table(table, table_path(data_dir, f"{service}_trips"))


def _build_layout_tables(
    spark: SparkSession, data_dir: str, service: str, *layouts: str
) -> dict[str, Table]:
    """Write all of a service's trips to one table for each requested layout in ``LAYOUTS``."""
    workspace = Workspace(spark)
    trips = without_nan(_external(workspace, data_dir, service).read())
    tables = {name: workspace.table(f"{service}_tripdata_{name}") for name in layouts}
    run_in_parallel(
        spark, lambda name: tables[name].replace(trips, LAYOUTS[service][name]), layouts
    )
    return tables


def _union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
