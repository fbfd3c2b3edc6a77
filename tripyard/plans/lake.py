"""Plans that write to and read from the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.datasets import build_dataset_names
from tripyard.functions.casts import to_ddl
from tripyard.functions.names import extract_dataset_parts
from tripyard.jobs import lake_loads, warehouse_loads
from tripyard.operators.audits import control_totals, delivery_time_ranges
from tripyard.operators.conform import parse_trip_times, union_all
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import restore_landing
from tripyard.services import FHV, GREEN, YELLOW
from tripyard.session import create_local_df
from tripyard.sources.tables import load_table, load_trips, table_path
from tripyard.workspace import Workspace


def clean_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all yellow CSV deliveries, drop zero-passenger trips, publish to the lake and read the result back."""
    workspace = Workspace(spark)
    lake = workspace.lake()
    lake_loads.clean_csv_months(
        restore_landing(spark, data_dir, workspace, "yellow_tripdata_"),
        lake,
        ["yellow"],
    )
    return lake.read(schema=YELLOW.csv_schema)


CLEAN_CSV_TO_LAKE_SQL = f"""
    SELECT * EXCLUDE (file_name, line_no) FROM {sql.csv_rows("yellow_tripdata_", YELLOW.csv_schema)}
    WHERE passenger_count IS DISTINCT FROM 0
"""


def raw_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw for-hire CSV deliveries into the lake, keeping timestamps as strings, and read them back."""
    workspace = Workspace(spark)
    lake = workspace.lake()
    lake_loads.land_csv_months(
        restore_landing(spark, data_dir, workspace, "fhv_tripdata_"), lake, ["fhv"]
    )
    return lake.read(schema=FHV.raw_schema)


RAW_CSV_TO_LAKE_SQL = f"""
    SELECT * EXCLUDE (file_name, line_no) FROM {sql.csv_rows("fhv_tripdata_", FHV.raw_schema)}
"""


def parse_raw_lake_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both timestamps of the raw for-hire lake on read, as its consumers do. Invalid values become null."""
    return parse_trip_times(raw_csv_to_lake(spark, data_dir), FHV)


PARSE_RAW_LAKE_TIMES_SQL = f"""
    SELECT * EXCLUDE (file_name, line_no) FROM {sql.csv_rows("fhv_tripdata_", FHV.csv_schema)}
"""


def raw_parquet_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the yellow deliveries for March to December of 2019 and 2020 to the lake and read them back."""
    lake = Workspace(spark).lake()
    source = table_path(data_dir, "{service}_trips")
    lake_loads.copy_parquet_months(source, lake, ["yellow"], [2019, 2020], range(3, 13))
    return lake.read(schema=dict(load_table(spark, data_dir, "yellow_trips").dtypes))


RAW_PARQUET_TO_LAKE_SQL = f"""
    SELECT * FROM {sql.YELLOW_ROWS} WHERE dataset[-7:-4] IN ('2019', '2020') AND dataset[-2:] BETWEEN '03' AND '12'
"""


def backfill_clean_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake with cleaned January and February 2021 taxi trips, and return load statistics per dataset."""
    selection = ["yellow", "green"], [2021], [1, 2]
    workspace = Workspace(spark)
    landing = restore_landing(
        spark, data_dir, workspace, *build_dataset_names(*selection)
    )
    return lake_loads.backfill_clean_months(landing, workspace.lake(), *selection)


BACKFILL_CLEAN_LAKE_SQL = f"""
    WITH trips AS (
        SELECT dataset, tpep_pickup_datetime AS pickup, passenger_count IS DISTINCT FROM 0 AS kept
        FROM {sql.csv_rows("yellow_tripdata_", YELLOW.csv_schema)}
        UNION ALL SELECT dataset, lpep_pickup_datetime, passenger_count IS DISTINCT FROM 0
        FROM {sql.csv_rows("green_tripdata_", GREEN.csv_schema)}
    )
    SELECT dataset, count(kept) AS rows_read, count(*) FILTER (kept) AS rows_published,
           min(pickup) FILTER (kept) AS first_pickup, max(pickup) FILTER (kept) AS last_pickup
    FROM unnest({build_dataset_names(["yellow", "green"], [2021], [1, 2])}) requested(dataset) LEFT JOIN trips USING (dataset)
    GROUP BY dataset
"""


def read_months_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 2019 and 2020 yellow months by glob pattern from a lake of both taxi services, and summarise each."""
    lake = Workspace(spark).lake()
    for trips in load_trips(spark, data_dir, ["yellow", "green"]).values():
        lake_loads.publish_trips(trips, lake)
    matched = lake.read(
        ["yellow_tripdata_2019-*", "yellow_tripdata_2020-*"],
        {YELLOW.pickup: "timestamp_ntz"},
    )
    dataset_parts = extract_dataset_parts("dataset")
    time_ranges = delivery_time_ranges(matched, YELLOW.pickup).withColumns(
        dataset_parts
    )
    return time_ranges.select(
        "dataset", *dataset_parts, "n_rows", "first_pickup", "last_pickup"
    )


READ_MONTHS_BY_PATTERN_SQL = """
    SELECT dataset, 'yellow' AS service, dataset[-7:-4]::INT AS file_year, dataset[-2:]::INT AS file_month,
           count(*) AS n_rows, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
    FROM yellow_trips WHERE dataset[-7:-4] IN ('2019', '2020') GROUP BY dataset
"""


def lake_to_warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all yellow lake months to a warehouse table, then January 2021 again: appending does not deduplicate."""
    workspace = Workspace(spark)
    lake = workspace.lake()
    table = workspace.table("yellow_tripdata")
    trips = load_table(spark, data_dir, "yellow_trips")
    lake_loads.publish_trips(trips, lake)
    warehouse_loads.append_lake_months(lake, table, "yellow")
    warehouse_loads.append_lake_months(lake, table, "yellow", [2021], [1])
    return table.read() if table.exists() else trips.filter(F.lit(False))


LAKE_TO_WAREHOUSE_APPEND_SQL = f"""
    SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count)
    FROM (FROM {sql.YELLOW_ROWS} UNION ALL FROM {sql.YELLOW_ROWS} WHERE dataset = 'yellow_tripdata_2021-01')
"""


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green CSV deliveries into the warehouse via the lake, and return the table's control totals."""
    workspace = Workspace(spark)
    landing = restore_landing(spark, data_dir, workspace, "green_tripdata_")
    table = workspace.table("green_tripdata")
    warehouse_loads.load_csv_through_lake(landing, workspace.lake(), table, "green")
    return control_totals(table.read(), ["dataset", "passenger_count"])


CSV_TO_WAREHOUSE_SQL = f"""
    SELECT dataset, coalesce(passenger_count, 0) AS passenger_count, count(*) AS n_trips,
           sum(total_amount) AS total_amount
    FROM {sql.csv_rows("green_tripdata_", GREEN.csv_schema)} trips
    WHERE trips.passenger_count IS DISTINCT FROM 0 GROUP BY 1, 2
"""


def csv_to_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw yellow February and March 2019, register an external table for each, and read both by name."""
    selection = ["yellow"], [2019], [2, 3]
    workspace = Workspace(spark)
    landing = restore_landing(
        spark, data_dir, workspace, *build_dataset_names(*selection)
    )
    tables = warehouse_loads.register_csv_months(
        landing, workspace.lake(), workspace.database(), *selection
    )
    table_dfs = [
        table.read().select(F.lit(table.short_name).alias("table_name"), "*")
        for table in tables.values()
    ]
    return union_all(
        table_dfs
        or [
            create_local_df(
                spark, [], to_ddl({"table_name": "string", **YELLOW.raw_schema})
            )
        ]
    )


CSV_TO_EXTERNAL_TABLES_SQL = f"""
    SELECT replace(dataset, '-', '_') AS table_name, * EXCLUDE (file_name, line_no, dataset)
    FROM {sql.csv_rows("yellow_tripdata_2019-0[23]", YELLOW.raw_schema)}
"""
