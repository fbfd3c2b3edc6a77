"""Data quality audits to run before accepting a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import audits
from tripyard.operators.trips import combine_services
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import load_all_trips, load_zones
from tripyard.services import GREEN_SCHEMA, YELLOW_SCHEMA
from tripyard.sources.tables import load_table, load_trips
from tripyard.sources.warehouse import describe_columns

TRIP_TABLES = (
    "yellow_trips",
    "green_trips",
    "green_reissues",
    "fhv_trips",
    "fhvhv_trips",
)


def table_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored columns and types of every trip table, to catch schema drift before it breaks a load."""
    return describe_columns(
        spark, {name: load_table(spark, data_dir, name) for name in TRIP_TABLES}
    )


TABLE_SCHEMA_REPORT_SQL = f"""
    SELECT table_name, ordinal_position::INT AS column_no, column_name,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name IN {TRIP_TABLES}
"""


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per yellow month and column, before and after filling null passenger counts."""
    return audits.missing_values(load_table(spark, data_dir, "yellow_trips"))


MISSING_VALUE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT dataset, '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({name} IS NULL) AS missing_before,
           count(*) FILTER ({name} IS NULL AND '{name}' != 'passenger_count') AS missing_after
    FROM {sql.YELLOW_ROWS} GROUP BY dataset
    """ for name in YELLOW_SCHEMA)


def cleaning_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each taxi month that would pass the passenger and fare filters."""
    return audits.cleaning_pass_counts(
        combine_services(load_trips(spark, data_dir, ["yellow", "green"]))
    )


CLEANING_ROW_AUDIT_SQL = f"""
    SELECT dataset, count(*) AS rows_in, count(*) FILTER (passenger_count IS DISTINCT FROM 0) AS kept_by_passengers,
           count(*) FILTER (fare_amount != 0) AS kept_by_fare,
           count(*) FILTER (passenger_count IS DISTINCT FROM 0 AND fare_amount != 0) AS kept_by_both
    FROM (FROM {sql.YELLOW_ROWS} UNION ALL BY NAME FROM {sql.GREEN_ROWS}) GROUP BY dataset
"""


def out_of_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's trips dated before, within and after its month, and those with no date."""
    return audits.out_of_month_counts(
        load_all_trips(spark, data_dir), "pickup_datetime"
    )


OUT_OF_MONTH_AUDIT_SQL = f"""
    SELECT dataset, count(*) FILTER (actual < named) AS n_before, count(*) FILTER (actual = named) AS n_inside,
           count(*) FILTER (actual > named) AS n_after, count(*) FILTER (actual IS NULL) AS n_undated
    FROM (SELECT dataset, strftime(pickup_datetime, '%Y-%m') AS actual, dataset[-7:] AS named FROM {sql.ALL_TRIPS})
    GROUP BY dataset
"""


def misfiled_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-month trips and their lateness per delivery, to show how long monthly reports keep changing."""
    return audits.misfiled_trips(load_all_trips(spark, data_dir))


MISFILED_TRIP_AUDIT_SQL = f"""
    SELECT dataset, service || '_tripdata_' || strftime(pickup_datetime, '%Y-%m') AS home_dataset,
           date_diff('month', pickup_datetime, (dataset[-7:] || '-01')::DATE)::INT AS months_late, count(*) AS n_trips
    FROM {sql.ALL_TRIPS} WHERE home_dataset != dataset GROUP BY ALL
"""


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new trips, duplicates from earlier months and within-month duplicates for each yellow month."""
    return audits.duplicate_trip_counts(load_table(spark, data_dir, "yellow_trips"))


REPEATED_TRIP_AUDIT_SQL = f"""
    SELECT dataset, sum(copies)::BIGINT AS n_rows, count(*) FILTER (dataset = first_dataset) AS n_new,
           count(*) FILTER (dataset > first_dataset) AS n_seen_earlier, sum(copies - 1)::BIGINT AS n_extra_copies
    FROM (
        SELECT dataset, copies, min(dataset) OVER (PARTITION BY {", ".join(YELLOW_SCHEMA)}) AS first_dataset
        FROM (SELECT *, count(*) AS copies FROM {sql.YELLOW_ROWS} GROUP BY ALL)
    )
    GROUP BY dataset
"""


def unmatched_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs with zero or multiple matches in the zone lookup, and count the affected trips."""
    return audits.unmatched_locations(
        load_all_trips(spark, data_dir), load_zones(spark, data_dir)
    )


UNMATCHED_LOCATION_AUDIT_SQL = f"""
    SELECT service, trip_end, location_id, count(id) AS n_matches, any_value(n_trips) AS n_trips
    FROM (
        SELECT service, 'pickup' AS trip_end, pulocationid AS location_id, count(*) AS n_trips
        FROM {sql.ALL_TRIPS} GROUP BY ALL
        UNION ALL SELECT service, 'dropoff', dolocationid, count(*) FROM {sql.ALL_TRIPS} GROUP BY ALL
    ) LEFT JOIN {sql.ZONES} ON id = location_id
    GROUP BY ALL HAVING n_matches != 1
"""


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows per reissued green month, for review before replacing the original."""
    original = load_table(spark, data_dir, "green_trips")
    reissued = load_table(spark, data_dir, "green_reissues")
    return audits.reissue_differences(original, reissued)


_COMPARED = ", ".join(name for name in GREEN_SCHEMA if name != "ehail_fee")
REISSUE_CHANGES_SQL = f"""
    WITH earlier AS (SELECT dataset, {_COMPARED} FROM {sql.GREEN_ROWS}),
         reissued AS (SELECT dataset, {_COMPARED} FROM {sql.REISSUED_ROWS}),
         changes AS (
             SELECT dataset, 0 AS change FROM (FROM earlier INTERSECT ALL FROM reissued)
             UNION ALL SELECT dataset, -1 FROM (FROM earlier EXCEPT ALL FROM reissued)
             UNION ALL SELECT dataset, 1 FROM (FROM reissued EXCEPT ALL FROM earlier)
         )
    SELECT dataset, count(*) FILTER (change = 0) AS n_unchanged, count(*) FILTER (change < 0) AS n_removed,
           count(*) FILTER (change > 0) AS n_added
    FROM changes WHERE dataset IN (SELECT dataset FROM reissued) GROUP BY dataset
"""
