"""Reports computed directly from the trip tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.rules import parity, make_scalar_udf
from tripyard.functions.times import between_dates
from tripyard.operators.counts import (
    base_activity,
    calendar_counts,
    counts_on_days,
    daily_counts,
    counts_by_passenger_count,
)
from tripyard.operators.revenue import monthly_revenue
from tripyard.operators.trips import top_rows, with_dates, with_durations
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import load_all_trips
from tripyard.services import FHVHV, GREEN, SERVICES
from tripyard.sources.tables import load_table

_FIRM_DATES_LOCATIONS = (
    "hvfhs_license_num",
    "pickup_date",
    "dropoff_date",
    "pulocationid",
    "dolocationid",
)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate green trip revenue by pickup location and month (eight sums and two averages)."""
    return monthly_revenue(load_table(spark, data_dir, "green_trips"), GREEN.pickup)


MONTHLY_ZONE_REVENUE_SQL = sql.revenue_report(sql.GREEN_ROWS, GREEN.pickup)


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips per pickup day, ordered by date with nulls first."""
    return daily_counts(
        load_table(spark, data_dir, "green_trips"), GREEN.pickup
    ).orderBy("pickup_day")


DAILY_TRIP_COUNTS_SQL = """
    SELECT lpep_pickup_datetime::DATE::TIMESTAMP AS pickup_day, count(*) AS n_trips
    FROM green_trips GROUP BY ALL ORDER BY pickup_day NULLS FIRST
"""


def trips_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips picked up on 2019-01-15 and on 2020-01-01."""
    trips = load_table(spark, data_dir, "green_trips")
    return counts_on_days(trips, GREEN.pickup, [date(2019, 1, 15), date(2020, 1, 1)])


TRIPS_ON_DAY_SQL = """
    SELECT pickup_date, (SELECT count(*) FROM green_trips WHERE lpep_pickup_datetime::DATE = pickup_date) AS n_trips
    FROM (VALUES (DATE '2019-01-15'), (DATE '2020-01-01')) days(pickup_date)
"""


def longest_distance_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date and distance of the longest green trip, breaking ties by earliest pickup."""
    longest_trip = top_rows(
        load_table(spark, data_dir, "green_trips"), "trip_distance", ties=[GREEN.pickup]
    )
    return with_dates(longest_trip, GREEN).select("pickup_date", "trip_distance")


LONGEST_DISTANCE_TRIP_SQL = f"""
    SELECT lpep_pickup_datetime::DATE AS pickup_date, trip_distance FROM {sql.GREEN_ROWS}
    WHERE trip_distance IS NOT NULL ORDER BY trip_distance DESC, lpep_pickup_datetime NULLS LAST LIMIT 1
"""


def passenger_count_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-passenger and three-passenger green trips picked up on 2019-01-01."""
    trips = load_table(spark, data_dir, "green_trips")
    return counts_by_passenger_count(
        trips.filter(between_dates(GREEN.pickup, date(2019, 1, 1))), [2, 3]
    )


PASSENGER_COUNT_SPLIT_SQL = """
    SELECT count(*) FILTER (passenger_count = 2) AS trip_2, count(*) FILTER (passenger_count = 3) AS trip_3
    FROM green_trips WHERE lpep_pickup_datetime::DATE = '2019-01-01'
"""


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-volume trip durations from their timestamps; these may differ from the reported durations."""
    trips = load_table(spark, data_dir, "fhvhv_trips")
    return with_durations(
        trips.select("dispatching_base_num", FHVHV.pickup, FHVHV.dropoff), FHVHV
    )


TRIP_DURATIONS_SQL = f"""
    SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
           {sql.seconds_between("pickup_datetime", "dropoff_datetime")} AS diff_in_seconds,
           diff_in_seconds / 3600 AS diff_in_hours
    FROM fhvhv_trips
"""


def trips_of_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license number, dates and locations of high-volume trips picked up on 2021-06-15."""
    trips = load_table(spark, data_dir, "fhvhv_trips").filter(
        between_dates(FHVHV.pickup, date(2021, 6, 15))
    )
    return with_dates(trips, FHVHV).select(*_FIRM_DATES_LOCATIONS)


TRIPS_OF_ONE_DAY_SQL = """
    SELECT hvfhs_license_num, pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
           pulocationid, dolocationid
    FROM fhvhv_trips WHERE pickup_date = '2021-06-15'
"""


def label_with_user_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each high-volume trip's pickup location ID as even or odd using a Python UDF."""
    parity_udf = make_scalar_udf(
        lambda location_id: "odd" if location_id % 2 else "even", "string"
    )
    trips = with_dates(load_table(spark, data_dir, "fhvhv_trips"), FHVHV)
    return trips.select(
        *_FIRM_DATES_LOCATIONS, parity_udf("pulocationid").alias("pulocationid_type")
    )


def label_with_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same labels as ``label_with_user_rule`` with a built-in expression, avoiding Python workers."""
    trips = with_dates(load_table(spark, data_dir, "fhvhv_trips"), FHVHV)
    return trips.select(
        *_FIRM_DATES_LOCATIONS, parity("pulocationid").alias("pulocationid_type")
    )


LABEL_WITH_USER_RULE_SQL = """
    SELECT hvfhs_license_num, pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
           pulocationid, dolocationid, ['even', 'odd'][abs(pulocationid % 2) + 1] AS pulocationid_type
    FROM fhvhv_trips
"""
LABEL_WITH_PARITY_SQL = LABEL_WITH_USER_RULE_SQL


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per service and day from January 2019 to June 2021, zero-filled to expose backfill gaps."""
    return calendar_counts(
        load_all_trips(spark, data_dir),
        list(SERVICES),
        date(2019, 1, 1),
        date(2021, 6, 30),
    )


CALENDAR_COVERAGE_SQL = f"""
    WITH grid AS (
        SELECT service, unnest(range(DATE '2019-01-01', DATE '2021-07-01', INTERVAL 1 DAY))::DATE AS pickup_date
        FROM unnest(['yellow', 'green', 'fhv', 'fhvhv']) services(service)
    )
    SELECT grid.service, pickup_date, count(pickup_datetime) AS n_trips
    FROM grid LEFT JOIN {sql.ALL_TRIPS} trips ON trips.service = grid.service AND pickup_datetime::DATE = pickup_date
    GROUP BY ALL
"""


def base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity and data quality metrics for each dispatch base."""
    return base_activity(load_table(spark, data_dir, "fhv_trips"))


BASE_MONTHLY_ACTIVITY_SQL = f"""
    SELECT dispatching_base_num, date_trunc('month', dropoff_datetime)::DATE AS dropoff_month, count(*) AS n_trips,
           count(DISTINCT dropoff_datetime::DATE) AS active_days,
           count(*) FILTER (pulocationid IS NULL AND dolocationid IS NULL) AS n_without_locations,
           max({sql.seconds_between("pickup_datetime", "dropoff_datetime")}) / 3600 AS longest_trip_hours
    FROM fhv_trips GROUP BY ALL
"""
