"""Trip volumes by day, hour, passenger count and dispatch base."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.logic import any_of
from tripyard.functions.times import (
    day_start,
    duration_hours,
    hour_start,
    month_start_date,
    between_dates,
)
from tripyard.operators.lookup import Lookup
from tripyard.operators.zones import busiest_pickup_zones
from tripyard.services import Service


def daily_counts(trips: DataFrame, pickup_col: str) -> DataFrame:
    """Count trips per ``pickup_day``, grouping null pickup times under a null day. Supports streaming."""
    return trips.groupBy(day_start(pickup_col).alias("pickup_day")).agg(
        F.count("*").alias("n_trips")
    )


def hourly_location_counts(trips: DataFrame, pickup_col: str) -> DataFrame:
    """Count trips per ``pickup_hour`` and pickup location. Supports streaming."""
    return trips.groupBy(
        hour_start(pickup_col).alias("pickup_hour"), "pulocationid"
    ).agg(F.count("*").alias("n_trips"))


def counts_on_days(
    trips: DataFrame, pickup_col: str, days: Sequence[date]
) -> DataFrame:
    """Count trips picked up on each of ``days``, returning 0 for days with no trips."""
    filtered_df = trips.filter(any_of(between_dates(pickup_col, day) for day in days))
    grid_df = trips.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(days))).alias("pickup_date")
    )
    return _count_over_grid(
        filtered_df.select(F.to_date(pickup_col).alias("pickup_date")), grid_df
    )


def calendar_counts(
    trips: DataFrame, services: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Count ``combine_services`` trips per service and day over an inclusive date range, filling gaps with 0."""
    grid_df = (
        trips.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(services))).alias("service"))
        .withColumn(
            "pickup_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
    )
    filtered_df = trips.filter(
        between_dates("pickup_datetime", start_date, end_date)
        & F.col("service").isin(*services)
    )
    return _count_over_grid(
        filtered_df.select(
            "service", F.to_date("pickup_datetime").alias("pickup_date")
        ),
        grid_df,
    )


def counts_by_passenger_count(
    trips: DataFrame, passenger_counts: Sequence[int]
) -> DataFrame:
    """Return one row with a trip count column ``trip_N`` for each passenger count N."""
    return trips.agg(
        *(
            F.count_if(F.col("passenger_count") == n).alias(f"trip_{n}")
            for n in passenger_counts
        )
    )


def base_profile(trips: DataFrame) -> DataFrame:
    """Return one row with counts of trips, distinct dispatch bases and trips missing both locations."""
    return trips.agg(
        F.count("*").alias("n_trips"),
        F.count_distinct("dispatching_base_num").alias("n_bases"),
        _count_without_locations(),
    )


def base_activity(trips: DataFrame) -> DataFrame:
    """Aggregate trips, active days, trips without locations and max duration per dispatch base and drop-off month."""
    # A day-of-month bitmask counts distinct days without the second shuffle that a distinct count requires.
    day_mask = F.bit_or(F.expr("shiftleft(1L, day(dropoff_datetime))"))
    return trips.groupBy(
        "dispatching_base_num",
        month_start_date("dropoff_datetime").alias("dropoff_month"),
    ).agg(
        F.count("*").alias("n_trips"),
        F.coalesce(F.bit_count(day_mask), F.lit(0)).cast("bigint").alias("active_days"),
        _count_without_locations(),
        F.max(duration_hours("pickup_datetime", "dropoff_datetime")).alias(
            "longest_trip_hours"
        ),
    )


def delivery_summary(
    trips: DataFrame, zones: Lookup, service: Service, day: date
) -> DataFrame:
    """Return one row: the trip count on ``day``, the longest trip in hours, and the top pickup zone with its count."""
    top_zone = (
        busiest_pickup_zones(trips, zones)
        .select(F.struct("zone_name", "n_trips"))
        .scalar()
    )
    totals_df = trips.agg(
        F.count_if(between_dates(service.pickup, day)).alias("trips_on_day"),
        F.max(duration_hours(service.pickup, service.dropoff)).alias(
            "longest_trip_hours"
        ),
    )
    return totals_df.withColumn("top", top_zone).select(
        "trips_on_day",
        "longest_trip_hours",
        F.col("top.zone_name").alias("top_zone"),
        F.coalesce("top.n_trips", F.lit(0)).alias("top_zone_trips"),
    )


def _count_without_locations() -> Column:
    return F.count_if(F.isnull("pulocationid") & F.isnull("dolocationid")).alias(
        "n_without_locations"
    )


def _count_over_grid(keys_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Count rows per key in ``keys_df``. Unioning ``grid_df`` with weight 0 fills gaps without a join."""
    weighted_df = keys_df.withColumn("n_trips", F.lit(1)).unionByName(
        grid_df.withColumn("n_trips", F.lit(0))
    )
    return weighted_df.groupBy(*grid_df.columns).agg(F.sum("n_trips").alias("n_trips"))
