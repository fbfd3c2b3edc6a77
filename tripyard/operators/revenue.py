"""The monthly revenue report per pickup location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripyard.functions.times import month_start
from tripyard.operators.conform import without_nan

REPORT_KEYS = ("revenue_zone", "revenue_month")

# Map each report column to the trip column it aggregates.
SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}
AVERAGES = {
    "avg_monthly_passenger_count": "passenger_count",
    "avg_monthly_trip_distance": "trip_distance",
}


def monthly_revenue(
    trips: DataFrame, pickup_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute sums and averages by pickup location, pickup month and any ``by`` columns. Supports streaming input.

    The month comes from the pickup timestamp, not the delivery. Missing values are ignored, and a null location or
    month forms its own group.
    """
    return _group_by_zone_and_month(trips, pickup_col, by).agg(
        *(F.sum(column).alias(name) for name, column in SUMS.items()),
        *(F.avg(column).alias(name) for name, column in AVERAGES.items()),
    )


def revenue_subtotals(trips: DataFrame, pickup_col: str) -> DataFrame:
    """Compute partial aggregates per dataset and report key. Averages are stored as sum and count to be mergeable."""
    return _group_by_zone_and_month(trips, pickup_col, ["dataset"]).agg(
        *(
            F.sum(column).alias(f"sum_{column}")
            for column in (*SUMS.values(), *AVERAGES.values())
        ),
        *(F.count(column).alias(f"n_{column}") for column in AVERAGES.values()),
    )


def revenue_from_subtotals(subtotals: DataFrame) -> DataFrame:
    """Merge ``subtotals`` into the report that ``monthly_revenue`` would return for the underlying trips."""
    return subtotals.groupBy(*REPORT_KEYS).agg(
        *(F.sum(f"sum_{column}").alias(name) for name, column in SUMS.items()),
        *(
            F.try_divide(F.sum(f"sum_{column}"), F.sum(f"n_{column}")).alias(name)
            for name, column in AVERAGES.items()
        ),
    )


def _group_by_zone_and_month(
    trips: DataFrame, pickup_col: str, by: Sequence[str]
) -> GroupedData:
    zone = F.col("pulocationid").alias("revenue_zone")
    month = month_start(pickup_col).alias("revenue_month")
    return without_nan(trips).groupBy(*by, zone, month)
