"""Trip cleaning rules. The two filters intentionally handle missing values differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passes_passenger_rule() -> Column:
    """Return a predicate that rejects trips with zero passengers. A missing count passes."""
    return ~F.col("passenger_count").eqNullSafe(0)


def passes_fare_rule() -> Column:
    """Return a predicate that rejects null, NaN and zero fares. Negative fares (refunds) pass."""
    fare = F.col("fare_amount")
    return fare.isNotNull() & ~F.isnan(fare) & (fare != 0)


def cleaning_rule(trips: DataFrame) -> Column:
    """Return the load's cleaning filter: the passenger rule, or true if there is no ``passenger_count`` column."""
    has_passenger_count = "passenger_count" in map(str.lower, trips.columns)
    return passes_passenger_rule() if has_passenger_count else F.lit(True)


def fill_passenger_count(trips: DataFrame) -> DataFrame:
    """Fill missing passenger counts with 0. Apply after the passenger rule, which would drop the filled rows."""
    return trips.na.fill(0, ["passenger_count"])
