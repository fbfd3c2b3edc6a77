"""Approximate metrics for dashboards, trading bounded error for lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.estimates import (
    distinct_bases,
    duration_percentiles,
    frequent_routes,
)
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import load_all_trips
from tripyard.services import YELLOW
from tripyard.sources.tables import load_table

FREQUENT_SHARE = 0.0015


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct dispatch bases per for-hire month and overall (dataset ``all``)."""
    return distinct_bases(load_table(spark, data_dir, "fhv_trips"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yellow trip duration percentiles per pickup location. Unlike the max, they are robust to stuck meters."""
    return duration_percentiles(load_table(spark, data_dir, "yellow_trips"), YELLOW)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.15% of trips with both locations, across all services."""
    return frequent_routes(load_all_trips(spark, data_dir), FREQUENT_SHARE)


APPROX_FREQUENT_ROUTES_SQL = f"""
    SELECT pulocationid, dolocationid, count(*) AS approx_trips FROM {sql.ALL_TRIPS}
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid QUALIFY count(*) >= {FREQUENT_SHARE} * sum(count(*)) OVER ()
"""
