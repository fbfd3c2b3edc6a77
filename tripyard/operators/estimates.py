"""Approximate aggregations with stated error bounds. All use partial aggregation, so they tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import duration_seconds
from tripyard.services import Service

SKETCH_BITS = 14
"""A theta sketch with 2**14 entries is exact up to that cardinality and has a 0.8% standard error above it."""

RANK_ACCURACY = 2000
"""Accuracy for ``percentile_approx``. The relative rank error within a group is at most ``1 / RANK_ACCURACY``."""


def distinct_bases(trips: DataFrame) -> DataFrame:
    """Count trips and approximate distinct dispatch bases per dataset, with a total row under the dataset ``all``.

    The total row merges the monthly sketches to avoid a second scan of the trips.
    """
    base = F.col("dispatching_base_num")
    # Hash first: the sketch ignores empty strings, which count as a base number here.
    base_hash = F.when(base.isNotNull(), F.xxhash64(base))
    monthly = trips.groupBy("dataset").agg(
        F.count("*").alias("n_trips"),
        F.theta_sketch_agg(base_hash, SKETCH_BITS).alias("sketch"),
    )
    overall = monthly.agg(
        F.lit("all").alias("dataset"),
        F.coalesce(F.sum("n_trips"), F.lit(0)).alias("n_trips"),
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    )
    estimate = F.theta_sketch_estimate("sketch").alias("approx_bases")
    return monthly.unionByName(overall).select("dataset", "n_trips", estimate)


def duration_percentiles(
    trips: DataFrame, service: Service, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles (``pN_seconds``) per pickup location, using only trips with both timestamps."""
    timed_trips = trips.dropna(subset=[service.pickup, service.dropoff])
    seconds = duration_seconds(service.pickup, service.dropoff)
    summary = timed_trips.groupBy("pulocationid").agg(
        F.count("*").alias("n_trips"),
        F.percentile_approx(
            seconds, [pct / 100 for pct in percentiles], RANK_ACCURACY
        ).alias("seconds"),
    )
    columns = (
        F.col("seconds")[index].alias(f"p{pct}_seconds")
        for index, pct in enumerate(percentiles)
    )
    return summary.select("pulocationid", "n_trips", *columns)


def frequent_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Return the location pairs that account for at least ``min_share`` of the trips with both locations.

    Route cardinality is low enough that a task's partial counts are no larger than a frequent-items sketch would be,
    so ``approx_trips`` is an exact count.
    """
    route_keys = ["pulocationid", "dolocationid"]
    counts = (
        trips.dropna(subset=route_keys)
        .groupBy(*route_keys)
        .agg(F.count("*").alias("approx_trips"))
    )
    return counts.filter(
        F.col("approx_trips") >= counts.agg(F.sum("approx_trips") * min_share).scalar()
    )
