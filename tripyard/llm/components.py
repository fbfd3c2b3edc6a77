"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.steps import CheckpointStore, aggregate_by_key


def connected_components(pairs: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
    """Given a two-column edge list, return each ``doc_id`` with its ``component_id``, the smallest reachable id.

    The smallest id in each component is omitted. Each step is a per-id minimum followed by a join, so high-degree
    nodes are pre-aggregated and split like any other skewed key.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        edges = checkpoints.keep(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("high").alias("doc_id"), F.col("low").alias("component_id")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = aggregate_by_key(edges, "high", F.min("low")).toDF("low", "lower")
    return edges.join(min_neighbours, "low", "left").select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    edges_with_min = edges.join(
        aggregate_by_key(edges, "high", F.min("low").alias("lowest")), "high"
    )
    is_min = F.col("low") == F.col("lowest")
    endpoints = F.when(is_min, F.col("high")).otherwise(F.col("low")).alias(
        "high"
    ), F.col("lowest").alias("low")
    return edges_with_min.groupBy(*endpoints).agg(
        F.max(F.col("moved") | ~is_min).alias("moved")
    )
