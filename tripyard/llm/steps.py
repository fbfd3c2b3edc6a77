"""Helpers that avoid recomputation and clean up shuffle files in multi-stage jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.batches import limit_arrow_batch_size
from tripyard.session import scoped_settings
from tripyard.workspace import Workspace


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def aggregate_by_key(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Compute ``agg_exprs`` per ``key``, for joining back to a DataFrame that may be skewed on that key.

    Spark's skew join optimisation applies only when both sides come directly from a shuffle. The join would reuse a
    plain aggregate's output partitioning, so the key is also emitted as an aggregate to force a new shuffle.
    """
    return (
        df.groupBy(F.col(key).alias("_grouped"))
        .agg(F.first(key).alias(key), *agg_exprs)
        .drop("_grouped")
    )


def nondeterministic_arrow_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF so the optimiser cannot inline it into a later filter and run it twice."""
    return F.arrow_udf(func, return_type).asNondeterministic()


class CheckpointStore:
    """Checkpoint intermediate results to the cluster's shared storage so they survive executor loss."""

    def __init__(self, spark: SparkSession) -> None:
        limit_arrow_batch_size(spark)
        self._spark = spark
        self._workspace = Workspace(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. Its upstream shuffle files are no longer needed, so Spark deletes them immediately."""
        with scoped_settings(
            self._spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return self._workspace.materialize(df)
