"""Feature drift detection against a saved model's training statistics. The training data itself is not needed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.casts import text_literal
from tripyard.models.linear import LinearModel, TrainingSummary
from tripyard.session import create_local_df

_STATISTICS_SCHEMA = (
    "feature string, train_min double, train_max double, train_mean double, train_stddev double, "
    "train_nulls bigint, train_categories bigint"
)


def feature_statistics(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return one row of training statistics per feature. Columns that do not apply to the feature's type are null."""
    summary = _get_training_summary(model)
    rows = [(name, *astuple(stats), None) for name, stats in summary.numbers.items()]
    for name, counts in summary.category_rows.items():
        rows.append(
            (
                name,
                None,
                None,
                None,
                None,
                counts.get(None, 0),
                len(counts.keys() - {None}),
            )
        )
    return create_local_df(spark, rows, _STATISTICS_SCHEMA)


def has_seen_categories(model: LinearModel) -> Column:
    """Return whether all of a row's categorical values, including nulls, were seen in training."""
    conditions = (
        _is_in_categories(name, counts, None in counts)
        for name, counts in _get_training_summary(model).category_rows.items()
    )
    return reduce(and_, conditions, F.lit(True))


def feature_drift(df: DataFrame, model: LinearModel, group_col: str) -> DataFrame:
    """Compute row count, null count, mean and ``n_outside`` per group and feature, joined to ``feature_statistics``.

    ``n_outside`` counts values outside the training range or in an unseen category. All features are aggregated in a
    single pass.
    """
    summary = _get_training_summary(model)

    def build_stats(name: str, mean: Column, is_in_domain: Column) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("null_count"),
            mean.cast("double").alias("mean"),
            (F.count(name) - F.count_if(is_in_domain)).alias("n_outside"),
        )

    aggs = [
        build_stats(name, F.avg(name), F.col(name).between(stats.low, stats.high))
        for name, stats in summary.numbers.items()
    ]
    aggs += [
        build_stats(name, F.lit(None), _is_in_categories(name, seen, False))
        for name, seen in summary.category_rows.items()
    ]
    observed_df = (
        df.groupBy(group_col)
        .agg(F.array(*aggs).alias("features"))
        .select(group_col, F.inline("features"))
    )
    baseline_df = feature_statistics(df.sparkSession, model).drop("train_nulls")
    return observed_df.join(F.broadcast(baseline_df), "feature").select(
        *observed_df.columns, *baseline_df.columns[1:]
    )


def _get_training_summary(model: LinearModel) -> TrainingSummary:
    if model.training is None:
        raise ValueError(
            "this model was stored without feature statistics; train it again"
        )
    return model.training


def _is_in_categories(
    name: str, categories: Iterable[str | None], allow_null: bool
) -> Column:
    literals = ", ".join(
        text_literal(category) for category in categories if category is not None
    )
    return F.when(F.isnull(name), allow_null).otherwise(
        F.expr(f"string({name}) IN ({literals})" if literals else "FALSE")
    )
