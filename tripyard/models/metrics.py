"""Feature summary statistics and model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.models.drift import has_seen_categories
from tripyard.models.linear import Formula, LinearModel
from tripyard.models.scoring import predict
from tripyard.operators.conform import union_all
from tripyard.operators.medians import exact_medians
from tripyard.session import run_in_parallel
from tripyard.workspace import Workspace

_STATISTICS = {
    "min_value": "double",
    "max_value": "double",
    "mean": "double",
    "median": "double",
    "stddev": "double",
    "category_count": "bigint",
}


def describe_features(
    df: DataFrame, formula: Formula, workspace: Workspace
) -> DataFrame:
    """Return one row per feature with its null count and either numeric summary statistics or its category count.

    The input is scanned once to compute each feature's value counts. All statistics are derived from those counts,
    which are materialized in ``workspace``.
    """
    names, freq = formula.features, F.col("_copies")
    feature = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in names))
    grouped = df.groupingSets([[name] for name in names], *names)
    counts_df = workspace.materialize(
        grouped.agg(feature.alias("_feature"), F.count("*").alias("_copies"))
    )
    medians = exact_medians(counts_df, formula.numeric, "_copies")
    n_non_null = {
        name: F.sum(F.when(F.isnotnull(name), freq)) for name in formula.numeric
    }
    means = counts_df.agg(
        F.array(
            *(
                F.sum(freq * F.col(name).cast("double")) / n_non_null[name]
                for name in n_non_null
            )
        )
    ).first()[0]

    def build_summary(name: str, **statistics: Column) -> Column:
        null_count = F.coalesce(
            F.sum(F.when((F.col("_feature") == name) & F.isnull(name), freq)), F.lit(0)
        )
        values = (
            statistics.get(field, F.lit(None)).cast(dtype).alias(field)
            for field, dtype in _STATISTICS.items()
        )
        return F.struct(
            F.lit(name).alias("feature"), *values, null_count.alias("null_count")
        )

    summaries = [
        build_summary(
            name,
            min_value=F.min(name),
            max_value=F.max(name),
            mean=F.lit(mean),
            median=F.lit(medians[name]),
            stddev=F.sqrt(
                F.try_divide(
                    F.sum(freq * (F.col(name) - mean) ** 2), n_non_null[name] - 1
                )
            ),
        )
        for name, mean in zip(formula.numeric, means)
    ]
    summaries += [
        build_summary(name, category_count=F.count(name))
        for name in formula.categorical
    ]
    return counts_df.agg(F.array(*summaries).alias("features")).select(
        F.inline("features")
    )


def evaluate(df: DataFrame, model: LinearModel, workspace: Workspace) -> DataFrame:
    """Return one row with the row count and six regression metrics for labelled data. Undefined metrics are null.

    Labels and predictions are materialized in ``workspace``, because the exact median needs several passes.
    """
    formula = model.formula
    return _compute_metrics(
        workspace.materialize(
            predict(df, model).select(formula.label, formula.prediction)
        ),
        formula,
    )


def evaluate_on_new_rows(
    df: DataFrame, model: LinearModel, workspace: Workspace
) -> DataFrame:
    """Compute the ``evaluate`` metrics per ``scope``: ``all`` rows, and those with only ``seen`` categories."""
    formula = model.formula
    is_seen = has_seen_categories(model).alias("is_seen")
    scored_df = workspace.materialize(
        predict(df, model).select(formula.label, formula.prediction, is_seen)
    )
    scopes = {"all": scored_df, "seen": scored_df.filter("is_seen")}

    def evaluate_scope(scope: str) -> DataFrame:
        return _compute_metrics(scopes[scope], formula).select(
            F.lit(scope).alias("scope"), "*"
        )

    return union_all(run_in_parallel(df.sparkSession, evaluate_scope, scopes))


def error_by(df: DataFrame, model: LinearModel, group_col: str) -> DataFrame:
    """Compute row count, mean label, mean prediction and ``rmse`` per group. The difference in means is the bias."""
    label = F.col(model.formula.label)
    prediction = F.col(model.formula.prediction)
    return (
        predict(df, model)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(label).alias("mean_label"),
            F.avg(prediction).alias("mean_prediction"),
            F.sqrt(F.avg((label - prediction) ** 2)).alias("rmse"),
        )
    )


def _compute_metrics(scored_df: DataFrame, formula: Formula) -> DataFrame:
    label = F.col(formula.label)
    prediction = F.col(formula.prediction)
    error = label - prediction
    median = exact_medians(scored_df.select(F.abs(error).alias("miss")), ["miss"])[
        "miss"
    ]
    return scored_df.agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error**2).alias("mean_squared_error"),
        F.avg((_clipped_log1p(label) - _clipped_log1p(prediction)) ** 2).alias(
            "mean_squared_log_error"
        ),
        F.lit(median).cast("double").alias("median_absolute_error"),
        (1 - F.try_divide(F.avg(error**2), F.var_pop(label))).alias("r2_score"),
        (
            1 - F.try_divide(F.avg(error**2) - F.avg(error) ** 2, F.var_pop(label))
        ).alias("explained_variance"),
    )


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0.0)))
