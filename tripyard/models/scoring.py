"""Predictions and feature attributions. Both use only column expressions and lookup joins, so they support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.models.linear import LinearModel
from tripyard.models.moments import centred
from tripyard.operators.lookup import BROADCAST_BYTES, Lookup
from tripyard.session import create_local_df


def predict(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_<label>``. Predictions are finite even for null features and unseen categories."""
    return predict_all(df, [model], [model.formula.prediction])


def predict_all(
    df: DataFrame, models: Sequence[LinearModel], output_cols: Sequence[str]
) -> DataFrame:
    """Add one prediction column per model. The models must have the same formula, and share one set of joins."""
    joined_df, model_terms = _build_feature_terms(df, models)
    predictions = (
        sum(terms.values(), F.lit(model.baseline))
        for model, terms in zip(models, model_terms)
    )
    return joined_df.select(
        *df.columns, *(pred.alias(name) for pred, name in zip(predictions, output_cols))
    )


def explain(df: DataFrame, model: LinearModel, top: int = 3) -> DataFrame:
    """Add the prediction and its additive breakdown into three columns.

    ``baseline`` is the mean training prediction, ``top_features`` holds the ``top`` attributions by absolute value
    (ties broken by feature name), and ``other_attribution`` is the sum of the remaining attributions.
    """
    joined_df, (terms,) = _build_feature_terms(df, [model])
    features = sorted(terms)
    # Store the feature index instead of its name, because numbers sort several times faster than strings.
    entries = (
        F.struct(
            -F.abs(terms[name]), F.lit(i).alias("place"), terms[name].alias("term")
        )
        for i, name in enumerate(features)
    )
    ranked = [F.col("_ranked")[rank] for rank in range(len(features))]
    top_features = (
        F.struct(
            F.lit(features)[entry["place"]].alias("feature"),
            entry["term"].alias("attribution"),
        )
        for entry in ranked[:top]
    )
    return joined_df.withColumn("_ranked", F.sort_array(F.array(*entries))).select(
        *df.columns,
        sum(terms.values(), F.lit(model.baseline)).alias(model.formula.prediction),
        F.lit(model.baseline).alias("baseline"),
        F.array(*top_features).alias("top_features"),
        sum((entry["term"] for entry in ranked[top:]), F.lit(0.0)).alias(
            "other_attribution"
        ),
    )


def _build_feature_terms(
    df: DataFrame, models: Sequence[LinearModel]
) -> tuple[DataFrame, list[dict[str, Column]]]:
    """Return ``df`` joined with the category effects, and each model's per-feature contribution expressions."""
    formula = models[0].formula
    for name in formula.categorical:
        keyed_df = df.withColumn("_category", F.col(name).cast("string"))
        df = _build_effect_lookup(df, models, name).attach(
            keyed_df, "_category", f"_{name}_effects"
        )
    return df, [
        {
            **{
                name: centred(name, model.means[name]) * slope
                for name, slope in model.slopes.items()
            },
            **{
                name: F.coalesce(F.col(f"_{name}_effects")[i], F.lit(0.0))
                for name in formula.categorical
            },
        }
        for i, model in enumerate(models)
    ]


def _build_effect_lookup(
    df: DataFrame, models: Sequence[LinearModel], feature: str
) -> Lookup:
    """Build a lookup from each category of ``feature`` to its effect in every model."""
    categories = dict.fromkeys(
        category for model in models for category in model.effects[feature]
    )
    entries = [
        (category, [model.effects[feature].get(category, 0.0) for model in models])
        for category in categories
    ]
    size_bytes = sum(
        len((category or "").encode()) + 8 * len(models) for category in categories
    )
    lookup_df = create_local_df(
        df.sparkSession, entries, "category string, effects array<double>"
    )
    return Lookup(lookup_df, is_small=size_bytes <= BROADCAST_BYTES, match_nulls=True)
