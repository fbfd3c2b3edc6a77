"""Train and save a tip model from a warehouse trips table. Each step reads the previous step's persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripyard.models import tips
from tripyard.models.scoring import predict
from tripyard.models.store import ModelStore
from tripyard.sources.warehouse import Table


def train_and_predict_from_table(
    trips: Table, store: ModelStore, model_name: str
) -> DataFrame:
    """Write ``<trips>_tip_features``, train ``model_name`` on it, then reload the model and score every labelled row.

    A rerun overwrites both the feature table and the model.
    """
    feature_table = Table(trips.spark, f"{trips.name}_tip_features").replace(
        tips.tip_features_with_fare(trips.read())
    )
    split_df = tips.split_tips(feature_table.read())
    tips.train_tip_model(split_df, store, model_name)
    return predict(split_df, store.load(model_name))
