"""The tip model: predicts tip amount from passenger count, distance, locations, fare, tolls and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.models.fitting import LeastSquares
from tripyard.models.linear import Formula, LinearModel
from tripyard.models.split import mark_training
from tripyard.models.store import ModelStore
from tripyard.models.tuning import Trial, best_trial, run_trials, build_penalty_grid
from tripyard.operators.cleaning import passes_fare_rule
from tripyard.operators.conform import retype
from tripyard.services import Schema

TIP_FORMULA = Formula(
    label="tip_amount",
    numeric=("passenger_count", "trip_distance", "fare_amount", "tolls_amount"),
    categorical=("pulocationid", "dolocationid", "payment_type"),
)

# Schema of the feature table.
TIP_SCHEMA: Schema = {
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "string",
    "dolocationid": "string",
    "payment_type": "string",
    "fare_amount": "double",
    "tolls_amount": "double",
    "tip_amount": "double",
}

# Hyperparameter search space.
TRIALS = 5
MAX_PARALLEL_TRIALS = 2
L1_RANGE = (0.0, 20.0)
L2_CANDIDATES = (0.0, 0.1, 1.0, 10.0)


def tip_features(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the ``TIP_SCHEMA`` columns. Category codes are cast via bigint, so 1.0 becomes ``1``."""
    int_codes_df = retype(
        trips.select(*extra_cols, *TIP_SCHEMA),
        dict.fromkeys(TIP_FORMULA.categorical, "bigint"),
    )
    return retype(int_codes_df, TIP_SCHEMA)


def tip_features_with_fare(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the feature table: ``tip_features`` for trips that pass the fare rule."""
    return tip_features(trips.filter(passes_fare_rule()), *extra_cols)


def labelled_features(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the training and evaluation data: ``tip_features_with_fare`` rows with a non-null tip."""
    return tip_features_with_fare(trips, *extra_cols).filter(
        F.col(TIP_FORMULA.label).isNotNull()
    )


def split_tips(trips: DataFrame) -> DataFrame:
    """Return labelled rows with an ``in_training`` flag, given a Parquet scan of trips or of the feature table."""
    return mark_training(labelled_features(trips))


def fit_on_all_trips(trips: DataFrame) -> LinearModel:
    """Fit the final model on all labelled rows with no holdout set, for use after model selection."""
    return LeastSquares(labelled_features(trips), TIP_FORMULA).fit()


def train_tip_model(split_df: DataFrame, store: ModelStore, name: str) -> None:
    """Fit the model on the training rows from ``split_tips`` and save it as ``name``."""
    store.save(
        name,
        LeastSquares(split_df, TIP_FORMULA, F.col("in_training").cast("int")).fit(),
    )


def tune_tip_model(split_df: DataFrame, store: ModelStore, name: str) -> list[Trial]:
    """Tune the penalties on the output of ``split_tips``, save the best model as ``name`` and return all trials."""
    trials = run_trials(
        split_df,
        TIP_FORMULA,
        build_penalty_grid(TRIALS, L1_RANGE, L2_CANDIDATES),
        MAX_PARALLEL_TRIALS,
    )
    store.save(name, best_trial(trials).model)
    return trials
