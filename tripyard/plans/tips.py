"""Plans that train the tip model on yellow trips, evaluate it and use it for prediction."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.tip_pipeline import train_and_predict_from_table
from tripyard.models import tips
from tripyard.models.drift import feature_drift
from tripyard.models.fitting import LeastSquares
from tripyard.models.linear import Formula, LinearModel, Penalty
from tripyard.models.metrics import (
    describe_features,
    error_by,
    evaluate,
    evaluate_on_new_rows,
)
from tripyard.models.scoring import explain, predict
from tripyard.models.split import split_rows
from tripyard.models.store import ModelStore
from tripyard.models.tips import TIP_FORMULA
from tripyard.models.tuning import trial_table
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import partition_yellow_csv
from tripyard.session import create_local_df
from tripyard.sources.tables import load_table
from tripyard.workspace import Workspace

MODEL_NAME = "tip_model"


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed table of the seven features and the tip label for yellow trips with a non-zero fare."""
    features = tips.tip_features_with_fare(load_table(spark, data_dir, "yellow_trips"))
    return Workspace(spark).table("tip_features").replace(features).read()


TIP_FEATURE_TABLE_SQL = f"""
    SELECT {sql.to_exact_integer("passenger_count", "bigint")} AS passenger_count, trip_distance,
           pulocationid::VARCHAR AS pulocationid, dolocationid::VARCHAR AS dolocationid,
           payment_type::VARCHAR AS payment_type, fare_amount, tolls_amount, tip_amount
    FROM {sql.YELLOW_ROWS} WHERE fare_amount != 0
"""


def tip_data_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to ``train`` or ``eval`` using a deterministic 80/20 split."""
    return split_rows(
        tips.labelled_features(load_table(spark, data_dir, "yellow_trips"))
    )


def tip_model_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, cardinality and null counts for each feature over the labelled rows."""
    labelled_df = tips.labelled_features(load_table(spark, data_dir, "yellow_trips"))
    return describe_features(labelled_df, TIP_FORMULA, Workspace(spark))


_FEATURE_ROWS = (
    [f"""
    SELECT '{name}' AS feature, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value, avg({name}) AS mean,
           median({name}) AS median, stddev_samp({name}) AS stddev, NULL::BIGINT AS category_count,
           count(*) - count({name}) AS null_count
    FROM labelled
    """ for name in TIP_FORMULA.numeric]
    + [
        f"SELECT '{name}', NULL, NULL, NULL, NULL, NULL, count(DISTINCT {name}), count(*) - count({name}) FROM labelled"
        for name in TIP_FORMULA.categorical
    ]
)
TIP_MODEL_FEATURE_INFO_SQL = f"""
    WITH labelled AS (FROM ({TIP_FEATURE_TABLE_SQL}) WHERE tip_amount IS NOT NULL) {" UNION ALL ".join(_FEATURE_ROWS)}
"""


def tip_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on 80% of the labelled rows, save it to the model store, and return its weights."""
    _, model = _train_and_load(spark, data_dir, Workspace(spark))
    return model.weights(spark)


def tip_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six regression metrics for the saved model over all labelled rows."""
    workspace = Workspace(spark)
    _, model = _train_and_load(spark, data_dir, workspace)
    return evaluate(
        tips.labelled_features(load_table(spark, data_dir, "yellow_trips")),
        model,
        workspace,
    )


def tip_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row with the saved model's prediction and its train/eval assignment."""
    split_df, model = _train_and_load(spark, data_dir, Workspace(spark))
    return predict(split_df, model)


def tip_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of ``tip_model_predict`` with the top three contributing features per prediction."""
    split_df, model = _train_and_load(spark, data_dir, Workspace(spark))
    return explain(split_df, model, top=3)


def tip_model_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try five regularisation settings, save the best model, and return each trial's held-out error."""
    split_df = tips.split_tips(load_table(spark, data_dir, "yellow_trips"))
    store = ModelStore(spark, Workspace(spark).path("models"))
    return trial_table(spark, tips.tune_tip_model(split_df, store, "tuned_tip_model"))


def tip_penalty_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised numeric feature weights for each combination of L1 range endpoint and L2 candidate."""
    labelled_df = tips.labelled_features(load_table(spark, data_dir, "yellow_trips"))
    solver = LeastSquares(labelled_df, Formula(TIP_FORMULA.label, TIP_FORMULA.numeric))
    weights = [
        (l1, l2, feature, weight)
        for l1, l2 in itertools.product(tips.L1_RANGE, tips.L2_CANDIDATES)
        for feature, weight in solver.standardised_slopes(Penalty(l1, l2)).items()
    ]
    return create_local_df(
        spark, weights, "l1_reg double, l2_reg double, feature string, weight double"
    )


def tip_model_monthly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all labelled rows and report bias and RMSE per monthly dataset to reveal drift."""
    trips = load_table(spark, data_dir, "yellow_trips")
    errors = error_by(
        tips.labelled_features(trips, "dataset"),
        tips.fit_on_all_trips(trips),
        "dataset",
    )
    return errors.toDF("dataset", "n_trips", "mean_tip", "mean_predicted_tip", "rmse")


def csv_to_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two years of yellow CSV through external, day-partitioned and feature tables, then train and predict."""
    workspace = Workspace(spark)
    trips_table = partition_yellow_csv(spark, data_dir, workspace)
    return train_and_predict_from_table(
        trips_table, ModelStore(spark, workspace.path("models")), MODEL_NAME
    )


def stored_model_evaluate_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved yellow model on all green trips and on the subset with no unseen categories."""
    workspace = Workspace(spark)
    model = _train_from_feature_table(spark, data_dir, workspace)
    return evaluate_on_new_rows(
        tips.labelled_features(load_table(spark, data_dir, "green_trips")),
        model,
        workspace,
    )


def stored_model_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in each green dataset against the saved yellow model's training data."""
    model = _train_from_feature_table(spark, data_dir, Workspace(spark))
    return feature_drift(
        tips.tip_features(load_table(spark, data_dir, "green_trips"), "dataset"),
        model,
        "dataset",
    )


_DRIFT_ROWS = (
    [f"""
    SELECT dataset, '{name}' AS feature, count(*) AS n_rows, count(*) - count({name}) AS null_count,
           avg({name}) AS mean, count({name}) - count(*) FILTER ({name} BETWEEN train_min AND train_max) AS n_outside,
           train_min, train_max, train_mean, train_stddev, NULL::BIGINT AS train_categories
    FROM checked, (
        SELECT min({name})::DOUBLE AS train_min, max({name})::DOUBLE AS train_max, avg({name}) AS train_mean,
               stddev_samp({name}) AS train_stddev
        FROM labelled
    ) GROUP BY ALL
    """ for name in TIP_FORMULA.numeric]
    + [f"""
    SELECT dataset, '{name}', count(*), count(*) - count({name}), NULL,
           count({name}) - count(*) FILTER ({name}::VARCHAR IN (SELECT {name} FROM labelled)),
           NULL, NULL, NULL, NULL, (SELECT count(DISTINCT {name}) FROM labelled)
    FROM checked GROUP BY dataset
    """ for name in TIP_FORMULA.categorical]
)
STORED_MODEL_FEATURE_DRIFT_SQL = f"""
    WITH labelled AS (FROM ({TIP_FEATURE_TABLE_SQL}) WHERE tip_amount IS NOT NULL), checked AS (
        SELECT * REPLACE ({sql.to_exact_integer("passenger_count", "bigint")} AS passenger_count,
                          {sql.to_exact_integer("payment_type", "bigint")} AS payment_type)
        FROM {sql.GREEN_ROWS}
    ) {" UNION ALL ".join(_DRIFT_ROWS)}
"""


def _train_from_feature_table(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> LinearModel:
    """Write the yellow feature table, train on all its labelled rows, then save and reload the model."""
    feature_table = workspace.table("tip_features").replace(
        tips.tip_features_with_fare(load_table(spark, data_dir, "yellow_trips"))
    )
    store = ModelStore(spark, workspace.path("models"))
    store.save(MODEL_NAME, tips.fit_on_all_trips(feature_table.read()))
    return store.load(MODEL_NAME)


def _train_and_load(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> tuple[DataFrame, LinearModel]:
    store = ModelStore(spark, workspace.path("models"))
    split_df = tips.split_tips(load_table(spark, data_dir, "yellow_trips"))
    tips.train_tip_model(split_df, store, MODEL_NAME)
    return split_df, store.load(MODEL_NAME)
