"""Tests for the linear models, checked against NumPy's dense least squares and optimality conditions."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    connect_duckdb,
    get_physical_plan,
    collect_sorted,
    write_lines,
)
from tripyard.models import fitting
from tripyard.models.drift import feature_drift, feature_statistics
from tripyard.models.fitting import LeastSquares
from tripyard.models.linear import Formula, LinearModel, Penalty
from tripyard.models.metrics import describe_features, evaluate, evaluate_on_new_rows
from tripyard.models.scoring import explain, predict
from tripyard.models.split import mark_training, split_rows
from tripyard.models.store import ModelStore
from tripyard.models.tips import TIP_FORMULA, split_tips, tune_tip_model
from tripyard.models.tuning import best_trial
from tripyard.models.wide import fit_iteratively
from tripyard.plans import sql_parts, streams, tips, warehouse
from tripyard.session import create_local_df
from tripyard.sources.tables import load_table

LABELLED_SQL = f"FROM ({tips.TIP_FEATURE_TABLE_SQL}) WHERE tip_amount IS NOT NULL"
TOY_FORMULA = Formula("y", ("x", "twice_x", "constant", "unknown"), ("colour", "shade"))
TOY_SCHEMA = "x double, twice_x double, constant double, unknown double, colour string, shade string, y double"


def build_design_matrix(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, formula: Formula
) -> np.ndarray:
    """Build a dense design matrix: intercept, mean-imputed numeric features and one-hot categories from ``train_pdf``."""
    columns = [np.ones(len(pdf))]
    for name in formula.numeric:
        columns.append(
            pdf[name]
            .astype(float)
            .fillna(train_pdf[name].astype(float).mean())
            .fillna(0)
        )
    for name in formula.categorical:
        values = pdf[name].fillna("<null>").to_numpy()
        columns += [
            values == category for category in train_pdf[name].fillna("<null>").unique()
        ]
    return np.column_stack(columns).astype(float)


def dense_predictions(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, formula: Formula = TIP_FORMULA
) -> np.ndarray:
    weights, *_ = np.linalg.lstsq(
        build_design_matrix(train_pdf, train_pdf, formula),
        train_pdf[formula.label].to_numpy(),
        rcond=1e-12,
    )
    return build_design_matrix(pdf, train_pdf, formula) @ weights


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


@pytest.fixture(scope="module")
def toy(spark):
    rng, rows = random.Random(3), []
    for _ in range(300):
        x = rng.choice([None, *range(20)])
        colour = rng.choice([None, "", "red", "blue"])
        y = (x or 4) * 0.5 + len(colour or "x") + rng.gauss(0, 1)
        rows.append(
            (x, x and 2 * x, 0.3, None, colour, rng.choice([colour, "dark"]), y)
        )
    return create_local_df(spark, rows, TOY_SCHEMA)


def test_fit_recovers_slope_and_intercept(spark):
    df = create_local_df(spark, [(x, 2 * x + 1) for x in range(10)], "x int, y double")
    weights = LeastSquares(df, Formula("y", ("x",))).fit().weights(spark)
    assert_rows(weights, [("intercept", None, 1.0, None), ("x", None, 2.0, 4.5)])


def test_fit_handles_collinear_constant_and_null_features(toy):
    model = LeastSquares(toy, TOY_FORMULA).fit()
    scored_pdf = predict(toy, model).toPandas()
    assert model.slopes["constant"] == model.slopes["unknown"] == 0
    assert scored_pdf.predicted_y.to_numpy() == pytest.approx(
        dense_predictions(scored_pdf, scored_pdf, TOY_FORMULA), abs=1e-9
    )


@pytest.mark.parametrize("penalty", [Penalty(), Penalty(l1=40, l2=10)])
def test_iterative_solver_matches_direct_solver(toy, penalty):
    weight = F.when(F.col("x") > 10, 3).when(F.col("colour") == "red", 0).otherwise(1)
    direct = LeastSquares(toy, TOY_FORMULA, weight).fit(penalty)
    iterative = fit_iteratively(toy.coalesce(2), TOY_FORMULA, penalty, weight)
    expected, actual = (
        predict(toy, model).toPandas().predicted_y.to_numpy()
        for model in (direct, iterative)
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_exceeding_max_width_raises_instead_of_switching_solver(toy):
    LeastSquares(toy, TOY_FORMULA, max_width=13)
    for max_width in (12, 2):
        with pytest.raises(ValueError, match="fit_iteratively"):
            LeastSquares(toy, TOY_FORMULA, max_width=max_width)


def test_fit_raises_on_non_convergence(toy, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        LeastSquares(toy, TOY_FORMULA).fit(Penalty(l1=40))
    with pytest.raises(ArithmeticError):
        fit_iteratively(toy.coalesce(2), TOY_FORMULA, max_iterations=2)


def test_training_scans_input_twice_and_describe_features_once(spark, toy, workspace):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    instrumented_df = toy.coalesce(1).mapInArrow(count_scan, toy.schema)
    LeastSquares(instrumented_df, TOY_FORMULA).fit()
    assert scan_count.value == 2
    describe_features(instrumented_df, TOY_FORMULA, workspace).collect()
    assert scan_count.value == 3


def test_mark_training_splits_duplicates_proportionally_without_shuffle(
    spark, workspace
):
    marked_df = mark_training(
        workspace.materialize(
            spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
        )
    )
    holdout_counts = Counter(
        value == -1
        for value, in_training in collect_sorted(marked_df)
        if not in_training
    )
    assert (holdout_counts[True], holdout_counts[False]) == pytest.approx(
        (2_000, 4_000), rel=0.02
    )
    assert "Exchange" not in get_physical_plan(marked_df)


def test_saved_model_retains_training_statistics(spark, workspace):
    formula = Formula("y", ("x", "blank"), ("kind",))
    schema = "x double, blank double, kind string, y double"
    train_df = create_local_df(
        spark,
        [(1, None, "a", 1), (3, None, "a", 3), (None, None, None, 9), (50, 1, "b", 0)],
        schema,
    )
    store = ModelStore(spark, workspace.path("models"))
    store.save("small", LeastSquares(train_df, formula, F.expr("int(y > 0)")).fit())
    model = store.load("small")
    new_df = create_local_df(
        spark, [(3, 0, "a", 4), (4, None, "b", 0), (None, None, None, 7)], schema
    )

    expected_stats = [
        ("x", 1.0, 3.0, 2.0, 2**0.5, 1, None),
        ("blank", *[None] * 4, 3, None),
        ("kind", *[None] * 4, 1, 1),
    ]
    assert_rows(feature_statistics(spark, model), expected_stats)
    drift_df = feature_drift(new_df.withColumn("month", F.lit(1)), model, "month")
    expected_drift = [
        ("x", 3, 1, 3.5, 1),
        ("blank", 3, 2, 0.0, 1),
        ("kind", 3, 1, None, 1),
    ]
    assert_rows(
        drift_df.select("feature", "n_rows", "null_count", "mean", "n_outside"),
        expected_drift,
    )
    metrics_by_scope = {
        row.scope: row
        for row in evaluate_on_new_rows(new_df, model, workspace).collect()
    }
    assert (metrics_by_scope["all"].n_rows, metrics_by_scope["seen"].n_rows) == (3, 2)
    assert (
        metrics_by_scope["seen"].mean_absolute_error,
        metrics_by_scope["seen"].mean_squared_error,
    ) == pytest.approx((1.5, 2.5))


def test_sample_weights_are_equivalent_to_duplicating_rows(toy):
    duplicated = LeastSquares(toy.union(toy.where("x > 10")), TOY_FORMULA).fit(
        Penalty(5, 1)
    )
    weighted = LeastSquares(
        toy, TOY_FORMULA, F.when(F.col("x") > 10, 2).otherwise(1)
    ).fit(Penalty(5, 1))
    assert weighted.slopes == pytest.approx(duplicated.slopes)
    assert weighted.effects["colour"] == pytest.approx(duplicated.effects["colour"])


def test_strong_l1_penalty_zeroes_coefficients(toy):
    assert set(
        LeastSquares(toy, TOY_FORMULA).standardised_slopes(Penalty(l1=1e6)).values()
    ) == {0.0}


def test_empty_training_set_predicts_zero(toy, caplog):
    for solver in (
        LeastSquares(toy.limit(0), TOY_FORMULA),
        LeastSquares(toy, TOY_FORMULA, weight=F.lit(0)),
    ):
        assert_rows(
            predict(toy, solver.fit()).select("predicted_y").distinct(), [(0.0,)]
        )
    assert "no rows to train on" in caplog.text


def test_unseen_categories_and_missing_values_predict_label_mean(spark, toy):
    model = LeastSquares(toy, TOY_FORMULA).fit()
    unseen_df = create_local_df(
        spark, [(None, None, None, 5.0, "green", "pale", None)], TOY_SCHEMA
    )
    assert_rows(
        predict(unseen_df, model).select("predicted_y"),
        [(toy.agg(F.avg("y")).first()[0],)],
    )


def test_explanations_break_ties_by_name(spark):
    formula = Formula("y", ("b", "a", "c"))
    model = LinearModel(
        formula, 10.0, {"b": 1.0, "a": -1.0, "c": 0.5}, dict.fromkeys("abc", 0.0), {}
    )
    explanation = explain(
        create_local_df(spark, [(2, 2, 2)], "a int, b int, c int"), model, top=2
    ).first()
    assert [tuple(entry) for entry in explanation.top_features] == [
        ("a", -2.0),
        ("b", 2.0),
    ]
    assert (
        explanation.predicted_y,
        explanation.baseline,
        explanation.other_attribution,
    ) == (11.0, 10.0, 1.0)


def test_model_store_loads_latest_complete_version_in_new_session(spark, toy, tmp_path):
    solver = LeastSquares(toy, TOY_FORMULA)
    store = ModelStore(spark, str(tmp_path))
    store.save("toy", solver.fit(Penalty(l2=1000)))
    store.save("toy", latest := solver.fit())
    # Simulate the partial output of an interrupted save.
    write_lines(tmp_path / "toy" / "version=3" / "part-0.parquet", "half a file")

    assert ModelStore(spark.newSession(), str(tmp_path)).load("toy") == latest
    with pytest.raises(FileNotFoundError):
        store.load("other")


def test_undefined_statistics_are_null(spark, workspace):
    formula = Formula("y", ("x",), ("kind",))
    df = create_local_df(spark, [(1.0, None, 2.0)], "x double, kind string, y double")
    assert_rows(
        evaluate(df, LeastSquares(df, formula).fit(), workspace),
        [(1, 0.0, 0.0, 0.0, 0.0, None, None)],
    )
    single_row_stats, empty_stats = (
        describe_features(input_df, formula, workspace)
        for input_df in (df, df.limit(0))
    )
    assert_rows(
        single_row_stats,
        [("x", *[1.0] * 4, None, None, 0), ("kind", *[None] * 5, 0, 1)],
    )
    assert_rows(empty_stats, [("x", *[None] * 6, 0), ("kind", *[None] * 5, 0, 0)])


def test_split_rows_splits_duplicates_proportionally_and_ignores_row_order(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    assignments = collect_sorted(split_rows(df))
    holdout_counts = Counter(
        value == -1 for value, split_name in assignments if split_name == "eval"
    )

    assert holdout_counts[True] == 2_000 and holdout_counts[False] == pytest.approx(
        4_000, rel=0.05
    )
    assert Counter(value for value, _ in assignments) == Counter(
        value for (value,) in collect_sorted(df)
    )
    assert (
        collect_sorted(split_rows(df.orderBy(F.desc("value")).repartition(5)))
        == assignments
    )


def test_tip_split_preserves_all_labelled_rows(spark, folder):
    split_df = tips.tip_data_split(spark, folder)
    assert_matches_sql(split_df.drop("split"), LABELLED_SQL, folder)
    fractions_df = split_df.rollup("payment_type").agg(
        F.count("*"), F.expr("avg(int(split = 'eval'))")
    )
    for _, n_rows, eval_fraction in fractions_df.collect():
        assert abs(eval_fraction - 0.2) <= 0.01 + 2 / n_rows**0.5


def test_predictions_and_metrics_match_least_squares(spark, folder):
    scored_df = tips.tip_model_predict(spark, folder)
    assert_matches_sql(
        scored_df.drop("in_training", "predicted_tip_amount"), LABELLED_SQL, folder
    )
    pdf = scored_df.toPandas()
    train_pdf = pdf[pdf.in_training]
    assert (
        0.7 < len(train_pdf) / len(pdf) < 0.9
        and np.isfinite(pdf.predicted_tip_amount).all()
    )
    assert train_pdf.predicted_tip_amount.to_numpy() == pytest.approx(
        dense_predictions(train_pdf, train_pdf), abs=1e-7
    )

    residuals = pdf.tip_amount - pdf.predicted_tip_amount
    log_residuals = np.log1p(pdf.tip_amount.clip(lower=0)) - np.log1p(
        pdf.predicted_tip_amount.clip(lower=0)
    )
    label_variance = pdf.tip_amount.var(ddof=0)
    metrics = (
        residuals.abs().mean(),
        (residuals**2).mean(),
        (log_residuals**2).mean(),
        residuals.abs().median(),
    )
    scores = (
        1 - (residuals**2).mean() / label_variance,
        1 - residuals.var(ddof=0) / label_variance,
    )
    assert_rows(
        tips.tip_model_evaluate(spark, folder),
        [(len(pdf), *map(float, metrics + scores))],
    )


def test_weights_and_attributions_reconstruct_predictions(spark, folder):
    weights = {
        (row.feature, row.category): row
        for row in tips.tip_model_train(spark, folder).collect()
    }
    rows = tips.tip_model_explain(spark, folder).collect()

    def compute_term(row, name):
        if name in TIP_FORMULA.categorical:
            return weights[name, row[name]].weight
        return weights[name, None].weight * (
            weights[name, None].fill_value if row[name] is None else row[name]
        )

    terms = np.array(
        [[compute_term(row, name) for name in TIP_FORMULA.features] for row in rows]
    )
    predictions = np.array([row.predicted_tip_amount for row in rows])
    in_training = [row.in_training for row in rows]
    assert terms.sum(axis=1) + weights["intercept", None].weight == pytest.approx(
        predictions, abs=1e-8
    )
    assert rows[0].baseline == pytest.approx(predictions[in_training].mean())

    for row, attributions in list(zip(rows, terms - terms[in_training].mean(axis=0)))[
        ::20
    ]:
        ranked = sorted(
            zip(TIP_FORMULA.features, attributions), key=lambda entry: -abs(entry[1])
        )
        assert [entry.feature for entry in row.top_features] == [
            name for name, _ in ranked[:3]
        ]
        assert [entry.attribution for entry in row.top_features] == pytest.approx(
            [attribution for _, attribution in ranked[:3]]
        )
        assert row.other_attribution == pytest.approx(
            sum(attribution for _, attribution in ranked[3:]), abs=1e-9
        )


def test_fit_on_training_split_is_nearly_as_accurate_as_full_fit(spark):
    pdf = tips.tip_model_predict(spark, data_dir("sf0.01")).toPandas()
    residuals = pdf.tip_amount - pdf.predicted_tip_amount
    full_fit_residuals = pdf.tip_amount - dense_predictions(pdf, pdf)
    assert (residuals**2).mean() <= 1.1 * (full_fit_residuals**2).mean()
    assert residuals.abs().mean() == pytest.approx(
        full_fit_residuals.abs().mean(), rel=0.1
    )
    assert residuals.abs().median() == pytest.approx(
        full_fit_residuals.abs().median(), rel=0.1
    )


def test_monthly_errors_match_full_fit(spark, folder):
    sql_with_dataset = LABELLED_SQL.replace("SELECT", "SELECT dataset,", 1)
    pdf = connect_duckdb(folder).sql(sql_with_dataset).df()
    pdf["predicted"] = dense_predictions(pdf, pdf)
    pdf["squared_error"] = (pdf.tip_amount - pdf.predicted) ** 2
    expected = [
        (
            name,
            len(month_pdf),
            month_pdf.tip_amount.mean(),
            month_pdf.predicted.mean(),
            month_pdf.squared_error.mean() ** 0.5,
        )
        for name, month_pdf in pdf.groupby("dataset")
    ]
    assert_rows(tips.tip_model_monthly_error(spark, folder), expected)


def test_regularised_weights_satisfy_optimality_conditions(spark, folder):
    pdf = connect_duckdb(folder).sql(LABELLED_SQL).df()
    numeric_pdf = pdf[list(TIP_FORMULA.numeric)].astype(float)
    numeric_pdf = numeric_pdf.fillna(numeric_pdf.mean())
    standardised = (
        (numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0)
    ).to_numpy()
    weights_pdf = tips.tip_penalty_weights(spark, folder).toPandas()

    assert len(weights_pdf) == 32
    for (l1, l2), group in weights_pdf.groupby(["l1_reg", "l2_reg"]):
        weights = (
            group.set_index("feature").weight[list(TIP_FORMULA.numeric)].to_numpy()
        )
        negative_gradient = (
            2 * standardised.T @ (pdf.tip_amount.to_numpy() - standardised @ weights)
            - 2 * l2 * weights
        )
        assert negative_gradient[weights != 0] == pytest.approx(
            l1 * np.sign(weights[weights != 0]), abs=1e-4
        )
        assert (np.abs(negative_gradient[weights == 0]) <= l1 + 1e-4).all()


def test_tuning_beats_baseline_is_reproducible_and_saves_best_model(spark, workspace):
    store = ModelStore(spark, workspace.path("models"))
    folder = data_dir("sf0.01")
    split_df = split_tips(load_table(spark, folder, "yellow_trips"))
    trials = tune_tip_model(split_df, store, "tuned")
    best = best_trial(trials)

    assert len({trial.penalty for trial in trials}) == 5
    assert all(best.eval_mse <= trial.eval_mse < trial.baseline_mse for trial in trials)
    holdout_pdf = predict(
        split_df.where("NOT in_training"), store.load("tuned")
    ).toPandas()
    squared_errors = (holdout_pdf.tip_amount - holdout_pdf.predicted_tip_amount) ** 2
    assert squared_errors.mean() == pytest.approx(best.eval_mse)
    expected = [
        (t.trial_id, t.penalty.l1, t.penalty.l2, t.eval_mse, t.baseline_mse, t is best)
        for t in trials
    ]
    assert_rows(tips.tip_model_tune(spark, folder), expected)


def test_streaming_predictions_match_least_squares(spark, folder):
    train_pdf = connect_duckdb(folder).sql(LABELLED_SQL).df()
    scored_df = streams.stream_tip_scoring(spark, folder)
    categorical_sql = ", ".join(
        f"({sql_parts.to_exact_integer(name, 'bigint')})::VARCHAR AS {name}"
        for name in TIP_FORMULA.categorical
    )
    features_sql = f"""
        SELECT lpep_pickup_datetime, {sql_parts.to_exact_integer("passenger_count", "bigint")} AS passenger_count, trip_distance,
               {categorical_sql}, fare_amount, tolls_amount
        FROM {sql_parts.GREEN_ROWS}
    """
    assert_matches_sql(scored_df.drop("predicted_tip_amount"), features_sql, folder)

    pdf = scored_df.toPandas()
    seen_masks = [
        pdf[name].fillna("<null>").isin(train_pdf[name].fillna("<null>"))
        for name in TIP_FORMULA.categorical
    ]
    seen_pdf = pdf[np.logical_and.reduce(seen_masks)]
    assert np.isfinite(pdf.predicted_tip_amount).all()
    assert seen_pdf.predicted_tip_amount.to_numpy() == pytest.approx(
        dense_predictions(seen_pdf, train_pdf), abs=1e-6
    )


def test_csv_pipeline_trains_least_squares_model(spark, odd_dir):
    scored_df = tips.csv_to_tip_model(spark, odd_dir)
    labelled_csv_sql = LABELLED_SQL.replace(
        sql_parts.YELLOW_ROWS, f"({warehouse.EXTERNAL_CSV_TABLE_SQL})"
    )
    assert_matches_sql(
        scored_df.drop("in_training", "predicted_tip_amount"), labelled_csv_sql, odd_dir
    )
    pdf = scored_df.toPandas()
    train_pdf = pdf[pdf.in_training]
    min_sse = (
        (train_pdf.tip_amount - dense_predictions(train_pdf, train_pdf)) ** 2
    ).sum()
    assert 0.7 <= len(train_pdf) / len(pdf) <= 0.9
    assert (
        (train_pdf.tip_amount - train_pdf.predicted_tip_amount) ** 2
    ).sum() <= 1.001 * min_sse


def test_evaluates_yellow_model_on_green_trips(spark):
    folder = data_dir("sf0.01")
    integer_codes_sql = LABELLED_SQL.replace("::VARCHAR", "::BIGINT::VARCHAR")
    green_sql = integer_codes_sql.replace(sql_parts.YELLOW_ROWS, sql_parts.GREEN_ROWS)
    train_pdf, green_pdf = (
        connect_duckdb(folder).sql(query).df() for query in (LABELLED_SQL, green_sql)
    )
    seen_masks = [
        green_pdf[name].fillna("<null>").isin(train_pdf[name].fillna("<null>"))
        for name in TIP_FORMULA.categorical
    ]
    seen_pdf = green_pdf[np.logical_and.reduce(seen_masks)]
    residuals = seen_pdf.tip_amount - dense_predictions(seen_pdf, train_pdf)

    metrics_by_scope = {
        row.scope: row
        for row in tips.stored_model_evaluate_new_trips(spark, folder).collect()
    }
    assert (metrics_by_scope["all"].n_rows, metrics_by_scope["seen"].n_rows) == (
        len(green_pdf),
        len(seen_pdf),
    )
    assert metrics_by_scope["seen"].mean_squared_error == pytest.approx(
        (residuals**2).mean()
    )
    assert metrics_by_scope["seen"].median_absolute_error == pytest.approx(
        residuals.abs().median()
    )
