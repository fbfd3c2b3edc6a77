"""Hyperparameter tuning: select regularisation penalties by their error on the evaluation set."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.models.fitting import LeastSquares
from tripyard.models.linear import Formula, LinearModel, Penalty
from tripyard.models.scoring import predict_all
from tripyard.session import create_local_df, run_in_parallel


@dataclass(frozen=True)
class Trial:
    """The model and evaluation MSE for one penalty, with the baseline MSE of always predicting the training mean."""

    trial_id: int
    penalty: Penalty
    model: LinearModel
    eval_mse: float | None
    baseline_mse: float | None


def build_penalty_grid(
    n_trials: int, l1_range: tuple[float, float], l2_candidates: Sequence[float]
) -> list[Penalty]:
    """Build a deterministic grid of evenly spaced L1 values, paired round-robin with the L2 candidates."""
    l1_values = np.linspace(*l1_range, n_trials).tolist()
    return [
        Penalty(l1, float(l2))
        for l1, l2 in zip(l1_values, itertools.cycle(l2_candidates))
    ]


def run_trials(
    df: DataFrame, formula: Formula, penalties: Sequence[Penalty], max_parallel: int = 2
) -> list[Trial]:
    """Fit one model per penalty on the ``in_training`` rows, ``max_parallel`` at a time, and evaluate on the rest.

    All trials share the passes over the training set and a single pass over the evaluation set.
    """
    solver = LeastSquares(df, formula, F.col("in_training").cast("int"))
    models = run_in_parallel(df.sparkSession, solver.fit, penalties, max_parallel)

    prediction_cols = [f"trial_{i}" for i in range(len(models))]
    scored_df = predict_all(df.filter(~F.col("in_training")), models, prediction_cols)
    predictions = F.lit(models[0].baseline), *map(F.col, prediction_cols)
    baseline_mse, *mses = scored_df.agg(
        *(F.avg((F.col(formula.label) - pred) ** 2) for pred in predictions)
    ).first()
    results = enumerate(zip(penalties, models, mses), start=1)
    return [
        Trial(trial_id, penalty, model, mse, baseline_mse)
        for trial_id, (penalty, model, mse) in results
    ]


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest evaluation MSE, choosing the earliest on ties or an empty evaluation set."""
    return min(trials, key=lambda trial: (trial.eval_mse or 0.0, trial.trial_id))


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, with the best trial flagged by ``is_best``."""
    best = best_trial(trials)
    return create_local_df(
        spark,
        [
            (
                t.trial_id,
                t.penalty.l1,
                t.penalty.l2,
                t.eval_mse,
                t.baseline_mse,
                t is best,
            )
            for t in trials
        ],
        "trial_id int, l1_reg double, l2_reg double, eval_mse double, baseline_mse double, is_best boolean",
    )
