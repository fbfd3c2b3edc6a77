"""A fitted linear model, with its formula, penalty and training summary types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tripyard.session import create_local_df


@dataclass(frozen=True)
class Formula:
    """Label and feature columns. Numeric nulls are imputed with the training mean; null is its own category."""

    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns."""
        return self.numeric + self.categorical

    @property
    def prediction(self) -> str:
        """The name of the prediction column."""
        return f"predicted_{self.label}"


@dataclass(frozen=True)
class Penalty:
    """Elastic net penalty on standardised weights.

    Adds ``l1 * sum(|w|) + l2 * sum(w ** 2)`` to the sum of squared errors.
    """

    l1: float = 0.0
    l2: float = 0.0


NO_PENALTY = Penalty()


@dataclass(frozen=True)
class NumericSummary:
    """Training statistics of a numeric feature, before imputation. Undefined statistics are ``None``."""

    low: float | None
    high: float | None
    mean: float | None
    stddev: float | None
    null_count: int


@dataclass(frozen=True)
class TrainingSummary:
    """Training data statistics: a summary per numeric feature and a row count per observed category."""

    numbers: Mapping[str, NumericSummary]
    category_rows: Mapping[str, Mapping[str | None, int]]


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``baseline``, plus ``slope * (value - mean)`` per numeric feature, plus each category's effect.

    Every term has mean 0 over the training data, so each term is its feature's attribution (the SHAP value of Lundberg
    and Lee, 2017). Missing numeric values and unseen categories contribute 0, which treats them as average.
    """

    formula: Formula
    baseline: float
    slopes: Mapping[str, float]
    means: Mapping[str, float | None]
    effects: Mapping[str, Mapping[str | None, float]]
    training: TrainingSummary | None = None

    @classmethod
    def from_weights(
        cls,
        formula: Formula,
        means: Mapping[str, float | None],
        categories: Mapping[str, Sequence[str | None]],
        weights: np.ndarray,
        design_means: np.ndarray,
    ) -> LinearModel:
        """Build a model from one weight per design column, with numeric features first and ``categories`` last.

        Category weights follow the order of ``categories``. ``means`` holds the means of the numeric features and the
        label, and ``design_means`` those of the design columns.
        """
        effects = {}
        start = len(weights) - sum(map(len, categories.values()))
        for name, values in categories.items():
            cols = slice(start, start + len(values))
            centred = np.where(
                design_means[cols] > 0,
                weights[cols] - design_means[cols] @ weights[cols],
                0.0,
            )
            effects[name] = dict(zip(values, centred.tolist()))
            start = cols.stop
        slopes = dict(zip(formula.numeric, weights.tolist()))
        fill_values = {name: means[name] for name in formula.numeric}
        return cls(formula, means[formula.label] or 0.0, slopes, fill_values, effects)

    @property
    def intercept(self) -> float:
        """The intercept for uncentred numeric terms of the form ``slope * value``."""
        return self.baseline - sum(
            slope * (self.means[name] or 0.0) for name, slope in self.slopes.items()
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the weights, with a row for the intercept, each numeric feature (with fill value) and category."""
        rows = [("intercept", None, self.intercept, None)]
        rows += [
            (name, None, slope, self.means[name]) for name, slope in self.slopes.items()
        ]
        rows += [
            (name, *effect, None)
            for name, effects in self.effects.items()
            for effect in effects.items()
        ]
        return create_local_df(
            spark,
            rows,
            "feature string, category string, weight double, fill_value double",
        )
