"""Linear model fitting by penalised least squares."""

from __future__ import annotations

import logging
import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.models.linear import NO_PENALTY, Formula, LinearModel, Penalty
from tripyard.models.moments import compute_moments, profile_rows, summarise

log = logging.getLogger(__name__)

MAX_WIDTH = 2048
"""Maximum number of weights to solve for. At this size the covariance matrix takes 32 MiB."""

MAX_STEPS = 50_000
TOLERANCE = 1e-12
_NOISE = 1e-11


class LeastSquares:
    """A regression problem with precomputed moments, which can be fitted under any number of penalties.

    Every row of ``df`` must have a label and be free of NaN. ``weight`` is a frequency weight; a row of weight 0 only
    registers its categories. Spark aggregates the rows to their moments once, and every fit is exact. Models with more
    than ``max_width`` weights are rejected.
    """

    def __init__(
        self,
        df: DataFrame,
        formula: Formula,
        weight: Column | None = None,
        max_width: int = MAX_WIDTH,
    ) -> None:
        weight = F.lit(1) if weight is None else weight
        self._formula = formula
        self._profile = profile_rows(df, formula, weight)
        if not self._profile.n_rows:
            log.warning("there are no rows to train on, so every weight will be 0")
        self._moments = compute_moments(df, formula, weight, self._profile, max_width)

    def fit(self, penalty: Penalty = NO_PENALTY) -> LinearModel:
        """Return the model that minimises the penalised error, with its training statistics attached."""
        formula = self._formula
        profile = self._profile
        moments = self._moments
        standardised, scales = self._solve(penalty)
        weights = np.divide(
            standardised, scales, out=np.zeros_like(scales), where=scales > 0
        )
        model = LinearModel.from_weights(
            formula, profile.means, moments.categories, weights, moments.means
        )
        return replace(model, training=summarise(formula, profile, moments))

    def standardised_slopes(self, penalty: Penalty) -> dict[str, float]:
        """Return each numeric feature's weight per standard deviation, the scale on which penalties are applied."""
        return dict(zip(self._formula.numeric, self._solve(penalty)[0].tolist()))

    def _solve(self, penalty: Penalty) -> tuple[np.ndarray, np.ndarray]:
        """Return each design column's standardised weight and standard deviation. Constant columns get weight 0."""
        covariance = self._moments.covariance
        label_idx = len(self._formula.numeric)
        n_rows = self._profile.n_rows
        scales = np.sqrt(np.maximum(covariance.diagonal(), 0))
        free_idx = np.flatnonzero((scales > 0) & (np.arange(len(scales)) != label_idx))
        weights = np.zeros(len(scales))
        if free_idx.size:
            correlation = covariance[np.ix_(free_idx, free_idx)] / np.outer(
                scales[free_idx], scales[free_idx]
            )
            hessian = correlation + np.eye(free_idx.size) * penalty.l2 / n_rows
            weights[free_idx] = minimise(
                hessian,
                covariance[free_idx, label_idx] / scales[free_idx],
                penalty.l1 / (2 * n_rows),
            )
        return weights, scales


def minimise(hessian: np.ndarray, rhs: np.ndarray, l1: float) -> np.ndarray:
    """Return the ``w`` that minimises ``w @ hessian @ w / 2 - rhs @ w + l1 * sum(|w|)``.

    If ``l1`` is 0, this is the minimum-norm solution of the normal equations, which one-hot columns make singular.
    Otherwise that solution warm-starts accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with
    gradient-based adaptive restart (O'Donoghue and Candès, 2015).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    is_nonzero = eigenvalues > _NOISE * eigenvalues[-1]
    weights = eigenvectors[:, is_nonzero] @ (
        rhs @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    if l1 == 0:
        return weights

    step_size = 1 / eigenvalues[-1]
    lookahead = weights
    momentum = 1.0
    tolerance = TOLERANCE * np.abs(rhs).max()
    for _ in range(MAX_STEPS):
        gradient_step = lookahead - step_size * (hessian @ lookahead - rhs)
        next_weights = np.maximum(gradient_step - step_size * l1, 0) + np.minimum(
            gradient_step + step_size * l1, 0
        )
        if np.abs(next_weights - lookahead).max() <= tolerance:
            return next_weights
        if (lookahead - next_weights) @ (next_weights - weights) > 0:
            momentum = 1.0
        next_momentum = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        lookahead = next_weights + (momentum - 1) / next_momentum * (
            next_weights - weights
        )
        weights = next_weights
        momentum = next_momentum
    raise ArithmeticError(f"the weights had not settled after {MAX_STEPS} steps")
