"""Sufficient statistics for a least-squares fit, computed by Spark in two passes.

With one-hot encoding, the cross products of the design matrix reduce to counts and sums per category and per pair of
categories. They can be computed with a plain aggregation, without building feature vectors, and reused to fit any
number of penalties without rescanning the data.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.models.linear import Formula, NumericSummary, TrainingSummary


@dataclass(frozen=True)
class Profile:
    """Weighted training row count, plus the mean, range and non-null count of each numeric feature and the label."""

    n_rows: float
    means: Mapping[str, float | None]
    ranges: Mapping[str, tuple[float | None, float | None]]
    n_known: Mapping[str, float]


@dataclass(frozen=True)
class Moments:
    """Means and covariances of the design matrix, ordered as numeric features, label, then one-hot ``categories``."""

    categories: Mapping[str, list[str | None]]
    means: np.ndarray
    covariance: np.ndarray


def profile_rows(df: DataFrame, formula: Formula, weight: Column) -> Profile:
    """Compute weighted summary statistics for the numeric features and the label (first pass)."""
    values = {
        name: F.when(weight > 0, F.col(name).cast("double"))
        for name in (*formula.numeric, formula.label)
    }
    n_rows, *results = df.agg(
        F.sum(weight), *(_profile_column(value, weight) for value in values.values())
    ).first()
    column_stats = dict(zip(values, results))
    return Profile(
        n_rows or 0,
        {name: stats.mean for name, stats in column_stats.items()},
        {name: (stats.low, stats.high) for name, stats in column_stats.items()},
        {name: stats.n_known or 0 for name, stats in column_stats.items()},
    )


def centred(name: str, mean: float | None) -> Column:
    """Subtract the training mean from a numeric column. Nulls become 0."""
    return F.coalesce(F.col(name).cast("double") - F.lit(mean), F.lit(0.0))


def compute_moments(
    df: DataFrame, formula: Formula, weight: Column, profile: Profile, max_width: int
) -> Moments:
    """Compute the means and covariances of the design matrix (second pass).

    Collects at most one row per pair of coefficients. Raises ``ValueError`` above ``max_width`` coefficients.
    """
    marginals = _compute_marginals(df, formula, weight, profile, max_width)
    n_numeric = len(formula.numeric) + 1
    categories = {
        name: marginals[(name,)][name].combine_chunks() for name in formula.categorical
    }
    *starts, width = itertools.accumulate(
        map(len, categories.values()), initial=n_numeric
    )
    offsets = dict(zip(categories, starts))

    def get_indices(marginal: pa.Table, name: str) -> np.ndarray:
        return offsets[name] + pc.index_in(marginal[name], categories[name]).to_numpy()

    sums = np.zeros(width)
    upper = np.zeros((width, width))
    for totals in marginals[()].to_pylist():
        sums[:n_numeric], upper[np.triu_indices(n_numeric)] = (
            totals["sums"],
            totals["products"],
        )
    for name in categories:
        marginal = marginals[(name,)]
        indices = get_indices(marginal, name)
        sums[indices] = upper[indices, indices] = marginal["n"].to_numpy()
        upper[:n_numeric, indices] = np.transpose(marginal["sums"].to_pylist())
    for first, second in itertools.combinations(categories, 2):
        marginal = marginals[first, second]
        upper[get_indices(marginal, first), get_indices(marginal, second)] = marginal[
            "n"
        ].to_numpy()

    n_rows = profile.n_rows or 1
    means = sums / n_rows
    covariance = (upper + np.triu(upper, 1).T) / n_rows - np.outer(means, means)
    return Moments(
        {name: values.to_pylist() for name, values in categories.items()},
        means,
        covariance,
    )


def summarise(formula: Formula, profile: Profile, moments: Moments) -> TrainingSummary:
    """Build per-feature training statistics from the results of both passes."""
    numeric_stats = {}
    for i, name in enumerate(formula.numeric):
        n = profile.n_known[name]
        sum_squares = max(0.0, moments.covariance[i, i]) * profile.n_rows
        stddev = math.sqrt(sum_squares / (n - 1)) if n > 1 else None
        numeric_stats[name] = NumericSummary(
            *profile.ranges[name],
            profile.means[name],
            stddev,
            round(profile.n_rows - n),
        )
    counts = (
        round(frequency * profile.n_rows)
        for frequency in moments.means[len(formula.numeric) + 1 :]
    )
    category_counts = {
        name: {value: n_rows for value, n_rows in zip(values, counts) if n_rows}
        for name, values in moments.categories.items()
    }
    return TrainingSummary(numeric_stats, category_counts)


def _profile_column(value: Column, weight: Column) -> Column:
    """Aggregate a column into a struct of its weighted mean, minimum, maximum and weighted non-null count.

    A constant column uses its value as the mean, so it centres to exactly 0 with no floating-point error.
    """
    low = F.min(value)
    high = F.max(value)
    n_non_null = F.sum(F.when(value.isNotNull(), weight))
    mean = F.when(low == high, low).otherwise(
        F.try_divide(F.sum(value * weight), n_non_null)
    )
    return F.struct(
        mean.alias("mean"),
        low.alias("low"),
        high.alias("high"),
        n_non_null.alias("n_known"),
    )


def _compute_marginals(
    df: DataFrame, formula: Formula, weight: Column, profile: Profile, max_width: int
) -> dict[tuple[str, ...], pa.Table]:
    """Compute weighted totals grouped by zero, one and two categorical features: the count ``n`` and, where needed,
    the ``sums`` and pairwise ``products`` of the centred numeric features and label.

    Rows are pre-aggregated by category combination, so the grouping sets only expand the aggregated rows.
    """
    keys = formula.categorical
    values = {
        f"x{i}": centred(name, mean)
        for i, (name, mean) in enumerate(profile.means.items())
    }
    products = {
        a + b: f"{a} * {b}"
        for a, b in itertools.combinations_with_replacement(values, 2)
    }
    terms = {"n": "1", **{name: name for name in values}, **products}
    preagg_df = (
        df.select(
            *(F.col(key).cast("string") for key in keys),
            *(value.alias(name) for name, value in values.items()),
            weight.cast("double").alias("weight"),
        )
        .groupBy(*keys)
        .agg(
            *(F.expr(f"sum(weight * {term}) AS {name}") for name, term in terms.items())
        )
    )

    groupings = [
        grouping
        for depth in range(3)
        for grouping in itertools.combinations(keys, depth)
    ]
    grouping_id = F.grouping_id() if keys else F.lit(0)
    depth = len(keys) - F.bit_count(grouping_id)
    totals_df = (
        preagg_df.groupingSets(groupings, *keys) if keys else preagg_df.groupBy()
    ).agg(
        grouping_id.alias("grouping_id"),
        F.sum("n").alias("n"),
        F.when(depth <= 1, F.array(*map(F.sum, values))).alias("sums"),
        F.when(depth == 0, F.array(*map(F.sum, products))).alias("products"),
    )
    max_rows = 1 + max_width + math.comb(max_width, 2)
    table = (
        totals_df.limit(max_rows + 1)
        .toArrow()
        .sort_by([(key, "ascending") for key in ("grouping_id", *keys)])
    )
    n_categories = table["products"].null_count - table["sums"].null_count
    if len(table) > max_rows or len(formula.numeric) + n_categories > max_width:
        raise ValueError(
            f"the model has more than {max_width} weights; fit it with wide.fit_iteratively"
        )
    return {
        grouping: table.filter(pc.field("grouping_id") == _grouping_id(keys, grouping))
        for grouping in groupings
    }


def _grouping_id(keys: tuple[str, ...], grouping: tuple[str, ...]) -> int:
    """Compute the SQL ``grouping_id``: one bit per key, set if the key is not in the grouping set."""
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
    )
