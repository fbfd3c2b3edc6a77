"""Exact medians without a sort. Spark's built-in ``median`` collects every distinct value of a column in one task."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

BUCKETS = 4096
BUCKETS_PER_OCTAVE = 64
_OCTAVES_BELOW_ONE = 1075


@dataclass(frozen=True)
class _SearchRange:
    """An inclusive range from ``low`` to ``high``, with the 1-based ``ranks`` of the two middle rows within it."""

    low: float
    high: float
    ranks: tuple[int, int]


def exact_medians(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> dict[str, float | None]:
    """Compute the exact median of each column, ignoring nulls and NaNs.

    The result is the mean of the two middle values for an even count, and ``None`` for a column with no values.
    The optional ``weight_col`` holds the number of rows that each input row represents.

    Each pass builds a histogram and narrows the search to the bucket containing the middle rows. Only histograms are
    shuffled or collected, and duplicate values add no cost. A million rows usually take two passes and a trillion
    take four, so ``df`` should be cheap to rescan.
    """
    medians: dict[str, float | None] = dict.fromkeys(columns)
    pending: dict[str, _SearchRange | None] = dict.fromkeys(columns)
    while pending:
        histograms = _build_histograms(
            df, pending, F.col(weight_col) if weight_col else F.lit(1)
        )
        results = {
            column: _narrow_search_range(buckets, pending[column])
            for column, buckets in histograms.items()
        }
        pending = {
            column: result
            for column, result in results.items()
            if isinstance(result, _SearchRange)
        }
        medians.update(
            {
                column: result
                for column, result in results.items()
                if column not in pending
            }
        )
    return medians


def _build_histograms(
    df: DataFrame, ranges: dict[str, _SearchRange | None], weight: Column
) -> dict[str, list[Row]]:
    """Return the sorted, non-empty buckets (size, min and max) of each column that has values in its search range."""
    structs = []
    for column, search_range in ranges.items():
        value = F.nanvl(F.col(column).cast("double"), F.lit(None))
        bucket = _bucket_index(value, search_range)
        structs.append(
            F.struct(
                F.lit(column).alias("column"),
                bucket.alias("bucket"),
                value.alias("value"),
            )
        )
    buckets = (
        df.select(F.inline(F.array(*structs)), weight.alias("copies"))
        .filter(F.col("bucket").isNotNull())
        .groupBy("column", "bucket")
        .agg(
            F.sum("copies").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return {
        column: list(group)
        for column, group in itertools.groupby(
            sorted(buckets.collect()), lambda row: row[0]
        )
    }


def _bucket_index(value: Column, search_range: _SearchRange | None) -> Column:
    """Map ``value`` to a non-decreasing bucket index: linear within a given range, else logarithmic over all doubles."""
    if search_range:
        fraction = (value - search_range.low) / (search_range.high - search_range.low)
        return F.when(
            value.between(search_range.low, search_range.high),
            F.floor(fraction * BUCKETS),
        )
    log_magnitude = F.when(value == 0, 0).otherwise(
        F.log2(F.abs(value)) + _OCTAVES_BELOW_ONE
    )
    return F.floor(F.signum(value) * log_magnitude * BUCKETS_PER_OCTAVE)


def _narrow_search_range(
    buckets: list[Row], search_range: _SearchRange | None
) -> float | _SearchRange:
    """Return the median if the histogram determines it, otherwise a narrower range containing both middle rows."""
    offsets = list(itertools.accumulate((bucket.size for bucket in buckets), initial=0))
    lower, upper = (
        search_range.ranks
        if search_range
        else ((offsets[-1] + 1) // 2, offsets[-1] // 2 + 1)
    )
    first, second = (bisect.bisect_left(offsets, rank) - 1 for rank in (lower, upper))
    if first != second:
        return buckets[first].high / 2 + buckets[second].low / 2
    if buckets[first].low == buckets[first].high:
        return buckets[first].low
    return _SearchRange(
        buckets[first].low,
        buckets[first].high,
        (lower - offsets[first], upper - offsets[first]),
    )
