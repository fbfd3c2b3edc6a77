"""Deterministic train/eval splits for data without a primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.spread import repeat_rows

EVAL_SHARE = 0.2
_HASH_BUCKETS = 1 << 32
_GOLDEN_RATIO = (5**0.5 - 1) / 2


def mark_training(scan_df: DataFrame, eval_fraction: float = EVAL_SHARE) -> DataFrame:
    """Add an ``in_training`` flag to a Parquet scan based on each row's index in its file, without a shuffle.

    A golden-ratio low-discrepancy sequence splits any run of consecutive rows proportionally, including duplicates.
    The same files always produce the same split.
    """
    draw = (
        (F.col("_metadata.row_index") + F.col("_metadata.file_size"))
        * _GOLDEN_RATIO
        % 1
    )
    return scan_df.withColumn("in_training", draw >= eval_fraction)


def split_rows(df: DataFrame, eval_fraction: float = EVAL_SHARE) -> DataFrame:
    """Add a ``split`` column (``train`` or ``eval``) that is independent of row order and file layout.

    A plain hash would put all duplicates of a row in the same split. Instead, duplicates are counted, which requires
    a shuffle, and allocated proportionally; the row hash only determines the rounding.
    """
    draw = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    n_eval = F.floor(F.col("count") * eval_fraction + draw)
    split_counts = F.stack(
        F.lit(2), F.lit("train"), F.col("count") - n_eval, F.lit("eval"), n_eval
    )
    counts_df = (
        df.groupBy(*df.columns)
        .count()
        .select(*df.columns, split_counts.alias("split", "copies"))
    )
    return repeat_rows(counts_df.filter(F.col("copies") > 0), "copies")
