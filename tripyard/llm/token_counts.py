"""Token counts from an exact histogram of document lengths.

The corpus is scanned once and aggregated to one row per distinct length. Suffix sums over those rows give totals,
quantiles and the number of tokens retained under any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.ordering import with_prefix_sums
from tripyard.llm.steps import CheckpointStore
from tripyard.llm.tokens import token_count

_LENGTHS_PER_BLOCK = 4096


def length_histogram(encoded_df: DataFrame) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, computed from the packed ``ids``.

    - ``n_docs``: number of documents of that length.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least that length.
    - ``total_docs``, ``total_tokens``: corpus-wide totals.
    - ``quantile``: fraction of documents of at most that length.
    - ``truncated_total``: tokens remaining if every document is truncated to that length.

    Null and empty ids have length 0, duplicate rows are counted separately, and other columns are ignored. Empty input
    produces no rows.
    """
    lengths_df = encoded_df.groupBy(token_count("ids").alias("n_tokens")).agg(
        F.count("*").alias("n_docs")
    )
    length = F.col("n_tokens")
    counts_df = CheckpointStore(encoded_df.sparkSession).keep(
        lengths_df.withColumn("tokens", length * F.col("n_docs"))
    )
    total_docs, total_tokens = (
        F.lit(n).cast("long")
        for n in counts_df.agg(F.sum("n_docs"), F.sum("tokens")).first()
    )
    cumulative_df = with_prefix_sums(
        counts_df.withColumn("block", -F.floor(length / _LENGTHS_PER_BLOCK)),
        "block",
        [length.desc()],
        {"longer_docs": "n_docs", "longer_tokens": "tokens"},
    )
    longer_docs = F.col("longer_docs")
    longer_tokens = F.col("longer_tokens")
    return cumulative_df.select(
        "n_tokens",
        "n_docs",
        (longer_docs + F.col("n_docs")).alias("docs_at_least"),
        (longer_tokens + F.col("tokens")).alias("tokens_at_least"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_total"),
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` whose cumulative document share reaches it."""
    probability = F.explode(
        F.array(*(F.lit(Decimal(str(probability))) for probability in probabilities))
    )
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    candidates_df = histogram_df.withColumn("share", probability).filter(
        cumulative_docs >= F.col("share") * F.col("total_docs")
    )
    return candidates_df.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count truncated documents (``docs_cut``) and total ``tokens_kept`` in the corpus."""
    limit = F.col("context_limit")
    longer_docs, longer_tokens = (
        F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum)).otherwise(0))
        for suffix_sum in ("docs_at_least", "tokens_at_least")
    )
    exploded_df = histogram_df.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    retained_tokens = F.max("total_tokens") - longer_tokens + limit * longer_docs
    return exploded_df.groupBy(limit).agg(
        longer_docs.alias("docs_cut"), retained_tokens.alias("tokens_kept")
    )
