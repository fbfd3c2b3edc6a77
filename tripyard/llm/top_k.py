"""Exact top-k search by integer inner product, with distributed histogram selection.

Every query is scored against every candidate, tile by tile, but the score matrix is never shuffled. Tasks emit only
histograms, which are summed to narrow down each query's k-th best score until it is known exactly. A final pass keeps
the candidates that meet that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.llm.batches import positions_within_groups
from tripyard.llm.steps import CheckpointStore, get_shuffle_partitions

BINS = 1024

BLOCK_VALUES = 2_000_000
"""Target number of vector components per query or candidate block."""

_MAX_SCORES_PER_BATCH = 2_000_000
_MAX_SCORE = 2**62 - 1
_DOUBLE_EXACT_INT_LIMIT = 2**52
_SELF_MATCH_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if the vector is null or has a null, NaN or infinity."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = BINS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Self-matches are excluded,
    and ties go to the smaller id. Rows with a null id, vector or component are dropped, shorter vectors are
    zero-padded, and rows are deduplicated by id, keeping the greatest vector. Raises ``OverflowError`` if the norms
    are so large that a score might not fit in 62 bits.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    checkpoints = CheckpointStore(queries.sparkSession)
    queries, candidates = (
        checkpoints.keep(_prepare_vectors(df)) for df in (queries, candidates)
    )
    tiles = _Tiles(queries, candidates, block_values)
    bound = F.ceil(F.col("norm") * tiles.longest_candidate * (1 + 1e-9))
    state_df = queries.select(
        "vec_id",
        "vector",
        (-bound).alias("low"),
        bound.alias("high"),
        F.lit(k).alias("wanted"),
    )

    range_size = 2 * tiles.score_bound + 1
    while range_size > 1:
        state_df = state_df.withColumn("width", F.expr(f"(high - low) div {bins} + 1"))
        histograms_df = tiles.apply(
            state_df,
            lambda *batch: _compute_top_bins(*batch, bins),
            "vec_id long, bin long, n long",
        )
        state_df = checkpoints.keep(_narrow_score_ranges(state_df, histograms_df))
        range_size = -(-range_size // bins)

    top_df = tiles.apply(
        state_df, _select_top_candidates, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class _Tiles:
    """Queries and candidates partitioned into blocks of bounded size. Each block pair (tile) is one unit of work."""

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, block_values: int
    ) -> None:
        (query_size, max_query_norm), (candidate_size, self.longest_candidate) = (
            df.agg(F.sum(F.size("vector") + 1), F.max("norm")).fillna(0).first()
            for df in (queries, candidates)
        )
        self.score_bound = math.ceil(
            max_query_norm * self.longest_candidate * (1 + 1e-9)
        )
        if self.score_bound > _MAX_SCORE:
            raise OverflowError(
                "scores might not fit in 62 bits; quantize with a smaller scale"
            )
        self._candidates = candidates.select("vec_id", "vector")
        self._rows = max(1, math.ceil(query_size / block_values))
        self._columns = math.ceil(
            max(
                candidate_size / block_values,
                get_shuffle_partitions(queries.sparkSession) / self._rows,
            )
        )

    def apply(
        self,
        queries: DataFrame,
        reducer: Callable[..., dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Score every tile, applying ``reducer`` to each query batch, the sorted candidate ids and their scores."""
        dtype = np.float64 if self.score_bound < _DOUBLE_EXACT_INT_LIMIT else np.int64
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = [
                pa.record_batch(reducer(*batch), arrow_schema)
                for batch in _iter_score_batches(query_block, candidate_block, dtype)
            ]
            return pa.Table.from_batches(results, arrow_schema)

        def assign_tiles(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            block = F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
            return df.withColumn(block_col, block).withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )

        left = assign_tiles(
            queries, "row", self._rows, "column", self._columns
        ).groupBy("row", "column")
        right = assign_tiles(
            self._candidates, "column", self._columns, "row", self._rows
        ).groupBy("row", "column")
        return left.cogroup(right).applyInArrow(score_tile, schema)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )


def _narrow_score_ranges(state_df: DataFrame, histograms_df: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin holding its ``wanted``-th best score, or the lowest bin if it has fewer."""
    counts_df = histograms_df.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
    descending_window = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    cumulative_df = counts_df.withColumn(
        "above", F.sum("n").over(descending_window) - F.col("n")
    )
    top_bins_df = cumulative_df.join(
        state_df.select("vec_id", "wanted"), "vec_id"
    ).where(F.col("above") < F.col("wanted"))
    cutoff_df = top_bins_df.groupBy("vec_id").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    low = F.col("low") + F.col("bin") * F.col("width")
    return state_df.join(cutoff_df, "vec_id").select(
        "vec_id",
        "vector",
        low.alias("low"),
        F.least("high", low + F.col("width") - 1).alias("high"),
        (F.col("wanted") - F.col("above")).alias("wanted"),
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield the query columns, candidate ids and score matrix for each batch of queries in a tile."""
    if not (len(queries) and len(candidates)):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries, dtype)
    candidate_matrix = _to_matrix(candidates, dtype)
    n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    columns = {
        name: queries[name].to_numpy()
        for name in queries.column_names
        if name != "vector"
    }
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(ids), BINS))
    for start in range(0, len(queries), batch_size):
        query_batch = {
            name: values[start : start + batch_size] for name, values in columns.items()
        }
        scores = (
            query_matrix[start : start + batch_size, :n_dims]
            @ candidate_matrix[:, :n_dims].T
        ).astype(np.int64)
        scores[query_batch["vec_id"][:, None] == ids] = _SELF_MATCH_SCORE
        yield query_batch, ids, scores


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _compute_top_bins(
    queries: dict, _: np.ndarray, scores: np.ndarray, bins: int
) -> dict[str, np.ndarray]:
    """Compute each query's histogram, keeping only the bins that hold this tile's top ``wanted`` scores."""
    query_idx, candidate_idx = np.nonzero(
        (scores >= queries["low"][:, None]) & (scores <= queries["high"][:, None])
    )
    score_bins = (
        scores[query_idx, candidate_idx] - queries["low"][query_idx]
    ) // queries["width"][query_idx]
    counts = np.bincount(
        query_idx * bins + score_bins, minlength=len(scores) * bins
    ).reshape(len(scores), bins)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts_above < queries["wanted"][:, None])
    )
    return {
        "vec_id": queries["vec_id"][query_idx],
        "bin": bin_idx,
        "n": counts[query_idx, bin_idx],
    }


def _select_top_candidates(
    queries: dict, ids: np.ndarray, scores: np.ndarray
) -> dict[str, np.ndarray]:
    """Select all candidates above the k-th best score, plus up to ``wanted`` ties with the smallest ids."""
    is_selected = scores > queries["low"][:, None]
    query_idx, candidate_idx = np.nonzero(scores == queries["low"][:, None])
    within_limit = (
        positions_within_groups(np.bincount(query_idx)) < queries["wanted"][query_idx]
    )
    is_selected[query_idx[within_limit], candidate_idx[within_limit]] = True
    query_idx, candidate_idx = np.nonzero(is_selected)
    return {
        "query_id": queries["vec_id"][query_idx],
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }
