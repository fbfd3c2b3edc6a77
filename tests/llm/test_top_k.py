"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_matches_duckdb
from tests.support import assert_rows, data_dir
from tripyard.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tripyard.llm.top_k import quantize, top_k
from tripyard.session import create_local_df


def table(spark, rows):
    vectors_df = create_local_df(spark, rows, "vec_id long, vector array<long>")
    return vectors_df.withColumns(
        dict.fromkeys(("score", "row", "low"), F.lit("extra"))
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "size, k, bins",
    [(2, 5, 4), (100, 1, 1024), (100, 500, 1024), (800_000_000, 3, 2**16)],
)
def test_handles_ties_duplicates_and_mismatched_dimensions(spark, size, k, bins):
    rng = random.Random(size)
    vectors = [
        [rng.randint(-size, size) for _ in range(rng.randint(3, 4))] for _ in range(100)
    ]
    vectors += [[size] * 4] * 50 + [[], [0, 0]]
    rows = list(zip(rng.sample(range(-50, 500), len(vectors)), vectors))
    queries = [*rows[::9], *rows[-2:], (1000, [-size] * 6)]
    result_df = top_k(
        table(spark, queries), table(spark, rows), k, bins, block_values=60
    )
    assert_rows(result_df, brute_force_top_k(queries, rows, k))


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3, 4]), (3, [-1, 0])]
    vectors_df = table(
        spark, [*valid_rows, valid_rows[1], (4, None), (5, [9, None]), (None, [9, 9])]
    )
    assert_rows(
        top_k(vectors_df, vectors_df, 5), brute_force_top_k(valid_rows, valid_rows, 5)
    )


@pytest.mark.parametrize("queries", [[], [(1, [1])]])
@pytest.mark.parametrize("candidates", [[], [(1, [1])]])
def test_empty_input_or_self_match_returns_no_rows(spark, queries, candidates):
    assert top_k(table(spark, queries), table(spark, candidates), 3).collect() == []


def test_raises_when_scores_could_overflow(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k(vectors_df, vectors_df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    actual = (
        create_local_df(spark, zip(vectors), "x array<float>")
        .select(quantize("x", 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1, 0], [], None, None, None, None]


def test_matches_duckdb_on_shared_dataset(spark):
    assert_matches_duckdb(
        nearest_vectors(spark, data_dir("sf0.1")),
        NEAREST_VECTORS_SQL,
        data_dir("sf0.1"),
    )
