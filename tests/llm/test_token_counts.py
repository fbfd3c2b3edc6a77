"""Test length histogram statistics against values computed directly from the list of lengths."""

import random

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_documents,
    reference_token_ids,
)
from tests.support import assert_rows, data_dir
from tripyard.llm.fragments import resolve_tokenizer_path
from tripyard.llm.queries import BYTE_TOKENIZER, token_length_histogram
from tripyard.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tripyard.llm.tokens import tokenize
from tripyard.session import create_local_df


def build_histogram(spark, lengths):
    encoded_df = create_local_df(
        spark, [(None if n is None else bytes(4 * n),) for n in lengths], "ids binary"
    )
    return length_histogram(
        encoded_df.withColumns(dict.fromkeys(("n_tokens", "block"), F.lit("extra")))
    )


def reference_histogram(lengths):
    for length in set(lengths):
        tail_lengths = [n for n in lengths if n >= length]
        totals = len(tail_lengths), sum(tail_lengths), len(lengths), sum(lengths)
        quantile = sum(n <= length for n in lengths) / len(lengths)
        yield length, lengths.count(length), *totals, quantile, sum(
            min(n, length) for n in lengths
        )


def test_histogram_quantiles_and_truncated_totals_match_reference(spark):
    rng = random.Random(4)
    lengths = sorted(
        [0, 0, 300_000, *[7] * 30, *(rng.randrange(20_000) for _ in range(67))]
    )
    histogram_df = build_histogram(spark, [None, *lengths[1:]])
    limits = [0, 1, 7, 8, 4096, 300_000, 10**10]

    assert_rows(histogram_df, reference_histogram(lengths))
    expected_quantiles = [
        (0.0, 0),
        (0.02, 0),
        (0.55, lengths[54]),
        (0.555, lengths[55]),
        (1.0, 300_000),
    ]
    assert_rows(
        length_quantiles(
            histogram_df, [probability for probability, _ in expected_quantiles]
        ),
        expected_quantiles,
    )
    expected_totals = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert_rows(truncated_totals(histogram_df, limits), expected_totals)


def test_empty_input_returns_no_rows(spark):
    histogram_df = build_histogram(spark, [])
    assert (
        histogram_df.collect() == length_quantiles(histogram_df, [0.5]).collect() == []
    )
    assert truncated_totals(histogram_df, [8]).collect() == []


def test_handles_edge_case_texts(spark):
    encoded_df = tokenize(
        make_documents(spark, EDGE_CASE_TEXTS * 2),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    lengths = [
        len(reference_token_ids(BYTE_TOKENIZER, text)) for text in EDGE_CASE_TEXTS * 2
    ]
    assert_rows(length_histogram(encoded_df), reference_histogram(lengths))


def test_histogram_matches_reference_on_shared_dataset(spark):
    sf_dir = data_dir("sf0.001")
    lengths = [
        len(reference_token_ids(BYTE_TOKENIZER, text))
        for (text,) in query_duckdb(sf_dir, "SELECT text FROM documents")
    ]
    assert_rows(token_length_histogram(spark, sf_dir), reference_histogram(lengths))
