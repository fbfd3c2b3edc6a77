"""Test that grammar compression and token shards round-trip losslessly, for both full and range reads."""

import itertools
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.support import query_duckdb, reference_token_ids, pack_ids
from tests.support import assert_rows, data_dir
from tripyard.llm.grammar import compress, expand, from_bytes, to_bytes
from tripyard.llm.queries import WORD_TOKENIZER, token_shard_round_trip
from tripyard.llm.token_shards import (
    read_token_shards,
    read_token_span,
    write_token_shards,
)
from tripyard.session import create_local_df

REPEATED_PHRASES = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 3, 70_000, 2**32 - 1]), max_size=6),
    st.integers(1, 40),
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(REPEATED_PHRASES, max_size=8), st.integers(0, 400), st.integers(0, 400))
def test_grammar_round_trips_full_sequences_and_spans(phrases, start, stop):
    ids = [token for phrase, n_repeats in phrases for token in phrase * n_repeats]
    grammar = from_bytes(to_bytes(compress(np.array(ids, np.uint32))))
    assert expand(grammar).tolist() == ids
    assert expand(grammar, start, stop).tolist() == ids[start:stop]


def test_creates_rule_for_most_frequent_pair_and_compresses_repeats():
    grammar = compress(
        np.array([token for n in range(10, 15) for token in (1, 2, n)] + [2, 10] * 2)
    )
    assert (
        grammar.left.tolist(),
        grammar.right.tolist(),
        grammar.lengths.tolist(),
    ) == ([1], [2], [2])
    repeated_ids = np.tile(np.random.default_rng(0).integers(0, 50_000, 100), 1000)
    assert len(to_bytes(compress(repeated_ids))) < 2000


def test_rejects_invalid_grammar_bytes():
    with pytest.raises(ValueError):
        from_bytes(bytes(40))


def test_shards_form_one_token_stream_ordered_by_doc_id(spark, workspace):
    rng = random.Random(5)
    path = workspace.path("tokens")
    docs = [
        (doc_id, [rng.randrange(9) for _ in range(rng.randrange(60))])
        for doc_id in range(-40, 400, 3)
    ]
    docs = [(None, [5]), *docs, docs[-1], (1000, None), (2**62, list(range(100_000)))]
    rows = [
        (doc_id, None if ids is None else pack_ids(ids))
        for doc_id, ids in rng.sample(docs, len(docs))
    ]
    encoded_df = create_local_df(spark, rows, "doc_id long, ids binary").withColumn(
        "part", F.lit("extra")
    )
    write_token_shards(encoded_df, path, shard_tokens=200)

    offsets = itertools.accumulate((len(ids or []) for _, ids in docs), initial=0)
    assert_rows(
        read_token_shards(spark, path),
        [
            (doc_id, offset, pack_ids(ids or []))
            for (doc_id, ids), offset in zip(docs, offsets)
        ],
    )
    stream = [token for _, ids in docs for token in ids or []]
    for start, stop in (
        (0, 1),
        (190, 1700),
        (len(stream) - 5, len(stream) + 5),
        (10**9, 10**9 + 1),
    ):
        parts = sorted(read_token_span(spark, path, start, stop).collect())
        assert b"".join(part.ids for part in parts) == pack_ids(stream[start:stop])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_shards(encoded_df, path)


def test_empty_input_writes_empty_store(spark, workspace):
    write_token_shards(
        create_local_df(spark, [], "doc_id long, ids binary"), workspace.path("tokens")
    )
    assert read_token_shards(spark, workspace.path("tokens")).collect() == []


def test_round_trip_matches_reference_on_shared_dataset(spark):
    sf_dir = data_dir("sf0.01")
    expected = []
    offset = 0
    for doc_id, text in query_duckdb(
        sf_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 1]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))))
        offset += len(ids)
    assert_rows(token_shard_round_trip(spark, sf_dir), expected)
