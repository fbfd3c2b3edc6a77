"""Test that sequence packing is complete, contiguous and near-optimal."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import query_duckdb, reference_token_ids, pack_ids
from tests.support import assert_rows, data_dir, collect_sorted
from tripyard.llm.configurations import pack_best_fit, plan_sequences, solve_relaxation
from tripyard.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tripyard.llm.queries import BYTE_TOKENIZER, packed_sequences
from tripyard.session import create_local_df


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_matches_piece_counts_exactly(counts):
    planned_counts = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert n_sequences > 0 and 0 < sum(
            length * n_pieces for length, n_pieces in configuration
        ) <= len(counts)
        for length, n_pieces in configuration:
            planned_counts[length] += n_pieces * n_sequences
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_linear_program_outperforms_greedy_packing():
    demand = np.zeros(101, int)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(solve_relaxation(demand).values()) == pytest.approx(900, rel=0.01)
    assert plan_sequences(demand).total() <= 905
    assert pack_best_fit(Counter(), demand.tolist()).total() == 1100


@pytest.mark.parametrize("low, high, slack", [(1, 1025, 1.005), (200, 500, 1.01)])
def test_sequence_count_is_near_lower_bound(low, high, slack):
    lengths = np.random.default_rng(0).integers(low, high, 200_000)
    assert (
        plan_sequences(np.bincount(lengths, minlength=1025)).total()
        <= slack * lengths.sum() / 1024
    )


def test_splits_only_long_documents_with_remainder_first(spark):
    rows = [
        (1, pack_ids([1, 2, 3, 4])),
        (2, pack_ids(list(range(9)))),
        (None, pack_ids([5])),
        (3, b""),
        (4, None),
    ]
    assert_rows(
        split_into_pieces(
            create_local_df(spark, rows, "doc_id long, ids binary").withColumn(
                "piece", F.lit("extra")
            ),
            4,
        ),
        [
            (1, 0, 0, 4, pack_ids([1, 2, 3, 4])),
            (2, 0, 0, 1, pack_ids([0])),
            (2, 1, 1, 4, pack_ids([1, 2, 3, 4])),
            (2, 2, 5, 4, pack_ids([5, 6, 7, 8])),
            (None, 0, 0, 1, pack_ids([5])),
        ],
    )


def test_pieces_are_at_assigned_offsets_regardless_of_row_order(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, pack_ids([doc_id] * (5 if doc_id % 3 == 0 else rng.randrange(50))))
        for doc_id in range(600)
    ]
    pieces_df = split_into_pieces(
        create_local_df(
            spark, [*rows, *rows[:9], (None, pack_ids([1]))], "doc_id long, ids binary"
        ),
        16,
    )
    pieces_df = pieces_df.withColumns(
        dict.fromkeys(("row", "lane", "number", "copies", "offset"), F.lit("extra"))
    )
    packed_df = pack_pieces(pieces_df, 16)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    assert validate_and_count_sequences(packed_df.collect(), 16) == len(sequences)
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == collect_sorted(
        pieces_df.drop("offset")
    )
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert collect_sorted(pack_pieces(pieces_df.repartition(5), 16)) == collect_sorted(
        packed_df
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(create_local_df(spark, [], "length int"), 8).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_local_df(spark, zip([0, 8, 9, None]), "length int"), 8)


def test_packing_is_complete_and_near_optimal_on_shared_dataset(spark):
    sf_dir = data_dir("sf0.01")
    ids_by_doc = {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        for doc_id, text in query_duckdb(sf_dir, "SELECT doc_id, text FROM documents")
    }
    rows = packed_sequences(spark, sf_dir).orderBy("piece").collect()
    token_counts = Counter()
    for row in rows:
        assert row.start == token_counts[row.doc_id] and (
            row.piece == 0 or row.length == 1024
        )
        assert row.ids_crc32 == zlib.crc32(
            pack_ids(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert validate_and_count_sequences(rows, 1024) <= 1.005 * math.ceil(
        token_counts.total() / 1024
    )
