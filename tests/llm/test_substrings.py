"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    make_documents,
    make_documents_with_ids,
    random_words,
)
from tests.support import assert_rows, data_dir
from tripyard.llm import buckets, substrings
from tripyard.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from tripyard.llm.substrings import remove_duplicate_spans


def brute_force_dedup(texts, window):
    first_seen, deduped_rows = {}, []
    for doc_id, text in enumerate(texts):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped_rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return deduped_rows


def assert_matches_brute_force(spark, texts, window):
    rows = remove_duplicate_spans(
        make_documents(spark, texts).repartition(4), window
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in rows
    )
    assert actual == brute_force_dedup(texts, window)


def make_skewed_corpus():
    rng = random.Random(6)
    passage = random_words(rng, 60)
    duplicate_text = " ".join(random_words(rng, 80))
    texts = [
        " ".join(
            random_words(rng, i % 30)
            + passage[: rng.randrange(10, 90)]
            + random_words(rng, 9)
        )
        for i in range(60)
    ]
    texts += [" ".join(random_words(rng, 200, vocabulary=2)) for _ in range(20)]
    texts += [duplicate_text] * 40 + [
        "on " * 500,
        "on " * 13,
        " ".join(random_words(rng, 30_000)) + f"\n{duplicate_text}",
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("window", [1, 3, 13])
def test_matches_brute_force_on_skewed_corpus(spark, window):
    assert_matches_brute_force(spark, make_skewed_corpus(), window)


def test_hot_minimizers_multi_stage_shuffle_and_compaction_preserve_results(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "_ONE_DOCUMENT_IN", 1)
    monkeypatch.setattr(buckets, "FAN_OUT", 2)
    monkeypatch.setattr(substrings, "_BYTES_PER_FOLD", 4000)
    assert_matches_brute_force(
        spark, [text for text in make_skewed_corpus() if len(text or "") < 5000], 13
    )


def test_preserves_remaining_text_formatting_and_other_columns(spark):
    rows = [
        (-5, "a b c"),
        (1, " x\ty\n\na  b\nc z\nw "),
        (2, "A B C d e f d e f\n"),
        (3, "a b c"),
        (3, "a b c"),
    ]
    rows += [(None, "a b c"), (4, None)]
    deduped_df = remove_duplicate_spans(
        make_documents_with_ids(spark, rows).withColumnRenamed("id", "n_words"), 3
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "n_removed", "key"),
        [
            (-5, "a b c", 0, "extra"),
            (1, "x\ty\n\nz\nw", 3, "extra"),
            (2, "A B C d e f d e f\n", 0, "extra"),
            (3, "", 3, "extra"),
            (3, "", 3, "extra"),
            (None, "a b c", 0, "extra"),
            (4, None, 0, "extra"),
        ],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_matches_brute_force(spark, texts, 13)


def test_matches_duckdb_on_shared_dataset(spark):
    assert_matches_duckdb(
        substring_dedup(spark, data_dir("sf0.01")),
        SUBSTRING_DEDUP_SQL,
        data_dir("sf0.01"),
    )
