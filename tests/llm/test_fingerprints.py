"""Test that I-Match signatures depend on exactly the set of mid-frequency terms."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_documents,
    make_documents_with_ids,
    random_words,
)
from tests.support import assert_rows, data_dir
from tripyard.llm import fingerprints
from tripyard.llm.fingerprints import IMatch, fingerprint_similarity
from tripyard.llm.queries import document_fingerprints
from tripyard.session import create_local_df

RNG = random.Random(8)
CORPUS = [["the", f"only{n}", *random_words(RNG, 120, 3000)] for n in range(300)]
DOC_FREQUENCIES = Counter(term for words in CORPUS for term in set(words))
LEXICON = {term for term, n in DOC_FREQUENCIES.items() if 2 <= n <= 30}


@pytest.fixture(scope="module")
def lexicon(spark):
    return IMatch(
        make_documents(spark, map(" ".join, CORPUS)),
        (math.log(300 / 30.5), math.log(300 / 1.5)),
    )


def compute_similarities(spark, lexicon, pairs):
    pairs_df = create_local_df(
        spark, [(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        lexicon.fingerprint("a").alias("a"), lexicon.fingerprint("b").alias("b")
    )
    return [
        row[0]
        for row in fingerprints_df.select(fingerprint_similarity("a", "b")).collect()
    ]


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    words = CORPUS[0]
    lexicon_terms = sorted(set(words) & LEXICON)
    equivalent = [
        lexicon_terms,
        words[::-1] * 2,
        [f"({word.upper()})," for word in words],
        [*words, "only7", "unheard"],
    ]
    different = [lexicon_terms[1:], [*words, min(LEXICON - set(words))]]

    assert lexicon.n_terms == len(LEXICON)
    assert compute_similarities(
        spark, lexicon, [(words, variant) for variant in equivalent]
    ) == [1] * len(equivalent)
    assert all(
        0.5 < value < 1
        for value in compute_similarities(
            spark, lexicon, [(words, variant) for variant in different]
        )
    )


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    means = [
        np.mean(
            compute_similarities(
                spark,
                lexicon,
                [
                    (a, a[:-n_replaced] + b[-n_replaced:])
                    for a, b in zip(CORPUS, CORPUS[1:])
                ],
            )
        )
        for n_replaced in (2, 12, 60, 120)
    ]
    assert (
        means == sorted(means, reverse=True)
        and means[0] > 0.6
        and means[2] > 5 * means[3]
    )


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, lexicon):
    docs = make_documents_with_ids(
        spark, [*enumerate([*EDGE_CASE_TEXTS * 2, "the " * 2_000_000]), (None, "one")]
    )
    actual = {
        (row.text or "", row[1])
        for row in docs.select("text", lexicon.fingerprint("text")).collect()
    }
    assert len(actual) == len(dict(actual)) == len(set(dict(actual).values()))
    assert compute_similarities(
        spark, lexicon, [([], []), (["one"], ["two"]), ([], CORPUS[0])]
    ) == [1, 0, 0]
    assert_rows(
        create_local_df(spark, [(None,)], "a string").select(
            fingerprint_similarity("a", "a")
        ),
        [(None,)],
    )


def test_empty_corpus_has_empty_lexicon(spark):
    empty_lexicon = IMatch(make_documents(spark, []))
    assert empty_lexicon.n_terms == 0 and compute_similarities(
        spark, empty_lexicon, [(["a"], ["a"]), (["a"], ["b"])]
    ) == [1, 0]


def test_rejects_oversized_lexicon(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "MAX_LEXICON_TERMS", 10)
    with pytest.raises(ValueError, match="lower its upper end"):
        IMatch(make_documents(spark, map(" ".join, CORPUS)))


def test_duplicates_have_same_fingerprint_on_shared_dataset(spark):
    sf_dir = data_dir("sf0.001")
    fingerprint_by_id = dict(document_fingerprints(spark, sf_dir).collect())
    id_groups = query_duckdb(sf_dir, "SELECT list(doc_id) FROM documents GROUP BY text")
    fingerprint_groups = [
        {fingerprint_by_id[doc_id] for doc_id in ids} for (ids,) in id_groups
    ]
    assert all(len(group) == 1 for group in fingerprint_groups) and len(
        set(fingerprint_by_id.values())
    ) > 0.95 * len(fingerprint_groups)
