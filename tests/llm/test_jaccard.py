"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    make_documents,
    make_documents_with_ids,
    random_words,
)
from tests.support import assert_rows, data_dir
from tripyard.llm import buckets, jaccard
from tripyard.llm.components import connected_components
from tripyard.llm.jaccard import JaccardJoin, drop_near_duplicates
from tripyard.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from tripyard.llm.steps import CheckpointStore
from tripyard.session import create_local_df


def shingle_set(text, length):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_corpus():
    """Generate chains of near duplicates with similarities above and below each tested threshold."""
    rng, texts = random.Random(9), []
    for vocab_size in (6, 40, 5000, 5000):
        variants = [random_words(rng, rng.randrange(30, 70), vocab_size)]
        for _ in range(45):
            words = rng.choice(variants)
            edit_pos = rng.choice([0, len(words), rng.randrange(len(words))])
            variants.append(
                words[:edit_pos]
                + random_words(rng, rng.randrange(7), vocab_size)
                + words[edit_pos + rng.randrange(4) :]
            )
        texts += map(" ".join, variants)
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a b c d e f g",
        "A B c d e f g h",
        "ONE",
        "É",
        "é",
        " ".join(random_words(rng, 30_000)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "length, threshold, sample, few",
    [(5, 0.75, 100, 200), (2, 0.6, 1, 0), (1, 0.9, 1, 0)],
)
def test_edges_and_components_match_brute_force(
    spark, monkeypatch, length, threshold, sample, few
):
    monkeypatch.setattr(jaccard, "_OPEN_PAIRS_PER_POSTING", few)
    monkeypatch.setattr(buckets, "_ONE_DOCUMENT_IN", sample)
    monkeypatch.setattr(jaccard, "_POSTINGS_PER_TILE", 4)
    texts = [
        text
        for text in make_near_duplicate_corpus()
        if sample > 1 or len(text or "") < 5000
    ]
    shingle_sets = [shingle_set(text, length) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs = (
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    edges = {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }
    roots = reference_components(range(len(shingle_sets)), edges)

    join = JaccardJoin(make_documents(spark, texts), length, threshold)
    assert_rows(
        join.links(),
        [
            (a, b, value)
            for (a, b), value in edges.items()
            if (class_ids[a], class_ids[b]) == (a, b)
        ],
    )
    assert_rows(
        join.components(),
        [
            (doc_id, len(shingles), roots[doc_id], class_ids[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(3)
    compared_pairs = []
    original_verify = JaccardJoin._verified
    base_words = random_words(rng, 100)
    texts = [
        " ".join([*base_words[: i % 100], f"edit{i}", *base_words[i % 100 + 1 :]])
        for i in range(1500)
    ]

    def verify_spy(join, pairs):
        compared_pairs.extend(pairs.collect())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    assert_rows(
        JaccardJoin(make_documents(spark, texts)).components().select("component_id"),
        [(0,)] * len(texts),
    )
    assert (
        len({(pair.left, pair.right) for pair in compared_pairs})
        == len(compared_pairs)
        < 10 * len(texts)
    )


@pytest.mark.parametrize(
    "known, senders", [(2, [0, 50, 51]), (1, [0, *range(40, 52)]), (0, range(52))]
)
def test_skips_shingles_of_duplicates_in_large_classes_without_losing_edges(
    spark, monkeypatch, known, senders
):
    rng = random.Random(4)
    emitted_doc_ids = set()
    original_shared_shingles = jaccard.shared_shingles
    common_text, rare_text = (" ".join(random_words(rng, 60)) for _ in range(2))
    texts = [
        *[common_text, common_text.upper()] * 20,
        *[rare_text] * 10,
        f"{common_text} more",
        f"other {common_text}",
    ]

    def shared_shingles_spy(*args):
        shingles_df = original_shared_shingles(*args)
        emitted_doc_ids.update(row.doc_id for row in shingles_df.collect())
        return shingles_df

    monkeypatch.setattr(jaccard, "_MAX_LARGE_CLASSES", known)
    monkeypatch.setattr(jaccard, "shared_shingles", shared_shingles_spy)
    result_df = (
        JaccardJoin(make_documents(spark, texts))
        .components()
        .select("doc_id", "component_id")
    )
    assert_rows(result_df, enumerate([*[0] * 40, *[40] * 10, 0, 0]))
    assert emitted_doc_ids == set(senders)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = "a b c d e f g"
    extended_text = "a b c d e f g h"
    docs = make_documents_with_ids(
        spark,
        [
            (7, base_text),
            (3, extended_text),
            (3, extended_text),
            (None, base_text),
            (8, None),
            (9, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "n_rows"),
        [(doc_id, "extra") for doc_id in (3, None, 8, 9)],
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_rows(
        JaccardJoin(make_documents(spark, texts)).components(),
        [(doc_id, 0, doc_id, doc_id) for doc_id in range(len(texts))],
    )


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    path = random.Random(1).sample(range(-20, 60), 80)
    edges = [
        *itertools.pairwise(path),
        *((500, node) for node in range(100, 200)),
        (500, 100),
        (900, 900),
        (None, 1),
    ]
    roots = reference_components([*path, 500, *range(100, 200)], edges[:-2])
    result_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), CheckpointStore(spark)
    )
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_matches_duckdb_on_shared_dataset(spark):
    sf_dir = data_dir("sf0.01")
    assert_matches_duckdb(
        near_duplicate_components(spark, sf_dir), NEAR_DUPLICATE_COMPONENTS_SQL, sf_dir
    )
