"""Test forward-backward against brute-force path enumeration, and the fitted model on held-out text."""

import itertools
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_documents,
    make_documents_with_ids,
)
from tests.support import assert_rows, data_dir, get_physical_plan
from tripyard.llm.chains import LinearChainCrf
from tripyard.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    label_words,
)
from tripyard.llm.queries import document_languages
from tripyard.session import create_local_df
from tripyard.sources.tables import load_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        load_table(spark, data_dir("sf0.01"), "documents").filter("doc_id >= 200")
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        positions = np.arange(start, start + length)
        paths = [
            np.array(path, int) for path in itertools.product(range(3), repeat=length)
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    crf = LinearChainCrf(scores, lengths, transitions)
    assert crf.marginals() == pytest.approx(marginals, abs=1e-5)
    assert crf.expected_transitions() == pytest.approx(transition_counts, abs=1e-5)


def test_identifies_language_of_held_out_documents(spark):
    sf_dir = data_dir("sf0.01")
    labels = dict(query_duckdb(sf_dir, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, sf_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_transitions_improve_word_accuracy_on_code_switched_text(spark, model):
    held_out_rows = query_duckdb(
        data_dir("sf0.01"),
        "SELECT text, lang FROM documents WHERE doc_id < 200 ORDER BY doc_id",
    )
    words, labels = zip(
        *((word, lang) for text, lang in held_out_rows for word in text.split()[20:28])
    )

    def compute_accuracy(language_model):
        rows = label_words(
            make_documents(spark, [" ".join(words)]), language_model
        ).collect()
        assert all(row.word == words[row.position] for row in rows)
        return np.mean([row.language == labels[row.position] for row in rows])

    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()
    assert compute_accuracy(model) > max(
        0.95, compute_accuracy(model._replace(transitions=model.transitions * 0))
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "the and of " * 20_000]),
        (4, "one"),
        (None, "und der die"),
    ]
    result_df = identify_languages(make_documents_with_ids(spark, rows), model)
    predictions = result_df.collect()

    assert len(predictions) == len(rows) and "Exchange" not in get_physical_plan(
        result_df
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.key) == ("und", 0, "extra")
    filtered_df = filter_by_language_score(
        make_documents(spark, ["12", None, "und der die"]), model, 0.5
    )
    assert_rows(filtered_df.select("doc_id", "score"), [(2, "extra")])
    for texts in ([], [None, ""], ["1 2"]):
        assert {
            row.lang_pred
            for row in identify_languages(make_documents(spark, texts), model).collect()
        } <= {"und"}
        assert label_words(make_documents(spark, texts), model).collect() == []


@pytest.mark.parametrize(
    "labelled, expected",
    [
        ([], "und"),
        ([(1, None, "en"), (2, "12", "en"), (3, "the", None)], "und"),
        ([(None, "a", "en")] * 2, "en"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, labelled, expected):
    minimal_model = fit_language_model(
        create_local_df(spark, labelled, LABELLED_SCHEMA)
    )
    assert_rows(
        identify_languages(make_documents(spark, ["word"]), minimal_model).select(
            "lang_pred"
        ),
        [(expected,)],
    )


def test_model_is_independent_of_row_order(spark):
    docs = load_table(spark, data_dir("sf0.001"), "documents")
    baseline_model, repartitioned_model = (
        fit_language_model(df, max_rows=60) for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)
