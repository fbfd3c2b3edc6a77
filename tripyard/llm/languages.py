"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features give an emission score per language, and learned transition scores favour the same label for adjacent
words unless there is evidence of a language switch. Forward-backward computes per-word marginal probabilities, which
are averaged to score the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.batches import slice_batches, limit_arrow_batch_size, to_utf8
from tripyard.llm.buckets import Batches
from tripyard.llm.chains import LinearChainCrf
from tripyard.llm.language_features import FEATURE_BITS, NormalizedWords
from tripyard.llm.steps import nondeterministic_arrow_udf

UNDETERMINED = "und"

TRAINING_ROWS = 4000
"""Maximum number of labelled documents sampled for training."""

PASSAGE_CHARS = 300
"""Number of characters taken from each training document, at an offset derived from its id."""

MAX_LANGUAGES = 64

_EPOCHS = 3
_CHAINS_PER_STEP = 400
_RUN_WORDS = 12
_SWITCH_PROBABILITY = 0.4
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.02
_LEXICON_MIN_COUNT = 4


class LanguageModel(NamedTuple):
    """CRF parameters: ``weights[language, feature]``, ``transitions[language, next]`` and sorted lexicon hashes."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicons: tuple[np.ndarray, ...]


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = TRAINING_ROWS,
    passage_chars: int = PASSAGE_CHARS,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``lang`` and ``passage_chars`` characters of ``text`` from up to ``max_rows`` documents, sampled by id.

    Labels are per document, so training chains are synthesised from short runs of words with known switch points.
    Rows with a null label or no letters are ignored; if no rows remain, the model has no languages.
    """
    passages = _sample_passages(labelled_df, max_rows, passage_chars, seed)
    languages = tuple(sorted(passages))
    lexicons = tuple(_common_word_hashes(passages[language]) for language in languages)
    weights = np.zeros((len(languages), 2**FEATURE_BITS), np.float32)
    model = LanguageModel(languages, weights, np.zeros((len(languages),) * 2), lexicons)
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(model.transitions)
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        chains = _build_training_chains(
            [passages[language] for language in languages], rng
        )
        for start in range(0, len(chains), _CHAINS_PER_STEP):
            features, weight_grads, transition_grads = _compute_gradients(
                model, chains[start : start + _CHAINS_PER_STEP]
            )
            # AdaGrad. The few transition weights need larger updates than any one of a word's many feature weights.
            weight_sq_grads[:, features] += weight_grads**2
            transition_sq_grads += transition_grads**2
            weights[:, features] += (
                _LEARNING_RATE * weight_grads / np.sqrt(weight_sq_grads[:, features])
            )
            model.transitions[:] += (
                5 * _LEARNING_RATE * transition_grads / np.sqrt(transition_sq_grads)
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the largest expected share of the letters in ``text``, and that share as
    ``score``. Ties are broken alphabetically.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Only the text column is read and rows are scored independently, without a shuffle.
    """
    scored_df = docs.withColumn(
        "lang_pred", _dominant_language_column(docs.sparkSession, model)
    )
    return scored_df.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.share")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score is at least ``min_score``, without adding columns."""
    return docs.filter(
        _dominant_language_column(docs.sparkSession, model)["share"] >= min_score
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``position``, ``word``, ``language`` and ``probability`` for each word containing a letter."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def label_batches(batches: Batches) -> Batches:
        local_model = LanguageModel(*broadcast_model.value)
        for batch in slice_batches(
            batches if local_model.languages else (), _slice_bytes(local_model)
        ):
            words = NormalizedWords(batch["text"].to_pylist())
            probabilities = _compute_marginals(local_model, words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(np.arange(len(batch)), words.counts)
                    ),
                    "position": words.place,
                    "word": words.written.take(words.word).cast(pa.binary()),
                    "language": pa.array(local_model.languages).take(
                        probabilities.argmax(axis=1)
                    ),
                    "probability": probabilities.max(axis=1).astype(np.float64),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), to_utf8("text").alias("text"))
    labels_df = texts.mapInArrow(
        label_batches,
        "doc_id long, position long, word binary, language string, probability double",
    )
    return labels_df.withColumn("word", F.col("word").cast("string"))


def _dominant_language_column(spark: SparkSession, model: LanguageModel) -> Column:
    limit_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        for texts in slice_batches(batches, _slice_bytes(local_model)):
            yield _predict_dominant_languages(local_model, texts.to_pylist())

    return nondeterministic_arrow_udf(predict_batches, "language string, share double")(
        to_utf8("text")
    )


def _sample_passages(
    labelled_df: DataFrame, max_rows: int, passage_chars: int, seed: int
) -> dict[str, list[bytes]]:
    """Sample passages stratified by language, in proportion to the square root of each language's row count."""
    valid_df = labelled_df.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull())
    counts = dict(valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return {}
    scale = max_rows / sum(map(math.sqrt, counts.values()))
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([scale / math.sqrt(count) for count in counts.values()]),
    )
    sample_key = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), 2**40)
        / 2**40
        / fractions[F.col("lang")]
    )
    offset = (
        F.pmod(
            F.xxhash64("doc_id"), F.greatest(F.length("text") - passage_chars, F.lit(1))
        )
        + 1
    )
    passage = to_utf8(F.substr("text", offset.cast("int"), F.lit(passage_chars)))
    has_letter = F.col("text").rlike(r"\p{L}")
    sampled_df = valid_df.filter((sample_key < 2) & has_letter).select(
        sample_key.alias("draw"), "lang", passage.alias("passage")
    )
    passages = {}
    for row in sampled_df.orderBy("draw", "lang", "passage").limit(max_rows).collect():
        passages.setdefault(row.lang, []).append(bytes(row.passage))
    return passages


def _common_word_hashes(passages: list[bytes]) -> np.ndarray:
    words = NormalizedWords(passages)
    hashes, counts = np.unique(words.hashes[words.word], return_counts=True)
    return hashes[counts >= _LEXICON_MIN_COUNT]


def _build_training_chains(
    passages: list[list[bytes]], rng: np.random.Generator
) -> list[list[tuple[int, bytes]]]:
    """Split each language's passages into runs of words and combine them into chains of one to four runs."""
    runs = [[] for _ in passages]
    for language_runs, texts in zip(runs, passages):
        words = b" ".join(texts).split()
        bounds = np.cumsum(rng.integers(1, _RUN_WORDS + 1, len(words)))
        bounds = [0, *bounds[bounds < len(words)].tolist(), len(words)]
        language_runs += [
            b" ".join(words[bounds[i] : bounds[i + 1]])
            for i in rng.permutation(len(bounds) - 1)
        ]
    language_order = rng.permutation(
        np.repeat(np.arange(len(runs)), list(map(len, runs)))
    ).tolist()
    chains = []
    for language, n_runs in zip(
        language_order, rng.integers(1, 5, len(language_order))
    ):
        chain = []
        while runs[language] and len(chain) < n_runs:
            chain.append((language, runs[language].pop()))
            if rng.random() < _SWITCH_PROBABILITY:
                language = language_order[rng.integers(len(language_order))]
        chains += [chain] if chain else []
    return chains


def _compute_gradients(
    model: LanguageModel, chains: list[list[tuple[int, bytes]]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features active in ``chains`` and log-likelihood gradients for their weights and the transitions."""
    languages, texts = zip(*(run for chain in chains for run in chain))
    words = NormalizedWords(list(texts))
    chain_ids = np.repeat(
        np.repeat(np.arange(len(chains)), list(map(len, chains))), words.counts
    )
    targets = np.eye(len(model.languages))[np.repeat(languages, words.counts)]
    word_indices, features = words.features(model.lexicons)
    scores = _score_words(model, words, word_indices, features)
    crf = LinearChainCrf(
        scores, np.bincount(chain_ids, minlength=len(chains)), model.transitions
    )

    active_features, features = np.unique(features, return_inverse=True)
    residuals = (
        np.bincount(words.word, column, len(words.written))
        for column in (targets - crf.marginals()).T
    )
    weight_grads = np.array(
        [
            np.bincount(features, residual[word_indices], len(active_features))
            for residual in residuals
        ]
    )
    pair_starts = np.flatnonzero(chain_ids[1:] == chain_ids[:-1])
    transition_grads = (
        targets[pair_starts].T @ targets[pair_starts + 1] - crf.expected_transitions()
    )
    return (
        active_features,
        weight_grads - _WEIGHT_DECAY * model.weights[:, active_features],
        transition_grads,
    )


def _score_words(
    model: LanguageModel,
    words: NormalizedWords,
    word_indices: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    vocab_scores = [
        np.bincount(word_indices, weights.take(features), len(words.written))
        for weights in model.weights
    ]
    return np.column_stack(vocab_scores).astype(np.float32).take(words.word, axis=0)


def _compute_marginals(model: LanguageModel, words: NormalizedWords) -> np.ndarray:
    scores = _score_words(model, words, *words.features(model.lexicons))
    return LinearChainCrf(scores, words.counts, model.transitions).marginals()


def _predict_dominant_languages(model: LanguageModel, texts: list[bytes]) -> pa.Array:
    words = NormalizedWords(texts)
    letter_counts = np.zeros((len(texts), 1 + len(model.languages)))
    if model.languages:
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        n_letters = words.n_letters[words.word]
        for language_index, probabilities in enumerate(
            _compute_marginals(model, words).T, 1
        ):
            letter_counts[:, language_index] = np.bincount(
                text_indices, probabilities * n_letters, len(texts)
            )
    predictions = pa.array([UNDETERMINED, *model.languages]).take(
        letter_counts.argmax(axis=1)
    )
    shares = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), np.finfo(float).tiny
    )
    return pa.StructArray.from_arrays([predictions, shares], ["language", "share"])


def _slice_bytes(model: LanguageModel) -> int:
    """Return the batch size in bytes. Task memory grows with words × languages, so more languages need less text."""
    return 6 * 1024 * 1024 // max(4, len(model.languages))
