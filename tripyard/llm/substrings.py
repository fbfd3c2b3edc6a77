"""Cross-document substring deduplication using super-k-mer partitioning.

The minimiser of a word window is its short n-gram with the smallest hash. Identical windows have the same minimiser,
and consecutive windows usually share one. Each such run of windows, a super-k-mer, is shuffled as one packed string to
its minimiser's bucket, where duplicates are found by sorting. Hashes are used only for partitioning and candidate
pruning; matches are verified by comparing words.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import (
    WordBatch,
    hash_values,
    hash_windows,
    mix64,
    count_occurrences,
    positions_within_groups,
    find_run_starts,
    slice_batches,
    to_utf8,
)
from tripyard.llm.buckets import (
    Batches,
    assign_buckets,
    plan_buckets,
    coalesce_batches,
    shuffle_by_bucket,
)
from tripyard.llm.steps import CheckpointStore, nondeterministic_arrow_udf

WINDOW_WORDS = 13
WINDOWS_PER_BUCKET = 1_000_000

_MINIMISER_WORDS = 4
_BYTES_PER_FOLD = 32 * 1024 * 1024


def remove_duplicate_spans(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words covered by ``find_duplicate_spans`` from ``text``, and add ``n_words`` and ``n_removed``.

    Remaining words keep the whitespace that follows them. Text with no duplicates, including null, is unchanged.
    All rows are returned, even those with no words left.
    """
    spans_df = CheckpointStore(docs.sparkSession).keep(
        find_duplicate_spans(docs, window_size)
    )
    # Hold the spans under an output column name, which is overwritten anyway, to avoid collisions with input columns.
    span_list = F.collect_list(F.array("start", "stop"))
    doc_spans_df = (
        spans_df.repartition("doc_id").groupBy("doc_id").agg(span_list.alias("n_words"))
    )
    joined_df = docs.drop("n_words", "n_removed").join(doc_spans_df, "doc_id", "left")

    def deduplicate_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.binary()}
        )
        return pa.array(map(_remove_spans, texts.to_pylist(), spans), result_type)

    result = nondeterministic_arrow_udf(
        deduplicate_batch, "n_words long, n_removed long, text binary"
    )(to_utf8("text"), "n_words")
    return joined_df.withColumn("n_words", result).withColumns(
        {
            "text": F.coalesce(F.col("n_words.text").cast("string"), "text"),
            "n_words": F.col("n_words.n_words"),
            "n_removed": F.col("n_words.n_removed"),
        }
    )


def find_duplicate_spans(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    bucket_size: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id`` and the ``start`` and ``stop`` word offsets of duplicate spans. Spans may overlap.

    A window is ``window_size`` consecutive words, compared without normalization. It is a duplicate if it also occurs
    in a document with a smaller id, so repetition within one document is kept. Null and short texts have no windows,
    rows with a null id are ignored, and rows with the same id are treated as copies of one document.

    Duplicate super-k-mers are resolved map-side, and windows whose minimiser is a hot key are partitioned by their own
    hash, so neither large duplicate groups nor very common passages skew a bucket.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    ).filter(F.col("doc_id").isNotNull())

    def extract_minimisers(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(values)
        starts = words.window_starts(window_size)
        return (
            _compute_minimisers(hash_values(words.words), window_size)[starts],
            words.text[starts],
        )

    n_buckets, is_hot_key = plan_buckets(texts, extract_minimisers, bucket_size)

    def map_to_buckets(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            originals, duplicates = _split_local_duplicates(
                _build_super_kmers(batch, window_size, is_hot_key, n_buckets)
            )
            yield originals
            yield _to_resolved_spans(duplicates, n_buckets)

    def reduce_bucket(batches: Batches) -> Batches:
        originals = []
        for batch in coalesce_batches(batches, _BYTES_PER_FOLD):
            is_resolved = batch["packed"].is_null()
            *originals, duplicates = _split_local_duplicates(
                pa.concat_batches([*originals, batch.filter(pc.invert(is_resolved))])
            )
            yield pa.concat_batches([batch.filter(is_resolved), duplicates]).select(
                ["doc_id", "start", "stop"]
            )
        for super_kmers in originals:
            yield from _find_duplicate_windows(super_kmers, window_size)

    # Sort so that a retried task builds the same batches and resolves the same duplicates.
    sorted_df = texts.sortWithinPartitions("doc_id")
    return shuffle_by_bucket(
        sorted_df,
        map_to_buckets,
        n_buckets,
        reduce_bucket,
        "doc_id long, start int, stop int",
    )


def _compute_minimisers(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimiser of the window starting at each position."""
    ngram_size = min(_MINIMISER_WORDS, window_size)
    ngram_hashes = hash_windows(word_hashes, ngram_size)
    minimisers = ngram_hashes.copy()
    for shift in range(1, window_size - ngram_size + 1):
        np.minimum(minimisers[:-shift], ngram_hashes[shift:], out=minimisers[:-shift])
    return minimisers


def _build_super_kmers(
    batch: pa.RecordBatch,
    window_size: int,
    is_hot_key: Callable[[np.ndarray], np.ndarray],
    n_buckets: int,
) -> pa.RecordBatch:
    """Build the super-k-mers for a batch of documents, joining their words with single spaces."""
    words = WordBatch(batch["text"].to_pylist())
    hashes = hash_values(words.words)
    starts = words.window_starts(window_size)
    keys = _compute_minimisers(hashes, window_size)[starts]
    if (hot_mask := is_hot_key(keys)).any():
        keys[hot_mask] = hash_windows(hashes, window_size)[starts[hot_mask]]
    run_starts = find_run_starts(keys, words.text[starts])
    kmer_starts = starts[run_starts]
    lengths = np.diff(run_starts, append=len(starts)) + window_size - 1

    joined = b" ".join(words.words) + b" "
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
    )
    packed = [
        joined[a:b]
        for a, b in zip(
            offsets[kmer_starts].tolist(), (offsets[kmer_starts + lengths] - 1).tolist()
        )
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].to_numpy()[words.text[kmer_starts]],
            "start": words.place[kmer_starts].astype(np.int32),
            "stop": (words.place[kmer_starts] + lengths).astype(np.int32),
            "bucket": assign_buckets(keys[run_starts], n_buckets),
            "tag": keys[run_starts].astype(np.uint32) >> 8,
            "packed": pa.array(packed, pa.large_binary()),
        }
    )


def _split_local_duplicates(
    super_kmers: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split super-k-mers into originals and exact duplicates of one with a smaller ``doc_id`` in the same batch."""
    content_ids = super_kmers["packed"].dictionary_encode().indices.to_numpy()
    is_duplicate = _has_smaller_doc_id(content_ids, super_kmers["doc_id"].to_numpy())
    return super_kmers.filter(~is_duplicate), super_kmers.filter(is_duplicate)


def _to_resolved_spans(duplicates: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Merge overlapping known duplicates into spans before the shuffle.

    They need no further comparison, so their text is dropped and they are bucketed by ``doc_id``, not by minimiser.
    """
    doc_ids, starts, stops = (
        duplicates[name].to_numpy() for name in ("doc_id", "start", "stop")
    )
    is_new_span = (starts > np.roll(stops, 1)) | (starts < np.roll(starts, 1))
    run_starts = find_run_starts(doc_ids, np.cumsum(is_new_span))
    return pa.record_batch(
        {
            "doc_id": doc_ids[run_starts],
            "start": starts[run_starts],
            "stop": np.maximum.reduceat(stops, run_starts),
            "bucket": assign_buckets(doc_ids[run_starts], n_buckets),
            "tag": np.zeros(len(run_starts), np.uint32),
            "packed": pa.nulls(len(run_starts), pa.large_binary()),
        }
    )


def _find_duplicate_windows(super_kmers: pa.RecordBatch, window_size: int) -> Batches:
    """Yield spans covering a bucket's duplicate windows. Words are compared only if both minimiser and hash repeat."""
    super_kmers = super_kmers.filter(
        count_occurrences(super_kmers["tag"].to_numpy()) > 1
    )
    if not len(super_kmers):
        return
    words = pc.split_pattern(super_kmers["packed"], " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    n_windows = pc.list_value_length(words).to_numpy() - window_size + 1
    kmer_indices = np.repeat(np.arange(len(super_kmers)), n_windows)
    positions = positions_within_groups(n_windows)
    starts = words.offsets.to_numpy()[kmer_indices] + positions
    is_candidate = (
        count_occurrences(
            hash_windows(mix64(word_ids.astype(np.uint64)), window_size)[starts]
        )
        > 1
    )
    kmer_indices = kmer_indices[is_candidate]
    positions = positions[is_candidate]

    window_keys = (
        sliding_window_view(word_ids, window_size)[starts[is_candidate]]
        .view(f"V{word_ids.itemsize * window_size}")
        .ravel()
    )
    doc_ids = super_kmers["doc_id"].to_numpy()
    is_duplicate = _has_smaller_doc_id(
        np.unique(window_keys, return_inverse=True)[1], doc_ids[kmer_indices]
    )
    kmer_indices = kmer_indices[is_duplicate]
    positions = positions[is_duplicate]
    run_starts = find_run_starts(kmer_indices, positions - np.arange(len(positions)))
    start = (
        super_kmers["start"].to_numpy()[kmer_indices[run_starts]]
        + positions[run_starts]
    )
    stop = start + np.diff(run_starts, append=len(positions)) + window_size - 1
    yield pa.record_batch(
        {
            "doc_id": doc_ids[kmer_indices[run_starts]],
            "start": start.astype(np.int32),
            "stop": stop.astype(np.int32),
        }
    )


def _has_smaller_doc_id(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _remove_spans(text: bytes, spans: pa.ListScalar) -> tuple[int, int, bytes | None]:
    """Return the word count, the number of words removed and the remaining text (``None`` if ``spans`` is null)."""
    if not spans.is_valid:
        return len(text.split()), 0, None
    words = re.findall(rb"\S+\s*", text)
    starts, stops = (
        np.minimum(spans.values.flatten().to_numpy(), len(words)).reshape(-1, 2).T
    )
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(words) + 1)
        - np.bincount(stops, minlength=len(words) + 1)
    )
    remaining_words = list(compress(words, (coverage == 0).tolist()))
    return (
        len(words),
        len(words) - len(remaining_words),
        b"".join(remaining_words).rstrip(),
    )
