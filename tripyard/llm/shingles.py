"""Shingle sets for a corpus, ordered by ascending document frequency for prefix filtering.

Shingles are identified by a 56-bit hash. For two documents of 1,000 shingles each, a hash collision causes a false
shingle match about once in 10^11 comparisons.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripyard.llm.batches import (
    WordBatch,
    hash_values,
    hash_windows,
    count_occurrences,
    find_run_starts,
    slice_batches,
)
from tripyard.llm.buckets import (
    Batches,
    assign_buckets,
    plan_buckets,
    shuffle_by_bucket,
)

SHINGLES_PER_BUCKET = 2_000_000

_HASH_BITS = 56
_TOP_FREQUENCY_CLASS = 127


def summarize_shingle_sets(texts: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``digest`` of the shingle set for each row."""

    def summarize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _shingle_sets(batch["text"].to_pylist(), length)
            digests = list(map(_digest, sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "digest": digests,
                }
            )

    return texts.mapInArrow(
        summarize_batches, "doc_id long, n_shingles long, digest binary"
    )


def shared_shingles(
    texts: DataFrame,
    length: int,
    stand_ins: Mapping[bytes, int],
    bucket_size: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id`` and ``shingle`` for every shingle that occurs in more than one document.

    Log-scaled document frequency is stored in the bits above the hash, so sorting by ``shingle`` puts rare ones first.
    Shingles unique to one document, the vast majority, are dropped because they would sort first and never match.
    Shingles too frequent for one bucket are partitioned by document id instead, and sort last.

    ``stand_ins`` maps a shingle set's digest to the id of its representative document. Other documents with that set
    are filtered out before the shuffle.
    """
    n_buckets, is_hot_key = plan_buckets(
        texts, lambda values: _postings(_shingle_sets(values, length)), bucket_size
    )
    broadcast_representatives = texts.sparkSession.sparkContext.broadcast(stand_ins)

    def keep_if_representative(doc_id: int, shingles: np.ndarray) -> np.ndarray:
        return (
            shingles
            if broadcast_representatives.value.get(_digest(shingles), doc_id) == doc_id
            else shingles[:0]
        )

    def map_to_buckets(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _shingle_sets(batch["text"].to_pylist(), length)
            hashes, text_indices = _postings(
                list(map(keep_if_representative, batch["doc_id"].to_pylist(), sets))
            )
            doc_ids = batch["doc_id"].to_numpy()[text_indices]
            buckets = assign_buckets(
                np.where(is_hot_key(hashes), doc_ids.view(np.uint64), hashes), n_buckets
            )
            yield pa.record_batch(
                {"bucket": buckets, "doc_id": doc_ids, "hash": hashes}
            )

    def reduce_bucket(batches: Batches) -> Batches:
        records = pa.concat_batches(list(batches))
        hashes = records["hash"].to_numpy()
        freq_classes = np.where(
            is_hot_key(hashes),
            _TOP_FREQUENCY_CLASS,
            4 * np.log2(count_occurrences(hashes)),
        ).astype(np.int64)
        is_shared = freq_classes > 0
        shingles = freq_classes[is_shared] << _HASH_BITS | hashes[is_shared].view(
            np.int64
        )
        yield pa.record_batch(
            {"doc_id": records["doc_id"].filter(is_shared), "shingle": shingles}
        )

    return shuffle_by_bucket(
        texts, map_to_buckets, n_buckets, reduce_bucket, "doc_id long, shingle long"
    )


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``sets`` into parallel arrays of shingle hashes and set indices."""
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))


def _shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``length`` words has a single shingle, or none if it has no words.
    """
    words = WordBatch(map(bytes.lower, texts))
    hashes = hash_windows(hash_values(words.words), length)
    sets, start = [], 0
    for count in words.counts.tolist():
        if 0 < count < length:
            doc_hashes = hash_values([b" ".join(words.words[start : start + count])])
        else:
            doc_hashes = hashes[start : start + max(0, count - length + 1)]
        doc_hashes = np.sort(doc_hashes >> (64 - _HASH_BITS))
        sets.append(doc_hashes[find_run_starts(doc_hashes)])
        start += count
    return sets
