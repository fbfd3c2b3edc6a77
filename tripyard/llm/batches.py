"""Executor-side helpers for Arrow text batches: slicing by size, word splitting and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_BYTES = 4 * 1024 * 1024
"""Target bytes of text that a task processes at a time. Longer documents are never split."""

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES``, unless the session already sets a limit.

    A batch can reach 64 MB by default, and several copies of it are held off-heap during transfer.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def plan_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous, evenly sized slices of ``texts`` covering about ``slice_bytes`` each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64
    )
    total_bytes = end_offsets.max(initial=0)
    bounds = [
        *find_run_starts(
            end_offsets * round(total_bytes / slice_bytes) // (total_bytes + 1)
        ).tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def slice_batches(
    batches: Iterable[Rows], slice_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split a task's text arrays, or record batches with a ``text`` column, using ``plan_slices``."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        yield from (batch[row_slice] for row_slice in plan_slices(texts, slice_bytes))
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and offsets: the start of each value, then the end of the last."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets. This is the inverse of ``buffers``."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges ``0 .. count - 1`` for each group size in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times it occurs in ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def lookup_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    positions = sorted_values.searchsorted(values)
    return np.where(sorted_values.take(positions, mode="clip") == values, positions, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_values(values: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, truncated at the array's end. ``values`` must be well mixed."""
    hashes = values.copy()
    for offset in range(1, window_size):
        hashes[:-offset] *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-offset] += values[offset:]
    return mix64(hashes)


class WordBatch:
    """The flattened words of several texts, split on ASCII whitespace (space and control characters 9 to 13)."""

    def __init__(self, texts: Iterable[bytes]) -> None:
        words_per_text = [text.split() for text in texts]
        self.words = list(chain.from_iterable(words_per_text))
        self.counts = np.array([len(words) for words in words_per_text], np.int64)
        self.text = np.repeat(
            np.arange(len(words_per_text), dtype=np.int32), self.counts
        )
        self.place = positions_within_groups(self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return np.flatnonzero(self.place + window_size <= self.counts[self.text])
