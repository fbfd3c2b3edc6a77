"""Tokenize texts in fragments, caching token ids so that a repeated fragment needs only a lookup."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.batches import (
    build_binary_array,
    buffers,
    slice_batches,
    limit_arrow_batch_size,
    to_utf8,
)

T = TypeVar("T")

CACHED_FRAGMENTS = 800_000
CACHED_FRAGMENT_BYTES = 48
"""Cache limits per Python worker (entry count and fragment size): about 130 MB for typical words."""

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


class FragmentEncoder(Protocol):
    """A tokenizer that defines where text can be split without changing its token ids."""

    cuts: np.ndarray
    """``cuts[a, b]`` is true if text can be split between bytes ``a`` and ``b``."""

    def fold(self, data: np.ndarray) -> np.ndarray:
        """Normalize text bytes that the tokenizer treats as equivalent to a canonical form."""

    def encode(self, fragments: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each fragment."""


def byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the bytes in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def cache_per_worker(
    spark: SparkSession, path: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Return a getter for tasks that applies ``build`` to a tokenizer file's contents once per worker.

    The contents are broadcast, so the file only needs to exist on the driver.
    """
    limit_arrow_batch_size(spark)
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["definition"])
        return state["built"]

    return get_or_build


def encode_text_column(
    spark: SparkSession, path: str, build: Callable[[str], FragmentEncoder]
) -> Column:
    """Encode the ``text`` column as packed token ids, using the encoder ``build`` creates from the file at ``path``."""
    get_state = cache_per_worker(
        spark, path, lambda definition: (build(definition), {})
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield encode_texts(texts, *get_state())

    return F.arrow_udf(encode, "binary")(to_utf8("text"))


def encode_texts(
    texts: pa.Array, encoder: FragmentEncoder, cache: dict[bytes, bytes]
) -> pa.Array:
    """Split the texts, encode each distinct fragment once, and reassemble the token ids for each text."""
    data, offsets = buffers(texts)
    data = encoder.fold(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = encoder.cuts.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    candidates = np.flatnonzero(is_boundary[2:])
    is_boundary[candidates[byte_mask(_WIDE_SPACE_BYTES)[data[candidates]]] + 2] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)

    fragments = build_binary_array(data, bounds).dictionary_encode()
    ids = pa.array(
        _encode_cached(fragments.dictionary.to_numpy(False).tolist(), encoder, cache),
        pa.binary(),
    )
    all_ids, id_offsets = buffers(ids.take(fragments.indices))
    return build_binary_array(all_ids, id_offsets[np.searchsorted(bounds, offsets)])


def _encode_cached(
    fragments: list[bytes], encoder: FragmentEncoder, cache: dict[bytes, bytes]
) -> list[bytes]:
    cached_ids = list(map(cache.get, fragments))
    misses = [fragment for fragment, ids in zip(fragments, cached_ids) if ids is None]
    # Evict the newest entries first (LIFO), since frequent fragments tend to be cached early.
    for _ in range(min(len(cache), len(cache) + len(misses) - CACHED_FRAGMENTS)):
        cache.popitem()
    encoded = encoder.encode(misses)
    cache.update(
        entry
        for entry in zip(misses, encoded)
        if len(entry[0]) <= CACHED_FRAGMENT_BYTES
    )
    encoded_iter = iter(encoded)
    return [next(encoded_iter) if ids is None else ids for ids in cached_ids]
