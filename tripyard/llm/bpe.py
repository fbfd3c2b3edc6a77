"""Byte-level BPE encoding and decoding. The encoder splits text at forced boundaries.

A forced boundary is a byte pair that occurs in no vocabulary token, so no merge can cross it. Text can be split there
and the fragments encoded independently. Fragments are short and often repeat, so few need to be merged at all.
"""

from __future__ import annotations

import heapq
import json
import re
import string
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tripyard.llm.batches import build_binary_array, buffers, slice_batches
from tripyard.llm.fragments import byte_mask, encode_text_column, cache_per_worker

# Contraction suffixes that the byte-level pre-tokenizer does not split.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Bytes that map to their own code point in a vocabulary file. The rest map to code points from 256 upward, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def bpe_encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the packed token ids of ``text``, using a byte-level BPE file from the tokenizers library.

    No tokens are added or truncated; special tokens that appear in the text map to their own ids. Null or empty text
    yields no ids. Rows are encoded independently without a shuffle, so duplicate rows and null doc ids are allowed.
    """
    return docs.withColumn(
        "ids", encode_text_column(docs.sparkSession, tokenizer_path, ByteBpe)
    )


def bpe_decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_tokens = cache_per_worker(
        encoded_df.sparkSession,
        tokenizer_path,
        lambda text: _build_token_bytes(json.loads(text)),
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array([*get_tokens(), b""], pa.binary())
        for packed_ids in slice_batches(batches):
            data, offsets = buffers(packed_ids)
            token_bytes, token_offsets = buffers(
                tokens.take(np.minimum(data.view("<u4"), len(tokens) - 1))
            )
            texts = build_binary_array(
                token_bytes, token_offsets[offsets // 4]
            ).to_pylist()
            yield pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.coalesce("ids", F.lit(b"")))
    )


class ByteBpe:
    """A byte-level BPE encoder holding the vocabulary, merge rules and forced-boundary byte pairs."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        tokens = _build_token_bytes(config)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._byte_ids = {
            token[0]: token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1
        }
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Merges never cross pre-token boundaries. Use the library's own pre-tokenizer so that Unicode handling matches.
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

        self._joinable = {
            pair
            for token in (*tokens, *map(str.encode, _CONTRACTIONS))
            for pair in pairwise(token)
        }
        is_boundary = np.ones((256, 256), bool)
        is_boundary[tuple(zip(*self._joinable))] = False
        # Forced boundaries after a letter or before whitespace are safe to split before pre-tokenization, so they are
        # split for a whole batch at once. The remaining boundaries are split after pre-tokenization.
        is_letter = byte_mask(string.ascii_letters.encode())
        is_space = byte_mask(string.whitespace.encode())
        self.cuts = is_boundary & (is_letter[:, None] | is_space[None, :])

    def fold(self, data: np.ndarray) -> np.ndarray:
        """Return ``data`` unchanged, since a byte-level vocabulary distinguishes all byte values."""
        return data

    def encode(self, fragments: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each fragment."""
        return [
            self._encode(fragment.decode(errors="replace")) for fragment in fragments
        ]

    def _encode(self, text: str) -> bytes:
        ids = []
        for part in self._specials.split(text):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for pre_token in (
                part[slice(*span)].encode()
                for _, span in self._splitter.pre_tokenize_str(part)
            ):
                boundaries = (
                    pos
                    for pos, pair in enumerate(pairwise(pre_token), 1)
                    if pair not in self._joinable
                )
                for start, stop in pairwise((0, *boundaries, len(pre_token))):
                    ids += self._merge(pre_token[start:stop])
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply merges in rank order, leftmost first. The heap keeps this O(n log n) in the fragment length."""
        merges = self._merges
        ids = [*map(self._byte_ids.get, fragment), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        heap = [
            (merges[pair], pos, pair)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            (_, merged), left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if (ids[left], ids[right]) != pair:
                continue
            ids[left], ids[right] = merged, None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos, pair in (
                (prev_pos[left], (ids[prev_pos[left]], merged)),
                (left, (merged, ids[next_pos[left]])),
            ):
                if pair in merges:
                    heapq.heappush(heap, (merges[pair], pos, pair))
        return [token_id for token_id in ids if token_id is not None]


def _build_token_bytes(config: dict) -> list[bytes]:
    """Return the bytes of every token, indexed by token id."""
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable, 256))
    bytes_by_id = {
        i: token.translate(unicode_to_byte).encode("latin-1")
        for token, i in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "not a plain byte-level BPE tokenizer; tokens.tokenize takes any kind"
        )
