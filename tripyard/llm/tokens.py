"""Tokenization with any Hugging Face ``tokenizers`` file, and column functions for packed token ids."""

from __future__ import annotations

import string
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm.batches import build_binary_array, buffers
from tripyard.llm.fragments import byte_mask, encode_texts, encode_text_column

ID_BYTES = 4

_FRAGMENTS_PER_CALL = 100
_SEPARATOR = "\uffff".encode()
_PROBE_TEXT = "It's one,two.Three  four \n\n five.\nsix... été 12 345, 6.7 (x) 'll a  b\t.c, , d\n".encode()


def tokenize(
    docs_df: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of the full ``text``, followed by ``end_id`` if given.

    The tokenizer file's padding, truncation and template are ignored. Null text is treated as empty, and each row is
    tokenized independently.
    """
    ids = encode_text_column(docs_df.sparkSession, tokenizer_path, LibraryEncoder)
    return docs_df.withColumn(
        "ids",
        ids if end_id is None else F.concat(ids, F.lit(struct.pack("<I", end_id))),
    )


def token_count(ids: Column | str) -> Column:
    """Return the number of ids in a packed value, or 0 for null."""
    return F.coalesce((F.octet_length(ids) / ID_BYTES).cast("long"), F.lit(0))


def id_array(ids: Column | str) -> Column:
    """Unpack ids into an integer array. Null becomes an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = buffers(packed)
        return pa.ListArray.from_arrays(
            offsets // ID_BYTES, data.view("<u4").astype(np.int64)
        )

    return F.arrow_udf(unpack, "array<long>")(F.coalesce(ids, F.lit(b"")))


class LibraryEncoder:
    """Wrapper around ``tokenizers`` that encodes each distinct word once instead of once per occurrence.

    This requires a pre-tokenizer that resets at word boundaries. If a probe text encodes differently when split into
    fragments, for example because each gets a prefix space, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition, self._plain = definition, None
        self._joining = _load_untruncated_tokenizer(definition)
        expected = _encode_batch(self._joining, [_PROBE_TEXT])
        is_visible = np.arange(256) > ord(" ")
        is_letter = byte_mask(string.ascii_letters.encode())
        self.cuts = np.outer(is_visible, byte_mask(b" ")) | np.outer(
            is_letter, byte_mask(b",.\n")
        )
        for token in self._joining.get_added_tokens_decoder().values():
            token_bytes = np.frombuffer(
                token.content.encode() + b" " * token.rstrip, np.uint8
            )
            self.cuts[token_bytes[:-1], token_bytes[1:]] = False
        self._added = [
            token.content.encode()
            for token in self._joining.get_added_tokens_decoder().values()
        ]
        self._folding = _build_ascii_folding_table(self._joining)
        self._joining.add_special_tokens([_SEPARATOR.decode()])
        if encode_texts(pa.array([_PROBE_TEXT]), self, {}).to_pylist() != expected:
            self.cuts[:] = False

    def fold(self, data: np.ndarray) -> np.ndarray:
        """Pre-apply the normalizer's single-byte ASCII mappings so that ``Word`` and ``word`` share a cache entry.

        A byte is left unchanged if the next one is non-ASCII, since that may start a combining accent. Input that
        contains an added token is returned unchanged.
        """
        if self._folding == bytes(range(256)) or not self.cuts.any():
            return data
        translated = data.tobytes().translate(self._folding)
        if any(token.translate(self._folding) in translated for token in self._added):
            return data
        folded = np.frombuffer(translated, np.uint8).copy()
        np.copyto(folded[:-1], data[:-1], where=data[1:] >= 0x80)
        return folded

    def encode(self, fragments: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each fragment."""
        if not self.cuts.any() or _SEPARATOR in b"".join(fragments):
            self._plain = self._plain or _load_untruncated_tokenizer(self._definition)
            return _encode_batch(self._plain, fragments)
        # Per-call overhead exceeds the cost of encoding a word, so batch words with a special token as the separator.
        ids = []
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            text = _SEPARATOR.join(
                [*fragments[start : start + _FRAGMENTS_PER_CALL], b""]
            ).decode(errors="replace")
            ids += self._joining.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, "<u4")
        separator_positions = np.flatnonzero(
            ids == self._joining.token_to_id(_SEPARATOR.decode())
        )
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )
        return (
            build_binary_array(np.delete(ids, separator_positions), offsets * ID_BYTES)
            .to_numpy(False)
            .tolist()
        )


def _load_untruncated_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _build_ascii_folding_table(tokenizer: Tokenizer) -> bytes:
    table = bytearray(range(256))
    for byte in range(0x80 if tokenizer.normalizer else 0):
        normalized = tokenizer.normalizer.normalize_str(f"a{chr(byte)}a").encode()
        table[byte] = normalized[1] if len(normalized) == 3 else byte
    return bytes(table)


def _encode_batch(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    encodings = (
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
        for text in texts
    )
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
