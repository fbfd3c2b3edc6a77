"""Hashed word features for language identification: affixes, character n-grams and lexicon membership."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tripyard.llm.batches import (
    WordBatch,
    mix64,
    positions_within_groups,
    lookup_sorted,
)

FEATURE_BITS = 18

_GRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4)
_WORD_BOUNDARY = ord(" ")


class NormalizedWords:
    """Words from a batch of texts, lowercased and stripped of non-letters. Words with no letters are dropped.

    Features are computed once per distinct word. ``word`` holds the dictionary index of each occurrence in text order,
    and ``counts`` holds the number of occurrences per text. ``n_letters`` and ``hashes`` are per distinct word.
    """

    def __init__(self, texts: list[bytes]) -> None:
        batch = WordBatch(texts)
        encoded = pa.array(batch.words, pa.large_binary()).dictionary_encode()
        self.written = encoded.dictionary
        joined_words = (
            b" ".join([b"", *self.written.to_numpy(False), b""])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
        keep_mask = np.bincount(code_points) > 0
        keep_mask[keep_mask] = [
            chr(code).isalpha() or code == _WORD_BOUNDARY
            for code in np.flatnonzero(keep_mask)
        ]
        self._points = code_points[keep_mask[code_points]].astype(np.uint64)
        self._edges = np.flatnonzero(self._points == _WORD_BOUNDARY)
        self.n_letters = np.diff(self._edges) - 1
        self._owner = np.repeat(np.arange(len(self.written)), self.n_letters + 1)
        positional_codes = self._points[:-1] + (
            positions_within_groups(self.n_letters + 1).view(np.uint64) << 32
        )
        self.hashes = np.add.reduceat(mix64(positional_codes), self._edges[:-1])

        has_letter = self.n_letters[encoded.indices.to_numpy()] > 0
        self.word = encoded.indices.to_numpy()[has_letter]
        self.place = batch.place[has_letter]
        self.counts = np.bincount(batch.text[has_letter], minlength=len(texts))

    def features(self, lexicons: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of distinct-word indices and feature indices.

        N-grams include the word boundary markers, so they also capture short affixes.
        """
        all_word_idx = np.arange(len(self.written))
        starts, ends = self._edges[:-1], self._edges[1:]
        chars_remaining = ends[self._owner] - np.arange(len(self._owner)) + 1
        groups = [
            (all_word_idx, np.zeros_like(self.hashes)),
            (all_word_idx, self.hashes),
        ]
        ngrams = np.zeros_like(self._points)
        for n in range(1, max(_AFFIX_LENGTHS) + 2):
            ngrams = (
                ngrams[: max(0, len(self._points) - n + 1)] * np.uint64(0x110001)
                + self._points[n - 1 :]
            )
            if n in _GRAM_LENGTHS:
                valid_starts = np.flatnonzero(chars_remaining >= n)
                groups.append((self._owner[valid_starts], ngrams[valid_starts]))
            if n - 1 in _AFFIX_LENGTHS:
                word_idx = np.flatnonzero(self.n_letters >= n - 1)
                groups += [
                    (word_idx, ngrams[starts[word_idx]]),
                    (word_idx, ngrams[ends[word_idx] - n + 1]),
                ]
        for lexicon in lexicons:
            word_idx = np.flatnonzero(lookup_sorted(lexicon, self.hashes) >= 0)
            groups.append((word_idx, np.zeros(len(word_idx), np.uint64)))
        salts = mix64(np.arange(1, len(groups) + 1, dtype=np.uint64))
        feature_indices = [
            _hash_to_feature_index(values + salt)
            for (_, values), salt in zip(groups, salts)
        ]
        return np.concatenate([word_idx for word_idx, _ in groups]), np.concatenate(
            feature_indices
        )


def _hash_to_feature_index(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15) >> (64 - FEATURE_BITS)).view(
        np.int64
    )
