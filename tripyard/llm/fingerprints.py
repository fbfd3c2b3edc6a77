"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF). A signature is the hash of a document's
sorted, distinct terms within one lexicon subset, so edits to other terms do not affect it. Subsets range from the full
lexicon to very sparse samples, so the number of matching signatures decreases gradually as texts diverge.
"""

from __future__ import annotations

import math
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import (
    hash_values,
    mix64,
    positions_within_groups,
    lookup_sorted,
    find_run_starts,
    slice_batches,
    plan_slices,
    to_utf8,
)
from tripyard.llm.buckets import Batches
from tripyard.llm.steps import CheckpointStore

IDF_BAND = (math.log(20), math.log(20_000))
"""IDF bounds (natural log): lexicon terms occur in at most 1 in 20 documents and at least 1 in 20,000."""

SUBSET_SHARES = (1.0, *np.geomspace(1 / 2, 1 / 256, 63).tolist())
"""Fraction of the lexicon sampled into each subset."""

MAX_LEXICON_TERMS = 4_000_000

_SIGNATURE_DIGITS = 16
_NO_SIGNATURE = "0" * _SIGNATURE_DIGITS
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class IMatch:
    """Fingerprint arbitrary text using a lexicon built from ``docs``.

    Text is lowercased and split into terms on whitespace and ASCII punctuation. Every row counts as a document,
    including duplicate and empty rows. The upper IDF bound limits the lexicon regardless of corpus size, by default to
    20,000 times the mean terms per document. Term hashes are broadcast to the executors, so a lexicon larger than
    ``MAX_LEXICON_TERMS`` raises ``ValueError``.
    """

    def __init__(
        self, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
    ) -> None:
        def count_terms(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                terms, counts = np.unique(
                    _hash_distinct_terms(batch["text"])[0].view(np.int64),
                    return_counts=True,
                )
                yield pa.record_batch({"term": terms, "n": counts})

        counts = docs.select(to_utf8("text").alias("text")).mapInArrow(
            count_terms, "term long, n long"
        )
        term_idf = counts.groupBy("term").agg(
            F.ln(docs.count() / F.sum("n")).alias("idf")
        )
        lexicon = CheckpointStore(docs.sparkSession).keep(
            term_idf.filter(F.col("idf").between(*idf_band)).select("term")
        )
        self.n_terms = lexicon.count()
        if self.n_terms > MAX_LEXICON_TERMS:
            raise ValueError(
                f"the band holds {self.n_terms} terms; lower its upper end"
            )
        terms = np.sort(lexicon.toArrow()["term"].to_numpy().view(np.uint64))
        self._lexicon = docs.sparkSession.sparkContext.broadcast(
            (terms, _build_subset_masks(terms))
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the concatenated signatures of a text, 16 hex digits each. The first covers the full lexicon.

        A signature is all zeros if the text has no term in that subset. A text with no lexicon terms, such as null or
        empty text, uses the hash of its bytes as the first signature, so it matches only exact duplicates.
        """
        broadcast_lexicon = self._lexicon

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _compute_fingerprints(texts[rows], *broadcast_lexicon.value)
                    for rows in plan_slices(texts)
                ]
            )

        return F.arrow_udf(fingerprint_batch, "string")(to_utf8(text))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets empty in both texts. Equal fingerprints score 1."""
    signatures = (
        F.regexp_extract_all(column, F.lit(f".{{{_SIGNATURE_DIGITS}}}"), 0)
        for column in (first, second)
    )
    matches = F.zip_with(
        *signatures,
        lambda a, b: F.when((a != _NO_SIGNATURE) | (b != _NO_SIGNATURE), a == b),
    )
    return F.aggregate(
        F.array_compact(matches),
        F.array(F.lit(0), F.lit(0)).cast("array<int>"),
        lambda acc, is_match: F.array(acc[0] + is_match.cast("int"), acc[1] + 1),
        lambda acc: F.try_divide(acc[0], acc[1]),
    )


def _hash_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct terms and the text index for each hash."""
    lowercased = (
        text.decode(errors="replace").lower().encode() for text in texts.to_pylist()
    )
    terms = [
        list(set(text.translate(_PUNCTUATION_TO_SPACE).split())) for text in lowercased
    ]
    return hash_values(list(chain.from_iterable(terms))), np.repeat(
        np.arange(len(terms)), list(map(len, terms))
    )


def _build_subset_masks(lexicon: np.ndarray) -> np.ndarray:
    """Return a subset membership bitmask for each term. Sampling depends only on the term's hash."""
    masks = np.zeros(len(lexicon), np.uint64)
    for subset_idx, fraction in enumerate(SUBSET_SHARES):
        is_sampled = mix64(lexicon + np.uint64(subset_idx)) >> 32 < fraction * 2**32
        masks |= is_sampled.astype(np.uint64) << subset_idx
    return masks


def _compute_fingerprints(
    texts: pa.Array, lexicon: np.ndarray, subset_masks: np.ndarray
) -> pa.Array:
    hashes, text_idx = _hash_distinct_terms(texts)
    term_idx = lookup_sorted(lexicon, hashes)
    sorted_keys = np.sort((text_idx << 32 | term_idx)[term_idx >= 0])
    text_idx = sorted_keys >> 32
    term_idx = sorted_keys & 0xFFFFFFFF
    terms = lexicon[term_idx]
    masks = subset_masks[term_idx]

    signatures = np.zeros((len(texts), len(SUBSET_SHARES)), ">u8")
    signatures[:, 0] = hash_values(texts.to_pylist())
    for subset_idx in range(len(SUBSET_SHARES)):
        selected = np.flatnonzero(masks & np.uint64(1 << subset_idx) != 0)
        starts = find_run_starts(text_idx[selected])
        ranks = positions_within_groups(np.diff(starts, append=len(selected))).view(
            np.uint64
        )
        signatures[text_idx[selected[starts]], subset_idx] = np.add.reduceat(
            mix64(terms[selected] + ranks), starts
        )
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())
