"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random access."""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from tripyard.llm.batches import positions_within_groups, find_run_starts

MIN_PAIR_COUNT = 4
"""Minimum occurrences to create a rule. Each rule stores two symbols and a length, and saves one symbol per use."""

MIN_GAIN = 0.01
"""Compression stops after a pass that shortens the sequence by less than this fraction."""

_MAGIC = b"RPG1"
_HEADER_FORMAT = "<4sQ"
_SECTION_FORMAT = "<QB"


class Grammar(NamedTuple):
    """A compressed shard, decoded by expanding ``sequence``. Symbols below ``first_rule`` are token ids.
    Symbol ``first_rule + n`` produces ``left[n]`` followed by ``right[n]``, and expands to ``lengths[n]`` ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by iteratively replacing frequent pairs with new symbols.

    Each pass replaces every occurrence of a pair that is more frequent than both pairs it overlaps. Sequential Re-Pair
    would replace those first, so a few batched passes do the work of thousands of single-pair passes.
    """
    empty = np.zeros(0, np.int64)
    grammar = Grammar(
        int(ids.max(initial=0)) + 1, empty, empty, empty, ids.astype(np.int64)
    )
    while (prev_length := len(grammar.sequence)) >= 2 * MIN_PAIR_COUNT:
        grammar = _replace_pairs(grammar)
        if len(grammar.sequence) > (1 - MIN_GAIN) * prev_length:
            break
    return grammar


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the token ids in ``[start, stop)``, using the stored lengths to skip rules outside that range."""
    bounds = np.concatenate(
        [[0], np.cumsum(_symbol_lengths(grammar, grammar.sequence))]
    )
    stop = bounds[-1] if stop is None else min(stop, bounds[-1])
    ids = np.empty(max(0, stop - start), "<u4")
    first = np.searchsorted(bounds, start, "right") - 1
    last = np.searchsorted(bounds, stop)
    symbols = grammar.sequence[first:last]
    offsets = bounds[first:last] - start
    left_lengths = _symbol_lengths(grammar, grammar.left)
    while len(symbols) and len(ids):
        is_rule = symbols >= grammar.first_rule
        terminal_idx = np.flatnonzero(~is_rule)
        nonterminal_idx = np.flatnonzero(is_rule)
        ids[offsets[terminal_idx]] = symbols[terminal_idx]
        rules = symbols[nonterminal_idx] - grammar.first_rule
        offsets = offsets[nonterminal_idx]
        right_offsets = offsets + left_lengths[rules]
        in_range = np.concatenate([right_offsets > 0, right_offsets < len(ids)])
        symbols = np.concatenate([grammar.left[rules], grammar.right[rules]])[in_range]
        offsets = np.concatenate([offsets, right_offsets])[in_range]
    return ids


def to_bytes(grammar: Grammar) -> bytes:
    """Serialize a grammar: ``RPG1`` and ``first_rule``, then each array's length, bit width and bit planes."""
    parts = [struct.pack(_HEADER_FORMAT, _MAGIC, grammar.first_rule)]
    for values in grammar[1:]:
        width = int(values.max(initial=0)).bit_length()
        parts.append(struct.pack(_SECTION_FORMAT, len(values), width))
        parts += [
            np.packbits(values & (1 << bit) != 0).tobytes() for bit in range(width)
        ]
    return b"".join(parts)


def from_bytes(data: bytes) -> Grammar:
    """Deserialize a grammar written by ``to_bytes``."""
    magic, first_rule = struct.unpack_from(_HEADER_FORMAT, data)
    if magic != _MAGIC:
        raise ValueError("not a compressed token shard")
    arrays = []
    offset = struct.calcsize(_HEADER_FORMAT)
    while offset < len(data):
        count, width = struct.unpack_from(_SECTION_FORMAT, data, offset)
        offset += struct.calcsize(_SECTION_FORMAT)
        plane_bytes = (count + 7) // 8
        planes = np.frombuffer(data, np.uint8, width * plane_bytes, offset).reshape(
            width, plane_bytes
        )
        values = np.zeros(count, np.int64)
        for plane in planes[::-1]:
            values <<= 1
            values |= np.unpackbits(plane, count=count)
        arrays.append(values)
        offset += planes.size
    return Grammar(first_rule, *arrays)


def _symbol_lengths(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    return np.append(grammar.lengths, 1)[np.maximum(symbols - grammar.first_rule, -1)]


def _replace_pairs(grammar: Grammar) -> Grammar:
    sequence = grammar.sequence
    next_symbol = grammar.first_rule + len(grammar.left)
    positions, starts = _positions_by_pair(sequence, next_symbol)
    counts = np.diff(starts, append=len(positions))
    # Give frequent pairs unique ranks from 1, rarest first, so only overlapping pairs in a run like 7 7 7 can tie.
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    ranked = frequent[np.argsort(counts[frequent], kind="stable")]
    ranks = np.zeros(len(counts), np.int32)
    ranks[ranked] = np.arange(1, len(ranked) + 1)
    padded = np.zeros(len(positions) + 2, np.int32)
    position_ranks = padded[1:-1]
    position_ranks[positions] = np.repeat(ranks, counts)
    selected = np.flatnonzero(
        (position_ranks > 0)
        & (position_ranks >= padded[:-2])
        & (position_ranks >= padded[2:])
    )
    overlapping = np.flatnonzero(np.diff(selected) == 1) + 1
    run_lengths = np.diff(
        find_run_starts(overlapping - np.arange(len(overlapping))),
        append=len(overlapping),
    )
    selected_ranks = position_ranks[selected]
    selected_ranks[overlapping[positions_within_groups(run_lengths) % 2 == 0]] = 0

    has_min_count = (
        np.bincount(selected_ranks, minlength=len(ranked) + 1) >= MIN_PAIR_COUNT
    )
    has_min_count[0] = False
    selected = selected[has_min_count[selected_ranks]]
    first_positions = positions[starts[ranked[has_min_count[1:]]]]
    left = sequence[first_positions]
    right = sequence[first_positions + 1]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[selected + 1] = False
    replaced = sequence[np.flatnonzero(keep_mask)]
    replaced[selected - np.arange(len(selected))] = (
        next_symbol - 1 + np.cumsum(has_min_count)
    )[position_ranks[selected]]
    return Grammar(
        grammar.first_rule,
        np.append(grammar.left, left),
        np.append(grammar.right, right),
        np.append(
            grammar.lengths,
            _symbol_lengths(grammar, left) + _symbol_lengths(grammar, right),
        ),
        replaced,
    )


def _positions_by_pair(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all adjacent pairs, grouped by pair, and the start offset of each group."""
    position_bits = len(sequence).bit_length()
    if n_symbols**2 << position_bits >= 2**63:
        positions = np.lexsort((sequence[1:], sequence[:-1]))
        return positions, find_run_starts(sequence[positions], sequence[positions + 1])
    # Fast path: packing each pair and its position into one integer gives the same order several times faster.
    keys = sequence[:-1] * n_symbols
    positions = np.arange(len(sequence) - 1)
    keys += sequence[1:]
    keys <<= position_bits
    keys |= positions
    keys.sort()
    np.bitwise_and(keys, (1 << position_bits) - 1, out=positions)
    keys >>= position_bits
    return positions, find_run_starts(keys)
