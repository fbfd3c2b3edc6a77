"""Batched forward-backward inference for linear-chain CRFs."""

from __future__ import annotations

import numpy as np

from tripyard.llm.batches import positions_within_groups

# Clip label scores to at most this far below the best score, so path probabilities do not underflow to zero.
_SCORE_RANGE = 30.0


class LinearChainCrf:
    """Compute label probabilities for a linear-chain conditional random field.

    ``scores`` has one row of label scores per item, with all chains concatenated; ``lengths`` holds the chain lengths;
    ``transitions[a, b]`` is the score of label ``b`` following ``a``. Items are packed in time-major order, longest
    chain first, so that one matrix product advances all chains by a step.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        positions = positions_within_groups(lengths)
        batch_sizes = np.bincount(positions)
        step_starts = np.cumsum(batch_sizes) - batch_sizes
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._row = step_starts[positions] + np.repeat(length_ranks, lengths)
        self._follows = np.flatnonzero(positions > 0)
        self._moves = np.exp(transitions - transitions.max()).astype(np.float32)

        emissions = np.empty(scores.shape, np.float32)
        emissions[self._row] = np.exp(
            np.maximum(scores - _row_max(scores), -_SCORE_RANGE)
        )
        # Both messages include the item's own emission, and are normalized to sum to one before propagation.
        forward = emissions.copy()
        backward = emissions.copy()
        steps = list(
            zip(
                step_starts.tolist(), step_starts[1:].tolist(), batch_sizes[1:].tolist()
            )
        )
        ones = np.ones_like(self._moves)
        for prev_start, next_start, batch_size in steps:
            message = forward[prev_start : prev_start + batch_size]
            forward[next_start : next_start + batch_size] *= message.dot(
                self._moves
            ) / message.dot(ones)
        for prev_start, next_start, batch_size in reversed(steps):
            message = backward[next_start : next_start + batch_size]
            backward[prev_start : prev_start + batch_size] *= message.dot(
                self._moves.T
            ) / message.dot(ones)
        self._forward = forward
        self._backward = backward
        self._evidence = emissions

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities of each item, in the order of ``scores``."""
        joint = self._forward / self._evidence * self._backward
        return (joint / joint.dot(np.ones_like(self._moves))).take(self._row, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all chains."""
        forward = self._forward[self._row[self._follows - 1]]
        backward = self._backward[self._row[self._follows]]
        normalizers = (forward.dot(self._moves) * backward).sum(axis=1, keepdims=True)
        return (forward / normalizers).T.dot(backward) * self._moves


def _row_max(scores: np.ndarray) -> np.ndarray:
    """Return each row's maximum. Reducing column by column is much faster when there are few columns."""
    return np.ascontiguousarray(scores.T).max(axis=0)[:, None]
