"""Plan sequence packing from a histogram of piece lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use each one to cover
the demand with the fewest sequences. It is solved with multiplicative weights: each length has a dual price, a knapsack
finds the highest-value configurations, and using one lowers the prices of its lengths. Runtime depends on the sequence
capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[tuple[int, int], ...]
"""``(length, copies)`` pairs, in the order they appear in the sequence."""

# Coarse-to-fine passes. Each is (learning rate for prices, tolerance relative to the best configuration's value,
# number of times to cover the demand).
_SOLVER_PASSES = ((0.3, 0.04, 2), (0.1, 0.02, 3), (0.03, 0.008, 4), (0.01, 0.003, 4))
_STEP_SIZE = 0.25
# Fraction of the solution to keep before re-solving the LP for the remaining demand.
_INITIAL_FRACTION = 0.8


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly ``demand[length]`` pieces of each length.

    The capacity is the last index of ``demand``. The better of two rounding strategies is used: rounding down, which
    suits small inputs, or rounding to nearest in two stages. Pieces left over after rounding are packed by best fit.
    """
    solution = solve_relaxation(demand)
    floor_plan, floor_remaining = _round_solution(
        {cfg: math.floor(n) for cfg, n in solution.items()}, demand.tolist()
    )
    base_plan, remaining = _round_solution(
        {cfg: _INITIAL_FRACTION * n for cfg, n in solution.items()}, demand.tolist()
    )
    extra_plan, remaining = _round_solution(
        solve_relaxation(np.array(remaining)), remaining
    )
    return min(
        pack_best_fit(base_plan + extra_plan, remaining),
        pack_best_fit(floor_plan, floor_remaining),
        key=Counter.total,
    )


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional sequence counts that approximately cover ``demand`` with a near-minimal total."""
    if not demand.any():
        return {}
    prices = np.where(demand > 0, np.arange(len(demand), dtype=float), 0)
    lower_bound = 0.0
    for learning_rate, tolerance, n_covers in _SOLVER_PASSES:
        usage, coverage = Counter(), np.where(demand > 0, 0, math.inf)
        # Exclude over-covered lengths, or a rare length would limit the step size of every configuration it fits in.
        while (
            usage.total() <= n_covers * lower_bound
            and (active_prices := prices * (coverage < 2 * n_covers)).any()
        ):
            values, last_length = _solve_knapsack(active_prices)
            # Prices scaled so that no configuration's value exceeds 1 are dual feasible, so they give a lower bound.
            lower_bound = max(lower_bound, active_prices @ demand / values[-1])
            min_value = (1 - tolerance) * values[-1]
            for seed_length in np.flatnonzero(
                (active_prices > 0) & (active_prices + values[::-1] >= min_value)
            )[::-1].tolist():
                configuration = _complete_configuration(
                    seed_length, last_length, active_prices
                )
                if (
                    sum(prices[length] * copies for length, copies in configuration)
                    >= min_value
                ):
                    step = _STEP_SIZE * min(
                        demand[length] / copies for length, copies in configuration
                    )
                    usage[configuration] += step
                    for length, copies in configuration:
                        coverage[length] += step * copies / demand[length]
                        prices[length] *= math.exp(
                            -learning_rate * step * copies / demand[length]
                        )
    scale = lower_bound / usage.total()
    return {configuration: count * scale for configuration, count in usage.items()}


def pack_best_fit(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Return ``plan`` extended with ``remaining[length]`` pieces of each length, using best-fit decreasing."""
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(map(math.prod, cfg)), cfg, count) for cfg, count in plan.items()
    )
    groups.append((capacity, (), math.inf))
    for length in range(capacity, 0, -1):
        n_pending = remaining[length]
        while n_pending:
            free_space, cfg, count = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, n_pending)
            n_filled = min(count, n_pending // copies)
            insort(
                groups,
                (free_space - copies * length, (*cfg, (length, copies)), n_filled),
            )
            if n_filled < count:
                insort(groups, (free_space, cfg, count - n_filled))
            n_pending -= n_filled * copies
    filled_plan = Counter()
    for _, cfg, count in groups[:-1]:
        filled_plan[cfg] += count
    return filled_plan


def _round_solution(
    solution: dict[Configuration, float], demand: list[int]
) -> tuple[Counter[Configuration], list[int]]:
    """Return an integer plan capped by ``demand``, and the remaining demand. Rounding error is carried forward."""
    plan = Counter()
    remaining = demand.copy()
    carry = 0.5
    for configuration, count in sorted(solution.items(), reverse=True):
        rounded, carry = divmod(carry + count, 1)
        plan[configuration] = min(
            int(rounded),
            *(remaining[length] // copies for length, copies in configuration),
        )
        for length, copies in configuration:
            remaining[length] -= plan[configuration] * copies
    return +plan, remaining


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning the best value and the last length added for each capacity."""
    values = np.zeros(len(prices))
    last_length = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + values[:capacity]
        prev_capacity = int(candidates.argmax())
        values[capacity], last_length[capacity] = (
            candidates[prev_capacity],
            capacity - prev_capacity,
        )
    return values, last_length


def _complete_configuration(
    seed_length: int, last_length: list[int], prices: np.ndarray
) -> Configuration:
    """Return the highest-value configuration containing ``seed_length``. Zero-price lengths represent unused space."""
    lengths = [seed_length]
    free_space = len(last_length) - 1 - seed_length
    while free_space:
        lengths.append(last_length[free_space])
        free_space -= lengths[-1]
    return tuple(
        sorted(
            (pair for pair in Counter(lengths).items() if prices[pair[0]]), reverse=True
        )
    )
