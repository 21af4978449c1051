"""Exact knapsack solver that refines a greedy subscription selection into an optimal one.

Uses dynamic programming over an expanding core (Pisinger, 1997). Each move away from the greedy
solution has a *penalty*: its cost in excess of its seats' value at the marginal price. Moves are
tried in penalty order. A partial solution is pruned once it is dominated (another has more seats at
a lower cost), or its penalties show it cannot beat the best feasible solution by at least a cent.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decide_category(kinds: pd.DataFrame) -> pd.DataFrame:
    """Add ``best_kept``, the optimal count to keep, to each offer type in one category.

    Each row of ``kinds`` is an offer type: subscriptions with the same cost and capacity.
    """
    kinds = kinds.sort_values(["cents", "capacity"])
    columns = (
        kinds[name].to_numpy() for name in ("cents", "capacity", "offered", "kept")
    )
    first_row = kinds.iloc[0]
    optimal_counts = solve_min_cost_counts(
        *columns, int(first_row["spare"]), float(first_row["last_price"])
    )
    return kinds.assign(best_kept=optimal_counts)


def solve_min_cost_counts(
    cents: np.ndarray,
    capacities: np.ndarray,
    available_counts: np.ndarray,
    greedy_counts: np.ndarray,
    spare_seats: int,
    marginal_price: float,
) -> np.ndarray:
    """Return minimum-cost counts per offer type, giving up at most ``spare_seats`` net seats.

    The baseline ``greedy_counts`` must include every offer that costs less than ``marginal_price``
    per seat, and none that cost more.
    """
    moves = [
        (type_idx, sign * size)
        for type_idx in range(len(cents))
        for sign, limit in (
            (1, available_counts[type_idx] - greedy_counts[type_idx]),
            (-1, greedy_counts[type_idx]),
        )
        for size in _binary_split(limit)
    ]
    penalties = [
        abs(delta * (cents[type_idx] - marginal_price * capacities[type_idx]))
        for type_idx, delta in moves
    ]
    sorted_moves = sorted(
        zip(penalties, moves), key=lambda move: (round(move[0], 3), abs(move[1][1]))
    )

    # Each partial solution holds a seat surplus, an extra cost and a linked list of applied moves.
    surplus, extra_cost, paths = (
        np.array([spare_seats]),
        np.array([0]),
        np.array([None]),
    )
    best_extra_cost, best_path = 0, None
    for penalty, (type_idx, delta) in sorted_moves:
        can_improve = (
            extra_cost - marginal_price * surplus + penalty <= best_extra_cost - 0.9
        )
        if not can_improve.any():
            break
        surplus, extra_cost, paths = (
            surplus[can_improve],
            extra_cost[can_improve],
            paths[can_improve],
        )
        surplus = np.concatenate([surplus, surplus + delta * capacities[type_idx]])
        extra_cost = np.concatenate([extra_cost, extra_cost + delta * cents[type_idx]])
        frontier = _find_pareto_frontier(surplus, extra_cost)
        move_applied = frontier >= len(paths)
        surplus, extra_cost, paths = (
            surplus[frontier],
            extra_cost[frontier],
            paths[frontier % len(paths)],
        )
        extended_paths = ((type_idx, delta, parent) for parent in paths[move_applied])
        paths[move_applied] = np.fromiter(extended_paths, object)
        best_feasible_idx = np.count_nonzero(surplus >= 0) - 1
        if best_feasible_idx >= 0 and extra_cost[best_feasible_idx] < best_extra_cost:
            best_extra_cost = extra_cost[best_feasible_idx]
            best_path = paths[best_feasible_idx]

    counts = greedy_counts.copy()
    while best_path:
        type_idx, delta, best_path = best_path
        counts[type_idx] += delta
    return counts


def _binary_split(count: int) -> Iterator[int]:
    """Yield powers of two and a remainder whose subset sums cover 0 through ``count``."""
    chunk_size = 1
    while count > 0:
        yield min(chunk_size, count)
        count = count - chunk_size
        chunk_size = 2 * chunk_size


def _find_pareto_frontier(surplus: np.ndarray, extra_cost: np.ndarray) -> np.ndarray:
    """Return the indices of non-dominated solutions, in descending order of seat surplus."""
    order = np.lexsort((extra_cost, -surplus))
    running_min_cost = np.minimum.accumulate(extra_cost[order])
    return order[np.append(True, np.diff(running_min_cost) < 0)]
