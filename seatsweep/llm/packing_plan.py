"""Build a sequence packing plan from a histogram of piece lengths.

Implements non-negative least-squares histogram packing (Krell et al., 2021). The problem size
depends on the number of length classes, not the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

PackingStrategy = tuple[int, ...]

_MAX_STEPS_PER_LENGTH = 10


def plan_sequences(histogram: np.ndarray, depth: int) -> Counter[PackingStrategy]:
    """Return the number of sequences to build per packing strategy, using every piece once.

    ``histogram[n]`` counts the pieces of length ``n``, and its last index is the maximum sequence
    length. Repeat counts for all combinations of up to ``depth`` lengths that exactly fill a
    sequence are fitted to the histogram and rounded. Remaining pieces are packed greedily, with no
    depth limit.
    """
    max_length = len(histogram) - 1
    strategies = list(enumerate_exact_packings(max_length, depth, max_length))
    repeats = np.rint(fit_repeat_counts(strategies, histogram)).astype(np.int64)
    remaining = histogram.astype(np.int64)
    plan: Counter[PackingStrategy] = Counter()
    for index in np.flatnonzero(repeats):
        plan[strategies[index]] += _consume_pieces(
            remaining, strategies[index], repeats[index]
        )
    while remaining.any():
        strategy = _build_greedy_strategy(remaining)
        plan[strategy] += _consume_pieces(remaining, strategy, remaining.max())
    return +plan


def enumerate_exact_packings(
    capacity: int, depth: int, max_piece_length: int
) -> Iterator[PackingStrategy]:
    """Yield every combination of at most ``depth`` lengths that sums to ``capacity``.

    Lengths are in descending order and do not exceed ``max_piece_length``.
    """
    if capacity == 0:
        yield ()
        return
    for first in range(min(capacity, max_piece_length), -(-capacity // depth) - 1, -1):
        for rest in enumerate_exact_packings(capacity - first, depth - 1, first):
            yield (first, *rest)


def fit_repeat_counts(
    strategies: list[PackingStrategy], histogram: np.ndarray
) -> np.ndarray:
    """Fit strategy repeat counts to the histogram by non-negative least squares.

    Errors are weighted by length, since short leftover pieces are easy to pack. The solver is
    greedy coordinate descent: each step updates the strategy that reduces the loss most, which
    keeps the solution sparse and limits rounding error. It stops when the best update is smaller
    than 0.1 sequences.
    """
    depth = max(map(len, strategies))
    lengths = np.array(
        [strategy + (0,) * (depth - len(strategy)) for strategy in strategies]
    ).T.copy()
    hessian_diag = (lengths * (lengths[:, None] == lengths).sum(axis=0)).sum(axis=0)
    weighted_residual = np.arange(len(histogram)) * histogram.astype(np.float64)
    repeats = np.zeros(len(strategies))
    for _ in range(_MAX_STEPS_PER_LENGTH * len(histogram)):
        neg_gradient = sum(weighted_residual.take(row) for row in lengths)
        steps = np.maximum(neg_gradient / hessian_diag, -repeats)
        best = np.argmax(steps * (2 * neg_gradient - steps * hessian_diag))
        if abs(steps[best]) < 0.1:
            break
        repeats[best] += steps[best]
        np.subtract.at(
            weighted_residual, lengths[:, best], steps[best] * lengths[:, best]
        )
    return repeats


def _consume_pieces(
    remaining: np.ndarray, strategy: PackingStrategy, max_repeats: int
) -> int:
    """Subtract the pieces for up to ``max_repeats`` sequences from ``remaining``, in place.

    Returns the number of sequences filled.
    """
    counts = Counter(strategy)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in counts.items()),
        )
    )
    for length, count in counts.items():
        remaining[length] -= count * repeats
    return repeats


def _build_greedy_strategy(remaining: np.ndarray) -> PackingStrategy:
    """Build a strategy by repeatedly selecting the longest piece that fits.

    After the first piece, prefer a piece or pair that exactly fills the remaining capacity.
    """
    available = remaining.copy()
    capacity = len(remaining) - 1
    selected = []
    while len(candidates := np.flatnonzero(available[: capacity + 1])):
        exact_fit = (candidates == capacity) | (
            available[capacity - candidates] > (2 * candidates == capacity)
        )
        length = int(
            (candidates[exact_fit] if selected and exact_fit.any() else candidates)[-1]
        )
        selected.append(length)
        available[length] -= 1
        capacity -= length
    return tuple(sorted(selected, reverse=True))
