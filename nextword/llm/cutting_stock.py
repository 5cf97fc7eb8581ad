"""Cutting-stock patterns by column generation.

Given how many pieces there are of each length, find how to combine lengths into bins of a
fixed capacity so that few bins are needed. The linear program over all combinations
(patterns) is solved without listing them: a knapsack over the current prices finds
the pattern worth adding, until none is (Gilmore and Gomory, 1961).
"""

from __future__ import annotations

from collections import Counter

import numpy as np

_TOLERANCE = 1e-3
#: The search ends after so many steps for each length at the latest; any step's patterns hold all pieces.
_STEPS_PER_LENGTH = 40


def _best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The lengths with the greatest total price that fit in ``capacity``; ``prices[i]`` is that of length i."""
    worth, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = prices[1 : room + 1] + worth[room - 1 :: -1][:room]
        taken[room] = best = int(options.argmax()) + 1
        worth[room] = options[best - 1]
    pattern, room = Counter(), capacity
    while room:
        if prices[taken[room]] > 0:
            pattern[int(taken[room])] += 1
        room -= int(taken[room])
    return float(worth[capacity]), pattern


def _relaxed(demand: dict[int, int], capacity: int) -> list[tuple[Counter, float]]:
    """Patterns and fractional numbers of bins that cover ``demand`` at nearly the least total."""
    lengths = sorted(demand)
    row = {length: i for i, length in enumerate(lengths)}
    wanted = np.array([demand[x] for x in lengths], float)
    patterns = [Counter({x: capacity // x}) for x in lengths]
    inverse = np.diag([1.0 / (capacity // x) for x in lengths])
    prices = np.zeros(capacity + 1)
    for _ in range(_STEPS_PER_LENGTH * len(lengths)):
        prices[lengths] = np.maximum(inverse.sum(0), 0)
        worth, pattern = _best_pattern(prices, capacity)
        if worth <= 1 + _TOLERANCE:
            break
        column = np.zeros(len(lengths))
        for length, times in pattern.items():
            column[row[length]] = times
        direction, level = inverse @ column, inverse @ wanted
        ratios = np.where(direction > 1e-9, np.maximum(level, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(ratios.argmin())
        patterns[leaves] = pattern
        pivot = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, pivot)
        inverse[leaves] = pivot
    return list(zip(patterns, np.maximum(inverse @ wanted, 0)))


def _best_fit(left: Counter, capacity: int) -> list[Counter]:
    """Bins for the few pieces that rounding leaves, longest first into the fullest bin with room."""
    by_room: dict[int, list[Counter]] = {}
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            room = min((r for r, bins in by_room.items() if r >= length and bins), default=capacity)
            chosen = by_room[room].pop() if by_room.get(room) else Counter()
            chosen[length] += 1
            by_room.setdefault(room - length, []).append(chosen)
    return [chosen for bins in by_room.values() for chosen in bins]


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(pattern, number of bins)`` that hold exactly the pieces in ``demand``.

    ``demand`` maps lengths, 1 to ``capacity``, to numbers of pieces; a pattern maps lengths to
    how many of each one bin takes. The fractional solution is rounded down and the rest, at most
    a bin's worth for each pattern, is packed by best fit. No demand gives no pattern.
    """
    demand = {length: count for length, count in demand.items() if count}
    if not demand:
        return []
    left, found = Counter(demand), []
    for pattern, bins in _relaxed(demand, capacity):
        whole = min([int(bins + 1e-6), *(left[x] // times for x, times in pattern.items())])
        if whole:
            found.append((dict(pattern), whole))
            for length, times in pattern.items():
                left[length] -= times * whole
    return found + [(dict(pattern), 1) for pattern in _best_fit(left, capacity)]
