"""Cutting-stock by column generation: which piece lengths to put together.

Minimise the number of sequences of a given capacity that hold so many pieces
of each length.  A column of the linear program is a pattern: how many pieces
of each length one sequence takes.  The program starts with patterns of one
length each; a knapsack dynamic program prices new patterns by the current
dual values until none saves more than ``tolerance``.

The work depends on the number of distinct lengths, never on the number of
pieces, so it runs on the Spark driver over a length histogram.
"""

from __future__ import annotations

import numpy as np


def price_patterns(sizes: np.ndarray, values: np.ndarray, capacity: int, least: float, most: int = 64) -> np.ndarray:
    """Patterns worth more than ``least`` by ``values``, a row each: for up to ``most`` lengths the best one that contains it.

    Unbounded knapsack: ``best[c]`` is the largest total value within capacity c, and ``item[c]`` the
    length added last to reach it. The most valuable lengths by size come first, so that most others
    change nothing.
    """
    best, item = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i in np.argsort(-values / sizes).tolist():
        copies, size = 1, int(sizes[i])
        while copies * size <= capacity:
            total = best[: -copies * size] + copies * values[i]
            better = total > best[copies * size :] + 1e-12
            if not better.any():
                break
            best[copies * size :][better] = total[better]
            item[copies * size :][better] = i
            copies *= 2
    item = item.tolist()
    gains = values + best[capacity - sizes]
    chosen = [i for i in np.argsort(-gains)[:most].tolist() if gains[i] > least]
    patterns = np.zeros((len(chosen), len(sizes)))
    for row, i in enumerate(chosen):
        patterns[row, i] = 1
        c = capacity - int(sizes[i])
        while item[c] >= 0:
            patterns[row, item[c]] += 1
            c -= int(sizes[item[c]])
    return np.unique(patterns, axis=0)


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-3, pivots: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each) and how often each is used in a solution within ``tolerance`` of the linear optimum.

    Revised simplex method with column generation. Every step keeps a valid solution, so stopping
    at ``pivots`` costs padding only.
    """
    n = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    amounts = demand / np.diag(basis)
    pool = np.zeros((0, n))
    # No solution needs fewer sequences than the tokens fill.
    enough = (1 + tolerance) * float(sizes @ demand) / capacity
    while pivots > 0 and amounts.sum() > enough:
        duals = inverse.sum(axis=0)
        gains = pool @ duals if len(pool) else np.zeros(0)
        if not len(gains) or gains.max() <= 1 + tolerance:
            pool = price_patterns(sizes, duals, capacity, 1 + tolerance)
            if not len(pool):
                break
            gains = pool @ duals
        column = pool[int(gains.argmax())]
        change = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.where(change > 1e-9, amounts / change, np.inf)
        out = int(steps.argmin())
        step = max(steps[out], 0.0)
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        inverse[out] /= change[out]
        rest = change.copy()
        rest[out] = 0
        inverse -= np.outer(rest, inverse[out])
        basis[:, out] = column
        pivots -= 1
    return basis, amounts


def pack_histogram(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (how many sequences, {index of length: pieces in each}) that hold exactly ``demand`` pieces.

    Fractional amounts are rounded down; the few pieces left are filled in from the longest length on.
    """
    left = np.asarray(demand, np.int64).copy()
    chosen: list[tuple[int, dict[int, int]]] = []
    if not len(left):
        return chosen
    basis, amounts = fractional_patterns(np.asarray(sizes), left.astype(float), capacity)
    for pattern, amount in zip(basis.T.astype(np.int64), amounts):
        used = pattern > 0
        times = min(int(amount + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            left -= times * pattern
            chosen.append((times, {int(i): int(pattern[i]) for i in np.flatnonzero(used)}))
    while left.any():
        room, pattern = capacity, {}
        for i in np.flatnonzero(left)[::-1]:
            if take := min(int(left[i]), int(room // sizes[i])):
                pattern[int(i)] = take
                room -= take * int(sizes[i])
        times = min(int(left[i]) // take for i, take in pattern.items())
        for i, take in pattern.items():
            left[i] -= times * take
        chosen.append((times, pattern))
    return chosen
