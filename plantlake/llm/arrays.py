"""Array helpers for the work inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes, its group and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_bounds(sizes)[group]


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, followed by where the last one ends."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of each distinct value, in ascending order of value, and each value's rank there."""
    order = np.argsort(values)
    bounds = find_run_bounds(values[order])
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
    )
    return order[bounds[:-1]], ranks


def rolling_sums(values: np.ndarray, width: int) -> np.ndarray:
    """The sum of every ``width`` consecutive values."""
    totals = sizes_to_bounds(values)
    return totals[width:] - totals[:-width]
