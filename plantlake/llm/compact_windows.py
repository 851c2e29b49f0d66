"""Compact windows (Peng, Wang and Deng, 2023): the min-hashes of all long subsequences of a text.

In the Cartesian tree of a text's token hashes, each node holds the minimum hash of the range its
subtree covers. All subsequences in that range that contain the node therefore share a min-hash,
and one *window* ``(left, centre, right)`` represents them all. Only nodes that cover at least
``span`` tokens are needed, and a text of ``n`` tokens has about ``2n / span`` of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plantlake.llm.arrays import GOLDEN_RATIO_64, members, mix64, find_run_bounds

_LOW_32_MASK = 2**32 - 1
# Break ties between equal hashes by hashed position, to keep trees shallow on repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class Windows(NamedTuple):
    """Compact windows, each covering the ``span``-token subsequences starting in ``[first, last]``.

    The token at ``centre`` is their min-hash under hash function ``lane``. Within a lane, the
    ranges are in ascending order and do not overlap.
    """

    lane: np.ndarray
    first: np.ndarray
    centre: np.ndarray
    last: np.ndarray


def find_wide_nodes(
    priorities: np.ndarray, bounds: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left``, ``centre`` and exclusive ``right`` of nodes at least ``span`` tokens wide.

    The Cartesian trees of all texts are built together, top-down, one level at a time.
    """
    priorities = np.append(priorities, np.uint64(0))
    left, right = bounds[:-1], bounds[1:]
    text_start = left
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := right - left >= span).any():
        left = left[is_wide]
        right = right[is_wide]
        text_start = text_start[is_wide]
        edges = np.column_stack([left, right]).ravel()
        minima = np.minimum.reduceat(priorities[: right[-1] + 1], edges)[::2]
        centre = text_start + (minima * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).view(
            np.int64
        )
        levels.append(np.stack([left, centre, right]))
        left = np.column_stack([left, centre + 1]).ravel()
        right = np.column_stack([centre, right]).ravel()
        text_start = np.repeat(text_start, 2)
    nodes = np.concatenate(levels, axis=1)
    return tuple(nodes[:, np.argsort(nodes[1], kind="stable")])


def token_priorities(
    tokens: np.ndarray, bounds: np.ndarray, lanes: int
) -> Iterator[np.ndarray]:
    """Yield the token hashes for each of ``lanes`` hash functions, with positional tie-breakers."""
    tie_breakers = (
        members(np.diff(bounds))[1].view(np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
    )
    for multiplier in (
        mix64(np.arange(1, lanes + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    ):
        yield tokens * multiplier & (_LOW_32_MASK << 32) | tie_breakers


def build_compact_windows(
    tokens: np.ndarray, bounds: np.ndarray, span: int, lanes: int
) -> Windows:
    """Build the compact windows of all texts, merging adjacent windows with the same min-hash."""
    lane_windows = []
    for lane, priorities in enumerate(token_priorities(tokens, bounds, lanes)):
        left, centre, right = find_wide_nodes(priorities, bounds, span)
        first = np.maximum(left, centre - span + 1)
        last = np.minimum(centre, right - span)
        run_bounds = find_run_bounds(
            tokens[centre], np.searchsorted(bounds, centre, "right")
        )
        starts, ends = run_bounds[:-1], run_bounds[1:] - 1
        lane_windows.append(
            (np.full(len(starts), lane), first[starts], centre[starts], last[ends])
        )
    return Windows(*map(np.concatenate, zip(*lane_windows, strict=True)))


def interval_join(windows: Windows, lanes: int, enough: int) -> np.ndarray:
    """Find the combinations of windows that share a subsequence in at least ``enough`` lanes.

    Returns one row per combination, with the window index for each lane, or -1 if it has none.
    """
    starts = np.sort(np.concatenate([windows.first, windows.last + 1]))
    starts = starts[find_run_bounds(starts)[:-1]]
    covering = np.full((len(starts), lanes), -1)
    for lane in range(lanes):
        lane_windows = np.flatnonzero(windows.lane == lane)
        begin = np.searchsorted(starts, windows.first[lane_windows])
        window_idx, offset = members(
            np.searchsorted(starts, windows.last[lane_windows], "right") - begin
        )
        covering[begin[window_idx] + offset, lane] = lane_windows[window_idx]
    return covering[(covering >= 0).sum(axis=1) >= enough]
