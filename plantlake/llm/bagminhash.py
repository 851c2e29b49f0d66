"""BagMinHash signatures (Ertl, 2018) for bags (multisets) with integer weights.

An element of weight ``w`` covers levels 1 to ``w``. Each level is a unit-rate Poisson process whose
points are assigned to random slots, and the signature stores the earliest point per slot. Points
depend only on the element and level, so two bags collide in a slot exactly when its earliest point
comes from a shared level. The collision probability equals their weighted Jaccard similarity.

There are two optimizations. First, levels form a binary hierarchy (1 | 2 | 3-4 | 5-8 | ...). Each
branch is simulated by one process with the summed rate, which assigns each point to one of its
levels, so an element costs O(log w). Second, points are generated in time order, so a process can
stop early once it passes the latest point in the signature.
"""

from __future__ import annotations

import numpy as np

from plantlake.llm.arrays import GOLDEN_RATIO_64, members, mix64

# A point is encoded as its arrival time, with the low bits replaced by a point ID.
_ELEMENT_ID_MASK = np.uint64(2**24 - 1)
_EMPTY_SLOT = np.iinfo(np.uint64).max
_POINT_BATCH_SIZE = 1 << 20


def compute_signatures(
    bag_ids: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray,
    num_bags: int,
    num_slots: int,
) -> np.ndarray:
    """Compute one signature row per bag from each distinct element's bag ID, hash and weight."""
    element_idx, branch = members(np.frexp(weights - 1)[1] + 1)
    level_offset = (1 << branch) >> 1
    num_levels = np.maximum(level_offset, 1)
    num_covered = np.minimum(weights[element_idx] - level_offset, num_levels)
    bag_ids, seed = bag_ids[element_idx], mix64(
        hashes[element_idx] + branch.view(np.uint64) * GOLDEN_RATIO_64
    )

    min_points = np.full((num_bags, num_slots), _EMPTY_SLOT, np.uint64)
    last_time, num_drawn = np.zeros(len(seed)), 0
    while len(seed):
        batch_size = max(min(num_drawn // 3, _POINT_BATCH_SIZE // len(seed)), 1)
        point_ids = (
            seed
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        random_bits = mix64(point_ids)
        times = np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / -num_levels
        times[0] += last_time
        if batch_size > 1:
            np.cumsum(times, axis=0, out=times)
        points = (
            times.view(np.uint64) & ~_ELEMENT_ID_MASK | point_ids & _ELEMENT_ID_MASK
        )

        partial = np.flatnonzero(num_covered < num_levels)
        level = mix64(random_bits[:, partial]).view(np.int64) & (
            num_levels[partial] - 1
        )
        points[:, partial] = np.where(
            level < num_covered[partial], points[:, partial], _EMPTY_SLOT
        )
        slot = (random_bits & 0xFFFFFFFF).view(np.int64) * num_slots >> 32
        np.minimum.at(
            min_points.ravel(), (bag_ids * num_slots + slot).ravel(), points.ravel()
        )

        last_time, num_drawn = times[-1], num_drawn + batch_size
        active = np.flatnonzero(
            last_time.view(np.uint64)
            <= (min_points.max(axis=1) | _ELEMENT_ID_MASK)[bag_ids]
        )
        bag_ids, seed, num_levels, num_covered, last_time = (
            column[active]
            for column in (bag_ids, seed, num_levels, num_covered, last_time)
        )
    return min_points & _ELEMENT_ID_MASK


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
