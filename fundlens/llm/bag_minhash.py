"""MinHash signatures for multisets, with collision probability equal to weighted Jaccard similarity.

Implements Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018) for integer
weights. Each unit of an element's weight generates points from a rate-one Poisson process, and each
point is assigned to a random signature component. A component stores the minimum arrival time over
all units in the bag, so two bags match on it if and only if that point comes from a shared unit.

Instead of being enumerated, units are grouped into ranges (0, 1], (1, 2], (2, 4] and so on. Each
range is a single merged process whose points are assigned to units using random bits, so a weight
of w needs log w processes. A process stops once it exceeds the maximum component of its bag's
signature, which for most elements of a long text happens at the first point.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fundlens.llm.words import GOLDEN_RATIO_64, concat_ranges, mix64
from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

_BAGS_PER_BATCH = 32
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Bag(NamedTuple):
    """A non-empty multiset of distinct 64-bit ``elements`` with positive integer ``weights``."""

    elements: np.ndarray
    weights: np.ndarray

    def units(self) -> np.ndarray:
        """Expand to one value per unit of weight, so that set overlap equals multiset overlap."""
        unit_indices = concat_ranges(self.weights).view(np.uint64)
        return np.repeat(self.elements, self.weights) + unit_indices * GOLDEN_RATIO_64


def compute_signatures(bags: Sequence[Bag], size: int) -> np.ndarray:
    """Return one row of ``size`` 64-bit components per bag, independent of the other bags."""
    batch_starts = range(0, len(bags), _BAGS_PER_BATCH)
    min_hashes = [
        _compute_min_hashes(bags[start : start + _BAGS_PER_BATCH], size)
        for start in batch_starts
    ]
    return mix64(np.concatenate(min_hashes).view(np.uint64))


def _compute_min_hashes(bags: Sequence[Bag], size: int) -> np.ndarray:
    bag_indices, seeds, widths, covered_units = _init_poisson_processes(bags)
    min_hashes = np.full((len(bags), size), np.inf)
    last_times = np.zeros(len(seeds))
    num_points = 0
    while len(seeds):
        # Each point depends only on its process seed and index, not on the rest of the bag.
        point_indices = np.arange(
            num_points, num_points + 1 + num_points // 4, dtype=np.uint64
        )[:, None]
        time_bits = mix64(seeds + point_indices * GOLDEN_RATIO_64)
        assignment_bits = mix64(time_bits)
        intervals = (
            -np.log(((time_bits >> np.uint64(12)).astype(np.int64) + 0.5) / 2.0**52)
            / widths
        )
        intervals[0] += last_times
        times = np.cumsum(intervals, axis=0) if len(intervals) > 1 else intervals
        unit = (assignment_bits & _LOW_32_BITS_MASK).astype(np.int64) & (widths - 1)
        component = ((assignment_bits >> np.uint64(32)).astype(np.int64) * size) >> 32
        valid_times = np.where(unit < covered_units, times, np.inf)
        np.minimum.at(
            min_hashes.reshape(-1),
            (bag_indices * size + component).ravel(),
            valid_times.ravel(),
        )

        active = np.flatnonzero(times[-1] < min_hashes.max(axis=1)[bag_indices])
        bag_indices, seeds, widths, covered_units = (
            arr[active] for arr in (bag_indices, seeds, widths, covered_units)
        )
        last_times = times[-1][active]
        num_points = num_points + len(point_indices)
    return min_hashes


def _init_poisson_processes(bags: Sequence[Bag]) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed, range width and covered units per element and weight range."""
    elements, weights = (np.concatenate(arrays) for arrays in zip(*bags))
    bag_indices = np.repeat(np.arange(len(bags)), [len(bag.elements) for bag in bags])
    depths = np.frexp(weights - 1)[1] + 1
    level = concat_ranges(depths)
    lower = (np.int64(1) << level) >> 1
    seeds = mix64(np.repeat(mix64(elements), depths) + level.view(np.uint64))
    return (
        np.repeat(bag_indices, depths),
        seeds,
        lower.clip(1),
        np.repeat(weights, depths) - lower,
    )
