"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash."""

import math

import numpy as np

from homestand.llm.arrays import mix64, parent_indices, to_uniform

# Each register stores floor(1 - log_BASE(x)) clipped to 16 bits, where x is the minimum of its exponential draws
# with rate RATE. These values support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = 0xFFFF

_SEARCH_STEPS = 24


def sketch_sets(hashes: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Return one row of registers per set, given element hashes stored contiguously by set. Empty sets are all zeros.

    Each element assigns exponentially spaced points to random registers. It stops once it exceeds its set's largest
    register minimum, since later points cannot update any register. Most elements of a large set draw only once.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = parent_indices(sizes)
    rng_states = hashes
    points = np.zeros(len(hashes))
    while len(set_ids):
        # Batch several steps per iteration when few elements remain relative to the number of registers.
        active_sets = np.flatnonzero(np.bincount(set_ids))
        steps = max(1, len(active_sets) * n_registers // len(set_ids))
        draws = mix64(rng_states[:, None] + np.arange(steps, dtype=np.uint64))
        arrivals = points[:, None] - np.cumsum(np.log(to_uniform(draws)), axis=1) / (
            RATE * n_registers
        )
        register_idx = (((mix64(draws) >> 32) * np.uint64(n_registers)) >> 32).view(
            np.int64
        )
        np.minimum.at(
            minima.reshape(-1),
            (set_ids[:, None] * n_registers + register_idx).ravel(),
            arrivals.ravel(),
        )
        upper_bounds = np.zeros(len(sizes))
        upper_bounds[active_sets] = minima[active_sets].max(axis=1)
        active_idx = np.flatnonzero(arrivals[:, -1] < upper_bounds[set_ids])
        set_ids = set_ids[active_idx]
        rng_states = rng_states[active_idx] + np.uint64(steps)
        points = arrivals[active_idx, -1]
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, _MAX_REGISTER_VALUE
    ).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of each pair of sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood Jaccard similarity estimator for pairs of sketches with known set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(left > right, axis=1)
        self._below = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._share = left_sizes / (left_sizes + right_sizes)
        self._ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the counts of greater, smaller and equal registers."""
        u, v = self._share, 1 - self._share
        p_above, p_below = (
            -np.log1p(-diff * (BASE - 1) / BASE) / math.log(BASE)
            for diff in (u - v * similarity, v - u * similarity)
        )
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, found by bisection on the slope of the concave log-likelihood."""
        low = np.zeros(len(self._share))
        width = self._ceiling
        for _ in range(_SEARCH_STEPS):
            width = width / 2
            low = low + width * (
                self.log_likelihood(low + 1.01 * width)
                > self.log_likelihood(low + width)
            )
        return low + width / 2

    def may_reach(self, threshold: float, miss_rate: float = 1e-7) -> np.ndarray:
        """Return a mask of pairs that may reach ``threshold``, using a likelihood-ratio test with cutoff ``miss_rate``."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(
            np.minimum(threshold, self._ceiling)
        ) - self.log_likelihood(estimate)
        return (self._ceiling >= threshold - 1e-12) & (
            (estimate >= threshold) | (log_ratio > math.log(miss_rate))
        )
