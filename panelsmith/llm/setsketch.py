"""SetSketch: a mergeable, locality-sensitive sketch of a set (Ertl, VLDB 2021).

Each element draws one exponential variate per register. A register stores the minimum draw, quantized to a power
of ``BASE``, so the probability that two sets have equal registers approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

# With a base this close to 1, 16-bit registers are almost as accurate as storing the exact minima.
BASE = 1.001
RATE = 20
MAX_REGISTER_VALUE = 2**16 - 1
REGISTERS_PER_BAND = 4
ELEMENTS_PER_CHUNK = 2048


class SetSketch:
    """Hash functions for a sketch with ``bands`` bands of four registers each."""

    def __init__(self, bands: int, seed: int = 0):
        coefficients = np.random.default_rng(seed).integers(
            2**32, size=(2, bands * REGISTERS_PER_BAND), dtype=np.uint32
        )
        self._multipliers = coefficients[0] | 1
        self._increments = coefficients[1]

    def registers(self, elements: np.ndarray) -> np.ndarray:
        """Sketch a set of 64-bit hashes. Large sets are processed in chunks and merged by element-wise maximum."""
        merged = np.zeros(len(self._multipliers), np.uint16)
        for start in range(0, len(elements), ELEMENTS_PER_CHUNK):
            hashes = (elements[start : start + ELEMENTS_PER_CHUNK, None] >> 32).astype(
                np.uint32
            ) * self._multipliers
            hashes += self._increments
            minima = -np.log1p(-(hashes.min(axis=0) + 0.5) / 2**32) / RATE
            levels = np.floor(1 - np.log(minima) / np.log(BASE)).clip(
                0, MAX_REGISTER_VALUE
            )
            merged = np.maximum(merged, levels.astype(np.uint16))
        return merged


def band_values(registers: np.ndarray) -> np.ndarray:
    """Reinterpret each band of four registers as one 64-bit integer."""
    return registers.view(np.int64)


class JointEstimate:
    """Jaccard similarity estimates between one set and several others, from their registers and exact sizes."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._above = (registers > other_registers).sum(axis=1)
        self._below = (registers < other_registers).sum(axis=1)
        self._equal = len(registers) - self._above - self._below
        self._shares = u, v = size / (size + other_sizes), other_sizes / (
            size + other_sizes
        )
        # Closed-form maximum likelihood estimate in the limit as the base tends to 1.
        u_term = u * u * (self._equal + self._below)
        v_term = v * v * (self._equal + self._above)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        self.similarity = (u_term + v_term - root) / (2 * len(registers) * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity``, or ``-inf`` where the set sizes make it impossible."""
        u, v = self._shares
        p_above = _higher_register_probability(u - v * similarity)
        p_below = _higher_register_probability(v - u * similarity)
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        total = sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )
        return np.where(similarity > np.minimum(u / v, v / u) + 1e-9, -np.inf, total)

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return whether each pair's similarity could reach ``threshold``, using a likelihood-ratio test.

        A pair at or above the threshold is rejected with a probability of at most roughly ``false_negative_rate``.
        """
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(
            self.similarity
        )
        return (self.similarity >= threshold) | (
            log_ratio >= np.log(false_negative_rate)
        )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
