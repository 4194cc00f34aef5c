"""An enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch 2004) over the texts in one batch of a task.

The texts are concatenated into ``symbols``. No symbol is shared between texts, and each text ends in a unique
sentinel, so matches never cross a text boundary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SuffixArray(NamedTuple):
    """A suffix array (``order``), its inverse (``ranks``) and its longest common prefix array (``lcp``).

    ``lcp`` compares each suffix with its predecessor in ``order`` and has an extra trailing 0.
    """

    order: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        order, ranks = _sort_suffixes(symbols)
        return cls(order, ranks, _build_lcp_array(symbols, order))

    def branchings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find every split point between adjacent children of an LCP interval. The interval's depth is ``lcp[split]``.

        Returns the start of the left child, the split point and the end of the interval. Any two suffixes with a
        common prefix fall on opposite sides of exactly one of these splits.
        """
        splits = np.flatnonzero(self.lcp)
        size = len(self.order)
        depths = self.lcp[splits]
        starts = size - _find_first_below(self.lcp[::-1], size - splits + 1, depths + 1)
        return starts, splits, _find_first_below(self.lcp, splits + 1, depths)


def match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, scanning forward, or backward if ``step`` is -1."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 1
    while len(active):
        offsets = step * np.arange(width, 2 * width)
        left_symbols, right_symbols = (
            symbols.take(positions[active, None] + offsets, mode="wrap")
            for positions in (left, right)
        )
        mismatches = left_symbols != right_symbols
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active, width = active[~has_mismatch], 2 * width
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only ties, which resolve quickly in natural-language text."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        order[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_group_start[:-1]
        )
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order, ranks


def _build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Build the LCP array, computing only the irreducible values by direct comparison.

    If adjacent suffixes are preceded by the same symbol, their match ends at the same position as that of the suffixes
    one symbol longer. The remaining, irreducible values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi 2009).
    """
    irreducible = np.flatnonzero(np.diff(symbols[order - 1]))
    match_ends = np.arange(len(order))
    match_ends[order[irreducible + 1]] += match_lengths(
        symbols, order[irreducible], order[irreducible + 1]
    )
    return np.append(np.maximum.accumulate(match_ends)[order] - order, 0)


def _find_first_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start with a value below its limit, recursing on pairwise minima."""
    indices = starts.copy()
    unresolved = np.flatnonzero(values[starts] >= limits)
    if len(unresolved):
        minima = np.minimum(values[::2], np.append(values, 0)[1::2])
        pair_starts = 2 * _find_first_below(
            minima, (starts[unresolved] + 1) >> 1, limits[unresolved]
        )
        indices[unresolved] = pair_starts + (values[pair_starts] >= limits[unresolved])
    return indices
