"""Parity bitmaps for pruning set-similarity candidates with no false negatives (Sandes, Teodoro and Melo 2020).

Each element flips one bit. Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound
on the size of their sets' symmetric difference. This distinguishes texts generated from the same template, whose
sketches are too similar to be conclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# With this many bits, a 75% similarity threshold prunes nearly all pairs below 72%.
BITS_PER_ELEMENT = 4


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build the bitmap for a set of 64-bit hashes, as an array of 64-bit words whose length is a power of two."""
    n_bits = 1 << (max(64, BITS_PER_ELEMENT * len(hashes)) - 1).bit_length()
    flip_counts = np.bincount(
        ((hashes >> 32) & (n_bits - 1)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


def may_be_similar(
    bitmaps: Sequence[np.ndarray],
    sizes: np.ndarray,
    pair_mask: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Flag each set that may reach the Jaccard threshold with one of its candidates in the symmetric ``pair_mask``."""
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    may_match = np.zeros(len(bitmaps), bool)
    pair_mask = pair_mask & (
        100 * np.minimum.outer(sizes, sizes)
        >= min_percent * np.maximum.outer(sizes, sizes)
    )
    for width in np.unique(widths):
        # XOR-folding a wider bitmap gives the bitmap that its set would have at this width.
        rows = np.flatnonzero(widths >= width)
        folded = np.stack(
            [np.bitwise_xor.reduce(bitmaps[row].reshape(-1, width)) for row in rows]
        )
        for i in np.flatnonzero(widths[rows] == width):
            query = rows[i]
            candidates = np.flatnonzero(pair_mask[rows[i], rows])
            distances = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
                axis=1, dtype=np.int64
            )
            is_close = (100 + min_percent) * distances <= (100 - min_percent) * (
                sizes[query] + sizes[rows[candidates]]
            )
            may_match[rows[candidates[is_close]]] = True
            may_match[query] |= is_close.any()
    return may_match
