"""Plan sequence packing from a length histogram, using column generation (Gilmore and Gomory, 1961).

The histogram has one entry per length up to the sequence length, so the cost does not grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The linear program has one constraint per size class, and is solved to within this relative optimality gap.
SIZE_CLASSES = 192
OPTIMALITY_GAP = 2e-3
# Rounding leaves residual demand, for which the linear program is solved again.
MAX_LP_SOLVES = 3
_EPSILON = 1e-9


class Slot(NamedTuple):
    """Placement of the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Offsets refer to the concatenation of all sequences. Pieces are placed in contiguous groups of ``copies``,
    starting at ``origin`` and repeating every ``stride`` tokens.
    """

    length: int
    first_rank: int
    end_rank: int
    origin: int
    copies: int
    stride: int

    def runs_over(self, capacity: int) -> bool:
        """Return whether a piece may cross a sequence boundary."""
        n_contiguous = (
            self.copies if self.stride == capacity else self.end_rank - self.first_rank
        )
        return self.origin % capacity + n_contiguous * self.length > capacity


def plan_slots(histogram: np.ndarray, max_padding: int) -> list[Slot]:
    """Pack ``histogram[n]`` pieces of each length ``n`` into sequences of ``len(histogram) - 1`` tokens.

    Patterns that would need more than ``max_padding`` tokens of padding are skipped. The remaining pieces are
    concatenated after the last pattern and may cross sequence boundaries.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    next_rank = Counter()
    slots, origin = [], 0
    for pattern, n_sequences in _rounded_patterns(remaining, capacity - max_padding):
        offset = 0
        for length, copies in pattern.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + copies * n_sequences,
            )
            slots.append(
                Slot(
                    length,
                    first_rank,
                    next_rank[length],
                    origin + offset,
                    copies,
                    capacity,
                )
            )
            offset += length * copies
        origin += n_sequences * capacity
    for length in np.flatnonzero(remaining).tolist():
        slots.append(
            Slot(length, next_rank[length], int(histogram[length]), origin, 1, length)
        )
        origin += length * int(remaining[length])
    return slots


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the patterns (rows of counts per size) and the fractional usage of each.

    Uses the revised simplex method to meet the demand with the fewest sequences. Candidate columns are the optimal
    knapsack solutions at the current dual prices. These all favour the same few high-priced sizes, so they are
    priced together with a precomputed pool of tightly packed patterns.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to prevent cycling on degenerate solutions.
    usage = basis_inverse @ (
        demand + 1e-4 * np.random.default_rng(0).random(len(sizes))
    )
    lower_bound = sizes @ demand / capacity
    pattern_pool = _tight_triples(sizes, capacity)
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        columns = _solve_knapsacks(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (columns @ dual_prices).max())
        if usage.sum() <= (1 + OPTIMALITY_GAP) * lower_bound:
            return patterns.astype(np.int64), usage
        while (
            entering := _find_improving_column(
                pattern_pool, columns, basis_inverse.sum(axis=0)
            )
        ) is not None:
            direction = basis_inverse @ entering
            leaving = np.where(
                direction > _EPSILON, usage / np.maximum(direction, _EPSILON), np.inf
            ).argmin()
            step = usage[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            usage = np.maximum(usage - step * direction, 0)
            basis_inverse -= np.outer(direction, pivot_row)
            patterns[leaving], usage[leaving], basis_inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )


def _tight_triples(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return three rows of indices: each pair of sizes that fits, and the largest third size that fits (or -1)."""
    first, second = np.nonzero(np.triu(sizes[:, None] + sizes <= capacity))
    return np.array(
        [
            first,
            second,
            np.searchsorted(sizes, capacity - sizes[first] - sizes[second], "right")
            - 1,
        ]
    )


def _find_improving_column(
    pattern_pool: np.ndarray, columns: np.ndarray, dual_prices: np.ndarray
) -> np.ndarray | None:
    """Return a pattern with negative reduced cost (its dual value exceeds the cost of one sequence), or None."""
    threshold = 1 + OPTIMALITY_GAP / 2
    if (values := np.append(dual_prices, 0)[pattern_pool].sum(axis=0)).max(
        initial=0
    ) > threshold:
        return np.bincount(
            pattern_pool[:, values.argmax()] + 1, minlength=len(dual_prices) + 1
        )[1:].astype(float)
    values = columns @ dual_prices
    return columns[values.argmax()] if values.max() > threshold else None


def _solve_knapsacks(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size by dynamic programming. ``sizes`` must be ascending."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity, n_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        candidate_values = (
            dual_prices[:n_feasible] + best_values[subcapacity - sizes[:n_feasible]]
        )
        if n_feasible and candidate_values[best_idx := candidate_values.argmax()] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                candidate_values[best_idx],
                best_patterns[subcapacity - sizes[best_idx]],
            )
            best_patterns[subcapacity, best_idx] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _build_size_classes(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return size classes and their demand, greedily merging lengths into the next size where padding is lowest."""
    sizes = np.flatnonzero(histogram)
    demand = histogram[sizes].astype(float)
    while len(sizes) > SIZE_CLASSES:
        merge_idx = (demand[:-1] * np.diff(sizes)).argmin()
        demand[merge_idx + 1] += demand[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demand = np.delete(demand, merge_idx)
    return sizes, demand


def _rounded_patterns(
    remaining: np.ndarray, min_fill: int
) -> Iterator[tuple[Counter, int]]:
    """Yield patterns of exact lengths with their integer sequence counts, decrementing ``remaining`` in place."""
    for _ in range(MAX_LP_SOLVES):
        if not remaining.any():
            return
        sizes, demand = _build_size_classes(remaining)
        patterns, usage = solve_relaxation(sizes, demand, len(remaining) - 1)
        for pattern_idx in np.argsort(-usage, kind="stable"):
            n_needed = max(round(usage[pattern_idx]), 1)
            while n_needed and (
                pattern := _fill_pattern(
                    np.repeat(sizes, patterns[pattern_idx]), remaining, min_fill
                )
            ):
                n_sequences = min(
                    n_needed,
                    *(
                        int(remaining[length]) // copies
                        for length, copies in pattern.items()
                    ),
                )
                remaining[list(pattern)] -= n_sequences * np.array(
                    list(pattern.values())
                )
                n_needed -= n_sequences
                yield pattern, n_sequences


def _fill_pattern(
    sizes: np.ndarray, remaining: np.ndarray, min_fill: int
) -> Counter | None:
    """Pick the longest remaining piece that fits each size, or return None if they total less than ``min_fill``."""
    available, lengths = remaining.copy(), []
    for size in sizes[::-1]:
        if len(feasible_lengths := np.flatnonzero(available[: size + 1])):
            lengths.append(int(feasible_lengths[-1]))
            available[feasible_lengths[-1]] -= 1
    return Counter(lengths) if sum(lengths) >= min_fill else None
