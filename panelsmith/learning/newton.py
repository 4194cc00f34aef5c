"""The arithmetic of one proximal Newton iteration (Lee, Sun and Saunders 2014).

A fit minimises  sum(weight * logloss) + r * |w|_1 + (1 - r) / 2 * |w|^2  with a free intercept.
:func:`measure` turns a batch of rows into sums, which add up over batches and tasks, and
:func:`advance` turns the grand total into the next point. Position 0 of a point is the intercept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Curvature is measured for the non-zero coefficients and at least this many more. The gradient always
# covers every feature, so this bounds the work per pass without changing the optimum.
SPARE_COEFFICIENTS = 128

# Rows far from the boundary, with under this share of the mean curvature, are left out of the Hessian only.
MIN_CURVATURE = 1e-4

# A fit shares its family's Hessian only while each step shrinks to about this share of the one before. Single steps
# are uneven, so it may lag behind that pace by a factor.
SHARED_HESSIAN_PROGRESS = 0.4
SHARED_HESSIAN_LAG = 2

# The fewer its coefficients, the less a fit saves by sharing. With this many, its steps must shrink twice as much.
SMALL_MODEL_COEFFICIENTS = 16

# A shared Hessian is adapted to a fit by how its own gradient changed over this many of its latest steps.
BFGS_HISTORY_SIZE = 4


class FitProblem(NamedTuple):
    """One fit as tasks see it.

    A row's code in column ``deal`` is 2 * hand + label, or -1 if the row is not the target's.
    ``weights`` and ``tested`` are looked up by that code. ``family`` is the number of the first fit that
    differs from this one only in its folds, and ``total_weight`` is at least the sum of its rows' weights.
    """

    columns: tuple[int, ...]
    deal: int
    weights: np.ndarray
    tested: np.ndarray
    l1_ratio: float
    total_weight: float
    family: int
    precision: float = 1e-11

    @property
    def tolerance(self) -> float:
        """The largest violation of the optimality conditions that counts as none."""
        return self.precision * (1000 + self.total_weight)

    def on_all_rows(self) -> FitProblem:
        """The same fit without leaving out any fold, to be solved roughly as a starting point."""
        weights = np.tile(
            self.weights.reshape(-1, 2).max(axis=0), len(self.weights) // 2
        )
        weights[-2:] = 0
        return self._replace(
            weights=weights, total_weight=2 * self.total_weight, precision=1e-6
        )


class SolverState(NamedTuple):
    """Where a fit stands: the ``point`` to measure next, and the best one so far with its scores.

    While ``shares_below`` is positive the fit steps by its family's mean Hessian, and it goes on doing so if the next
    step is shorter than that. Steps are measured by the Hessian, which unlike the gradient does not depend on the
    features' scales and offsets. Meanwhile ``trail`` holds its latest points, each followed by the gradient there.
    """

    point: np.ndarray
    working: np.ndarray
    best: np.ndarray
    objective: float = np.inf
    confusion: np.ndarray = np.zeros(8)
    iterations: int = 0
    converged: bool = False
    shares_below: float = 0.0
    trail: np.ndarray = np.empty(0)


def penalty_weights(problem: FitProblem) -> tuple[np.ndarray, np.ndarray]:
    """The weights of the L1 and of the L2 penalty at each position of a point."""
    is_penalised = np.arange(len(problem.columns) + 1) > 0
    return problem.l1_ratio * is_penalised, (1 - problem.l1_ratio) * is_penalised


def initial_state(point: np.ndarray) -> SolverState:
    return SolverState(
        point, _select_working_set(point != 0, np.zeros(len(point))), point
    )


def compute_loss_terms(
    search: SolverState, design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """The weighted loss of some rows at the search's point, its gradient and its Hessian's lower half, flat."""
    sides = 1.0 - 2 * labels
    against = sides * (design @ search.point)
    odds = np.exp(-np.abs(against))
    shares = weights / (1 + odds)
    loss = weights @ (np.maximum(against, 0) + np.log1p(odds))
    gradient = (shares * sides * np.maximum(odds, against > 0)) @ design
    return np.concatenate(
        [
            [loss],
            gradient,
            lower_hessian(design, shares * odds / (1 + odds), search.working),
        ]
    )


def compute_batch_loss_terms(
    scores: np.ndarray, design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For ``scores`` and ``weights`` with a row per fit: each fit's loss and gradient, and the mean curvatures."""
    sides = 1.0 - 2 * labels
    against = sides * scores
    odds = np.exp(-np.abs(against))
    likelier = 1 / (1 + odds)
    shares = weights * likelier
    losses = np.vecdot(weights, np.maximum(against, 0) + np.log1p(odds))
    gradients = (shares * np.maximum(odds, against > 0)) @ (sides[:, None] * design)
    return np.column_stack([losses, gradients]), (shares * odds * likelier).mean(axis=0)


def lower_hessian(
    design: np.ndarray, curvature: np.ndarray, working: np.ndarray
) -> np.ndarray:
    """The lower half of the Hessian of the ``working`` coefficients, given the curvature of each row."""
    if not len(working):
        return np.empty(0)
    rows = np.flatnonzero(curvature > MIN_CURVATURE * curvature.mean())
    scaled = design.take(rows, axis=0)
    if len(working) < design.shape[1]:
        scaled = scaled.take(working, axis=1)
    scaled *= np.sqrt(curvature.take(rows))[:, None]
    return (scaled.T @ scaled)[np.tri(scaled.shape[1], dtype=bool)]


def advance_solver(
    problem: FitProblem, search: SolverState, sums: np.ndarray
) -> SolverState:
    """Stop at an optimum, step half-way back from an overshoot, or else take a Newton step."""
    point, working = search.point, search.working
    l1, l2 = penalty_weights(problem)
    objective = sums[0] + l1 @ np.abs(point) + l2 @ point**2 / 2
    if np.isnan(objective):
        raise ValueError("Training vectors must have no gaps.")
    if objective > search.objective * (1 + 1e-11):
        return search._replace(
            point=(point + search.best) / 2,
            iterations=search.iterations + 1,
            shares_below=0.0,
        )

    search = search._replace(best=point, objective=objective)
    gradient = sums[1 : 1 + len(point)] + l2 * point
    violation = np.where(
        point != 0, np.abs(gradient + l1 * np.sign(point)), np.abs(gradient) - l1
    )
    proposal, length = point.copy(), np.inf
    trail = np.concatenate([search.trail, point, gradient]).reshape(-1, 2, len(point))
    if len(working) and violation.max() > problem.tolerance:
        hessian = np.empty((len(working), len(working)))
        lower = np.tri(len(working), dtype=bool)
        hessian[lower] = hessian.T[lower] = sums[1 + len(point) :]
        hessian += np.diag(l2[working] + 1e-12 * (1 + hessian.diagonal()))
        if search.shares_below:
            hessian = _apply_bfgs_updates(hessian, working, trail)
        proposal[working] = _solve_lasso_subproblem(
            hessian, gradient[working], point[working], l1[working]
        )
        step = (proposal - point)[working]
        length = np.sqrt(max(0.0, step @ hessian @ step))
        if length**2 <= 1e-18 * objective:
            # Too small a gain for doubles to show: these coefficients are as good as they can get.
            violation[working] = 0
    if violation.max() <= problem.tolerance:
        return search._replace(best=proposal, converged=True, trail=np.empty(0))
    working = _select_working_set((point != 0) | (proposal != 0), np.abs(gradient))
    pace = (
        SHARED_HESSIAN_PROGRESS
        * len(working)
        / (len(working) + SMALL_MODEL_COEFFICIENTS)
    )
    shares_below = (
        pace * min(search.shares_below, SHARED_HESSIAN_LAG * length)
        if length < search.shares_below
        else 0.0
    )
    if (
        len(search.working)
        and not search.shares_below
        and violation.max() <= 1000 * problem.tolerance
    ):
        # This step will almost surely do, and confirming that takes no curvature.
        working = working[:0]
    search = search._replace(
        trail=trail[-BFGS_HISTORY_SIZE:].ravel() if shares_below else np.empty(0)
    )
    return search._replace(
        point=proposal,
        working=working,
        iterations=search.iterations + 1,
        shares_below=shares_below,
    )


def _apply_bfgs_updates(
    hessian: np.ndarray, working: np.ndarray, trail: np.ndarray
) -> np.ndarray:
    """The Hessian after a BFGS update for each step on the trail that moved only ``working`` coefficients."""
    for whole_step, whole_change in np.diff(trail, axis=0):
        step = whole_step[working]
        change = whole_change[working]
        foreseen = hessian @ step
        if (
            np.count_nonzero(step) == np.count_nonzero(whole_step)
            and step @ change > step @ foreseen / 10 > 0
        ):
            hessian = hessian + np.outer(change, change / (step @ change))
            hessian -= np.outer(foreseen, foreseen / (step @ foreseen))
    return hessian


def _select_working_set(in_use: np.ndarray, pull: np.ndarray) -> np.ndarray:
    if len(in_use) <= SPARE_COEFFICIENTS:
        return np.arange(len(in_use))
    priority = np.where(in_use, np.inf, pull)
    priority[0] = np.inf
    return np.sort(
        np.argsort(-priority, kind="stable")[
            : in_use.sum() + max(SPARE_COEFFICIENTS, in_use.sum() // 2)
        ]
    )


def _solve_lasso_subproblem(
    hessian: np.ndarray, gradient: np.ndarray, point: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model plus the L1 penalty, with exact zeros, by an active-set descent."""

    def model(at: np.ndarray) -> float:
        return (gradient + hessian @ (at - point) / 2) @ (at - point) + l1 @ np.abs(at)

    current = point
    signs = np.sign(point)
    slope = gradient
    for _ in range(4 * len(point)):
        free = (signs != 0) | (l1 == 0)
        goal = current.copy()
        goal[free] -= np.linalg.solve(
            hessian.compress(free, 0).compress(free, 1), (slope + l1 * signs)[free]
        )
        crossing = l1 * signs * goal < 0
        reached = np.where(crossing, 0.0, goal)
        if crossing.any() and model(reached) >= model(current):
            # Zeroing every coefficient that changes sign did not help, so go only as far as the first of them.
            share = np.where(crossing, current, np.inf) / np.where(
                crossing, current - goal, 1
            )
            crossing = share <= share.min()
            reached = np.where(crossing, 0.0, current + share.min() * (goal - current))
        current = reached
        slope = gradient + hessian @ (reached - point)
        entering = ~free & (np.abs(slope) > l1 * (1 + 1e-10)) & ~crossing.any()
        if not (crossing.any() or entering.any()):
            break
        signs = np.where(crossing, 0, np.where(entering, -np.sign(slope), signs))
    return current
