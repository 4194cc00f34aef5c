"""Hessian-free Newton-CG solver for fits with too many active coefficients to form a dense Hessian.

Coefficient signs are fixed during a step, which makes the penalty smooth, and the step is computed by conjugate
gradients (Keskar, Nocedal, Öztoprak and Wächter 2016). CG needs only Hessian-vector products, which are
additive over rows like the gradient, so nothing larger than a few coefficient vectors is stored or transferred.

:func:`newton_cg` is a generator. It yields an :class:`EvalRequest` whenever it needs a pass over the data, and is
sent the result of :func:`evaluate_requests` summed over all rows.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np

from panelsmith.learning.newton import (
    SPARE_COEFFICIENTS,
    FitProblem,
    SolverState,
    penalty_weights,
)

MAX_PRODUCTS_PER_STEP = 200

# CG stops once the residual norm has dropped to this fraction of its initial value.
CG_FORCING_TERM = 0.05

# Most coefficients activated together would be dropped again, so cap the active set's relative growth per step.
ACTIVE_SET_GROWTH = 0.2


class EvalRequest(NamedTuple):
    """A request for the Hessian at ``point`` times ``direction``, or for the loss and gradient if that is None."""

    point: np.ndarray
    direction: np.ndarray | None = None


type Descent = Generator[EvalRequest, np.ndarray, SolverState]


def evaluate_requests(
    requests: Sequence[EvalRequest],
    design: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> list:
    """Return each request's partial sums over a batch of rows. ``labels`` and ``weights`` have one row per request.

    Without a direction, the result concatenates the loss, the gradient, the Hessian's first column and its diagonal.
    """
    neg_signs = 1.0 - 2 * labels
    neg_margins = neg_signs * (
        np.stack([request.point for request in requests]) @ design.T
    )
    odds = np.exp(-np.abs(neg_margins))
    curvature, results = weights * odds / (1 + odds) ** 2, {}
    if indices := [
        i for i, request in enumerate(requests) if request.direction is not None
    ]:
        projections = np.stack([requests[i].direction for i in indices]) @ design.T
        results |= zip(indices, (curvature[indices] * projections) @ design)
    if indices := [i for i in range(len(requests)) if i not in results]:
        losses = (weights * (np.maximum(neg_margins, 0) + np.log1p(odds)))[indices].sum(
            axis=1
        )
        residuals = (
            weights * neg_signs * np.maximum(odds, neg_margins > 0) / (1 + odds)
        )[indices]
        gradients, first_columns = np.split(
            np.vstack([residuals, curvature[indices]]) @ design, 2
        )
        diagonals = np.einsum("qr,rc,rc->qc", curvature[indices], design, design)
        results |= zip(
            indices, np.column_stack([losses, gradients, first_columns, diagonals])
        )
    return [results[i] for i in range(len(requests))]


def newton_cg(problem: FitProblem, state: SolverState, max_iterations: int) -> Descent:
    """Run Newton-CG from ``state`` and return the state at the optimum, or after ``max_iterations`` in total."""
    l1, l2 = penalty_weights(problem)
    point, step, step_size = state.point, None, 1.0
    while state.iterations < max_iterations:
        sums = yield EvalRequest(point)
        objective = sums[0] + l1 @ np.abs(point) + l2 @ point**2 / 2
        if np.isnan(objective):
            raise ValueError("Training vectors must have no gaps.")
        if objective > state.objective * (1 + 1e-11) and step_size > 1e-9:
            step_size /= 2
            point = step.taken(step_size) if step else (point + state.best) / 2
            continue
        state = state._replace(best=point, objective=objective)
        gradient, first_column, diagonal = sums[1:].reshape(3, -1)
        gradient = gradient + l2 * point
        subgradient = np.where(
            point != 0,
            gradient + l1 * np.sign(point),
            gradient - gradient.clip(-l1, l1),
        )
        if np.abs(subgradient).max() <= problem.tolerance / 2:
            break
        step = yield from _newton_step(
            point, subgradient, l1, l2, first_column, diagonal
        )
        point = step.taken(1.0)
        step_size = 1.0
        state = state._replace(iterations=state.iterations + 1)
    return state._replace(point=state.best)


def run_local_descent(
    solver: Descent, design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> SolverState:
    """Run a solver to completion on in-memory rows. Hessian-vector products read only the active columns."""
    response = active_mask = None
    while True:
        try:
            point, direction = request = solver.send(response)
        except StopIteration as stop:
            return stop.value
        if direction is None:
            response = evaluate_requests(
                [request], design, labels[None], weights[None]
            )[0]
            active_mask = None
            continue
        if active_mask is None or direction[~active_mask].any():
            active_mask = direction != 0
            odds = np.exp(-np.abs(design @ point))
            columns = design.compress(active_mask, axis=1)
            curvature = weights * odds / (1 + odds) ** 2
        response = np.zeros(len(point))
        response[active_mask] = (
            curvature * (columns @ direction[active_mask])
        ) @ columns


class _NewtonStep(NamedTuple):
    """A ``move`` from ``origin``, projected onto the orthant given by ``signs``. ``centre`` holds the column means."""

    origin: np.ndarray
    move: np.ndarray
    signs: np.ndarray
    centre: np.ndarray

    def overshoot(self, step_size: float) -> np.ndarray:
        unprojected = self.origin + step_size * self.move
        return np.where(self.signs * unprojected < 0, unprojected, 0)

    def taken(self, step_size: float) -> np.ndarray:
        """Return the projected point, adjusting the intercept so that clipping at zero preserves the mean score."""
        overshoot = self.overshoot(step_size)
        point = self.origin + step_size * self.move - overshoot
        point[0] += self.centre @ overshoot
        return point


def _newton_step(
    point: np.ndarray,
    subgradient: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    first_column: np.ndarray,
    diagonal: np.ndarray,
) -> Generator[EvalRequest, np.ndarray, _NewtonStep]:
    """Compute a Newton step by conjugate gradients, preconditioned as if the columns were centred.

    CG also stops early once another iteration would gain less than the estimated cost of clipping coefficients at zero.
    """
    free = (point != 0) | (l1 == 0)
    ridge = l2 + 1e-12 * (1 + diagonal)
    candidates = np.argsort(-np.abs(subgradient) * ~free)[
        : max(SPARE_COEFFICIENTS, int(ACTIVE_SET_GROWTH * free.sum()))
    ]
    free[candidates] |= subgradient[candidates] != 0
    column_means = np.append(0, first_column[1:] / (first_column[0] + ridge[0]))
    centred_diagonal = np.maximum(diagonal - column_means * first_column, 0) + ridge
    # Use one scale for all features: with few rows many eigenvalues are equal, and this keeps them clustered.
    scales = np.where(
        np.arange(len(point)) > 0, centred_diagonal[1:].mean(), centred_diagonal[0]
    )

    def apply_preconditioner(values: np.ndarray) -> np.ndarray:
        scaled = free * (values - column_means * values[0]) / scales
        scaled[0] -= column_means @ scaled
        return scaled

    step = _NewtonStep(
        point,
        0 * point,
        np.sign(l1 * np.where(point != 0, point, -subgradient)),
        column_means,
    )
    residual = -subgradient
    direction = apply_preconditioner(-subgradient)
    norm_sq = initial_norm_sq = residual @ direction
    gain, net_gain = 0.0, -np.inf
    for _ in range(MAX_PRODUCTS_PER_STEP):
        hessian_product = free * (
            (yield EvalRequest(point, direction)) + ridge * direction
        )
        alpha = norm_sq / (direction @ hessian_product)
        trial_step = step._replace(move=step.move + alpha * direction)
        gain = gain + alpha * norm_sq / 2
        if (
            expected_gain := gain
            - centred_diagonal @ trial_step.overshoot(1.0) ** 2 / 2
        ) < net_gain:
            break
        step = trial_step
        net_gain = expected_gain
        residual = residual - alpha * hessian_product
        scaled, prev_norm_sq = apply_preconditioner(residual), norm_sq
        if (norm_sq := residual @ scaled) <= CG_FORCING_TERM**2 * initial_norm_sq:
            break
        direction = scaled + norm_sq / prev_norm_sq * direction
    return step
