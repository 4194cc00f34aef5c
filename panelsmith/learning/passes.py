"""Spark passes that train many fits at once.

Rows are cached in tiles. In each pass every tile computes partial sums for all unfinished fits, the sums
are shuffled by fit and aggregated, and the reducers take the Newton steps. The number of passes does not
depend on the number of fits, and only coefficients are ever collected. Fits with too many active coefficients
for a dense Hessian switch to the Hessian-free solver, in additional passes that all such fits share.

On large datasets, fits that differ only in their folds have nearly the same Hessian, so they share one while they
converge fast enough. Loss and gradient are always computed per fit, so the optimum and convergence test are unchanged.

Tile ``shard * lanes + lane`` holds one shard of the rows and serves one lane (a subset of the fits). There are
multiple lanes only when the shards alone would leave cores idle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.batches import column_to_matrix
from panelsmith.learning.matrix_free import (
    evaluate_requests,
    newton_cg,
    run_local_descent,
)
from panelsmith.learning.newton import (
    FitProblem,
    SolverState,
    advance_solver,
    lower_hessian,
    compute_loss_terms,
    compute_batch_loss_terms,
    initial_state,
)
from panelsmith.runtime import materialize
from panelsmith.settings import SolverConfig

# Maximum number of values in the sample of rows used for warm starts.
MAX_WARM_START_VALUES = 2**24

# Limits on the values in one shard, and on the Hessian entries that one task accumulates in a pass.
VALUES_PER_SHARD = 2**25
MAX_HESSIAN_VALUES = 2**25

# Maximum number of coefficients for a dense Hessian. Up to about this size it is faster than the Hessian-free solver.
MAX_DENSE_COEFFICIENTS = 1_024

# A shared Hessian needs several times as many passes, so it pays off only from about this many rows and fits per family.
SHARED_HESSIAN_MIN_ROWS = 100_000
SHARED_HESSIAN_MIN_FITS = 8

# Number of scores computed per chunk for fits that share a Hessian, small enough to fit in the CPU cache.
SCORES_PER_CHUNK = 2**15

# A reducer combines the partial sums of at most this many tasks; beyond that, tree aggregation is used.
FAN_IN = 128

# The SolverState fields whose size grows with the number of features.
POINT_FIELDS = ("point", "working", "best", "trail")

_SUMS_SCHEMA = "fit bigint, sums binary"
_STATE_SCHEMA = (
    "fit bigint, point array<double>, working array<bigint>, best array<double>, objective double, "
    "confusion array<double>, iterations bigint, converged boolean, shares_below double, trail array<double>"
)


class Tiling(NamedTuple):
    """How rows and fits are partitioned across tasks."""

    shards: int
    lanes: int
    pilot_rows: int
    n_fits: int
    max_iterations: int
    n_rows: int

    @classmethod
    def choose(
        cls,
        n_rows: int,
        width: int,
        n_fits: int,
        cores: int,
        config: SolverConfig = SolverConfig(),
    ) -> Tiling:
        pilot_rows = max(1, min(config.pilot_rows, MAX_WARM_START_VALUES // width))
        useful_shards = 2 ** math.ceil(math.log2(max(1, n_rows / pilot_rows)))
        shards = max(
            min(useful_shards, cores), math.ceil(n_rows * width / VALUES_PER_SHARD)
        )
        return cls(
            shards,
            max(1, min(n_fits, cores // shards)),
            pilot_rows,
            n_fits,
            config.max_iterations,
            n_rows,
        )

    def lane(self, fit: int) -> int:
        return fit * self.lanes // self.n_fits


def solve(
    tiles: DataFrame,
    tiling: Tiling,
    problems: Sequence[FitProblem],
    result_dfs: list[DataFrame] | None = None,
) -> list[SolverState]:
    """Solve every problem over all rows of ``tiles``, which has the columns ``tile, vector, codes``.

    If ``result_dfs`` is given, the solutions are not collected to the driver. Tasks write them to the shared
    directory instead, and DataFrames of ``fit, best`` that read them back are appended to the list.
    """
    tiles = tiles.persist()
    try:
        problems_by_fit = dict(enumerate(problems))
        return list(
            _run_until_converged(
                tiles,
                tiling,
                problems_by_fit,
                _initial_states(tiles, tiling, problems_by_fit),
                result_dfs,
            ).values()
        )
    finally:
        tiles.unpersist()


def _initial_states(
    tiles: DataFrame, tiling: Tiling, problems: Mapping[int, FitProblem]
) -> dict[int, SolverState]:
    """Compute warm starts. Per-fold solutions lie close to their family's full-data fit, so that is solved first."""
    if tiling.shards == 1 or all(
        fit == problem.family for fit, problem in problems.items()
    ):
        return _run_warm_start(tiles, tiling, problems)
    full_problems = {
        fit: problem.on_all_rows()
        for fit, problem in problems.items()
        if fit == problem.family
    }
    solved = _run_until_converged(
        tiles, tiling, full_problems, _run_warm_start(tiles, tiling, full_problems)
    )
    shares_below = np.inf if tiling.n_rows >= SHARED_HESSIAN_MIN_ROWS else 0.0
    warm_starts = {
        family: initial_state(solved[family].best)._replace(
            shares_below=shares_below if size >= SHARED_HESSIAN_MIN_FITS else 0.0
        )
        for family, size in Counter(
            problem.family for problem in problems.values()
        ).items()
    }
    return {fit: warm_starts[problem.family] for fit, problem in problems.items()}


def _run_warm_start(
    tiles: DataFrame, tiling: Tiling, problems: Mapping[int, FitProblem]
) -> dict[int, SolverState]:
    zero_states = {
        fit: initial_state(np.zeros(len(problem.columns) + 1))
        for fit, problem in problems.items()
    }
    return zero_states | _collect_states(
        tiles.mapInArrow(partial(_warm_start_tile, tiling, problems), _STATE_SCHEMA)
    )


def _run_until_converged(
    tiles: DataFrame,
    tiling: Tiling,
    problems: Mapping[int, FitProblem],
    states: dict,
    result_dfs: list | None = None,
) -> dict[int, SolverState]:
    while work := _select_pending_fits(
        tiling,
        problems,
        states := states | _solve_wide_fits(tiles, tiling, problems, states),
    ):
        states_df = _run_pass(tiles, tiling, work)
        if result_dfs is not None:
            states_df, is_finished = (
                materialize(states_df),
                f"converged OR iterations >= {tiling.max_iterations}",
            )
            result_dfs.append(states_df.where(is_finished).select("fit", "best"))
            states_df = states_df.withColumns(
                {
                    name: F.expr(f"IF({is_finished}, array(), {name})")
                    for name in POINT_FIELDS
                }
            )
        states = states | _collect_states(states_df)
    return states


def _solve_wide_fits(
    tiles: DataFrame,
    tiling: Tiling,
    problems: Mapping[int, FitProblem],
    states: Mapping[int, SolverState],
) -> dict[int, SolverState]:
    """Run Newton-CG on fits too wide for a dense Hessian, so a regular pass only has to verify and score them."""
    solvers = {
        fit: newton_cg(problems[fit], state, tiling.max_iterations - 1)
        for fit, state in states.items()
        if _is_unfinished(state, tiling.max_iterations)
        and _is_wide(problems[fit], state)
    }
    responses = dict.fromkeys(solvers)
    final_states = {}
    while True:
        work = {}
        for fit, response in sorted(responses.items()):
            try:
                work[fit] = problems[fit], solvers[fit].send(response)
            except StopIteration as stop:
                final_states[fit] = stop.value._replace(working=stop.value.working[:0])
        if not work:
            return final_states
        sums_df = _partition_by_fit(
            tiles.mapInArrow(
                partial(_evaluate_tile_requests, tiling, work), _SUMS_SCHEMA
            ),
            tiling,
            len(work),
        )
        responses = _sum_by_fit(
            sums_df.mapInArrow(_combine_partial_sums, _SUMS_SCHEMA)
            .toArrow()
            .to_batches()
        )


def _is_unfinished(state: SolverState, max_iterations: int) -> bool:
    return not state.converged and state.iterations < max_iterations


def _is_wide(problem: FitProblem, state: SolverState) -> bool:
    """Return whether to use the Hessian-free solver. Pure lasso never does, as CG is too slow without an L2 penalty."""
    return len(state.working) > MAX_DENSE_COEFFICIENTS and problem.l1_ratio < 1


def _select_pending_fits(
    tiling: Tiling,
    problems: Mapping[int, FitProblem],
    states: Mapping[int, SolverState],
) -> dict:
    """Select unfinished fits up to the per-task Hessian budget; the rest are deferred to a later pass."""
    work, lane_load = {}, [0] * tiling.lanes
    for fit, state in states.items():
        if (
            _is_unfinished(state, tiling.max_iterations)
            and lane_load[tiling.lane(fit)] < MAX_HESSIAN_VALUES
        ):
            lane_load[tiling.lane(fit)] += len(state.working) ** 2 + len(state.point)
            work[fit] = problems[fit], state
    return work


def _run_pass(
    tiles: DataFrame, tiling: Tiling, work: Mapping[int, tuple[FitProblem, SolverState]]
) -> DataFrame:
    fit_groups = _group_by_shared_hessian(tiling, work)
    sums_df = tiles.mapInArrow(
        partial(_evaluate_tile, tiling, work, fit_groups), _SUMS_SCHEMA
    )
    return _partition_by_fit(sums_df, tiling, len(work)).mapInArrow(
        partial(_advance_fits, work, fit_groups), _STATE_SCHEMA
    )


def _group_by_shared_hessian(
    tiling: Tiling, work: Mapping[int, tuple[FitProblem, SolverState]]
) -> dict[int, list[int]]:
    """Group fits that share a Hessian in this pass, keyed by the first fit. A group's sums are shuffled as one row."""
    fit_groups = {}
    for fit, (problem, state) in work.items():
        group_key = tiling.lane(fit), problem.family, state.working.tobytes()
        fit_groups.setdefault(group_key if state.shares_below else fit, []).append(fit)
    return {group[0]: group for group in fit_groups.values()}


def _partition_by_fit(sums_df: DataFrame, tiling: Tiling, n_fits: int) -> DataFrame:
    """Repartition partial sums by fit, pre-aggregating in a tree when there are more than ``FAN_IN`` shards."""
    n_partitions = tiling.shards
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        tagged_df = sums_df.withColumn("source", F.spark_partition_id())
        sums_df = tagged_df.repartitionById(n_partitions, "source").mapInArrow(
            _combine_partial_sums, _SUMS_SCHEMA
        )
    return sums_df.repartition(
        min(n_fits, sums_df.sparkSession.sparkContext.defaultParallelism), "fit"
    )


def _collect_states(states_df: DataFrame) -> dict[int, SolverState]:
    columns = [column.to_numpy() for column in states_df.toArrow().columns]
    return {int(fit): SolverState(*fields) for fit, *fields in zip(*columns)}


def _iter_design_matrices(
    problems: Mapping[int, FitProblem], rows: pa.RecordBatch | pa.Table
) -> Iterator[tuple]:
    """Yield each fit with its design matrix and fold codes. Consecutive fits with the same features reuse the matrix."""
    vectors = column_to_matrix(rows["vector"])
    codes = column_to_matrix(rows["codes"])
    columns = None
    for fit, problem in problems.items():
        if problem.columns != columns:
            columns = problem.columns
            design = np.ones((len(vectors), len(columns) + 1))
            design[:, 1:] = vectors[:, columns]
        yield fit, design, codes[:, problem.deal].astype(np.intp)


def _warm_start_tile(
    tiling: Tiling,
    problems: Mapping[int, FitProblem],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute warm starts for a subset of the lane's fits from the tile's first rows.

    This only reduces the number of passes. Convergence is always checked over all rows.
    """
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > tiling.pilot_rows:
            break
    if not buffered:
        return
    rows = pa.Table.from_batches(buffered).slice(0, tiling.pilot_rows)
    shard, lane = divmod(rows["tile"][0].as_py(), tiling.lanes)
    assigned_fits = [fit for fit in problems if tiling.lane(fit) == lane][
        shard :: tiling.shards
    ]
    family_sizes = Counter(problems[fit].family for fit in assigned_fits)
    family_points = {}
    warm_starts = {}
    for fit, design, codes in _iter_design_matrices(
        {fit: problems[fit] for fit in assigned_fits}, rows
    ):
        problem = problems[fit]
        if not np.bincount(codes & 1, problem.weights[codes], minlength=2).all():
            continue
        start_point = family_points.get(problem.family, np.zeros(design.shape[1]))
        if problem.family not in family_points and family_sizes[problem.family] > 3:
            start_point = family_points[problem.family] = _solve_locally(
                problem.on_all_rows(), start_point, design, codes, tiling
            ).best
        state = _solve_locally(problem, start_point, design, codes, tiling)
        family_points.setdefault(problem.family, state.best)
        # With a single shard the next pass only has to verify convergence, which does not need a Hessian.
        working_set = state.working if tiling.shards > 1 else state.working[:0]
        # A warm start that is clearly worse over all rows than always predicting 0.5 is shrunk towards zero.
        baseline_objective = 1.1 * problem.total_weight * math.log(2)
        warm_starts[fit] = SolverState(
            state.best,
            working_set,
            0 * state.best,
            baseline_objective,
            iterations=state.iterations,
        )
    yield from _states_to_batches(warm_starts)


def _solve_locally(
    problem: FitProblem,
    start_point: np.ndarray,
    design: np.ndarray,
    codes: np.ndarray,
    tiling: Tiling,
) -> SolverState:
    train_rows = np.flatnonzero(problem.weights[codes])
    train_data = (
        design.take(train_rows, axis=0),
        codes[train_rows] & 1,
        problem.weights[codes[train_rows]],
    )
    state = initial_state(start_point)
    while _is_unfinished(state, tiling.max_iterations // 4):
        if _is_wide(problem, state):
            return run_local_descent(
                newton_cg(problem, state, tiling.max_iterations // 2), *train_data
            )
        state = advance_solver(problem, state, compute_loss_terms(state, *train_data))
    return state


def _evaluate_tile(
    tiling: Tiling,
    work: Mapping,
    teams: Mapping[int, list[int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per fit group: each fit's train and test confusion counts, loss and gradient, then the Hessian."""
    totals = {}
    for batch in batches:
        lane, fold_codes = (
            batch["tile"][0].as_py() % tiling.lanes,
            column_to_matrix(batch["codes"]).T.copy(),
        )
        problems = {fit: work[fit][0] for fit in teams if tiling.lane(fit) == lane}
        for fit, design, codes in _iter_design_matrices(problems, batch):
            group = [work[member] for member in teams[fit]]
            sums = (
                _evaluate_fit_group(*zip(*group), design, fold_codes)
                if len(group) > 1
                else _evaluate_fit(*group[0], design, codes)
            )
            totals[fit] = totals.get(fit, 0) + sums
    yield from _sums_to_batches(totals)


def _evaluate_fit(
    problem: FitProblem, state: SolverState, design: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    labels = codes & 1
    weights = problem.weights[codes]
    outcomes = 2 * labels + (design @ state.point > 0)
    counts = [
        np.bincount(outcomes, mask, minlength=4)
        for mask in (weights > 0, problem.tested[codes])
    ]
    return np.concatenate([*counts, compute_loss_terms(state, design, labels, weights)])


def _evaluate_fit_group(
    problems: Sequence[FitProblem],
    states: Sequence[SolverState],
    design: np.ndarray,
    fold_codes: np.ndarray,
) -> np.ndarray:
    """Evaluate fits of one family with batched matrix products. ``fold_codes`` has one row per fold assignment."""
    codes = fold_codes[[problem.deal for problem in problems]]
    points = np.stack([state.point for state in states])
    # Roll the entry for code -1 to the front, so a row's index in a fit's lookup table is its code plus one.
    weights = np.roll([problem.weights for problem in problems], 1, axis=1)
    test_mask = np.roll([problem.tested for problem in problems], 1, axis=1)
    offsets = 1 + weights.shape[1] * np.arange(len(problems))[:, None]
    chunk_size = max(64, SCORES_PER_CHUNK // len(problems))
    sums, histogram, curvature, target_rows = (
        0,
        0,
        np.zeros(len(design)),
        np.flatnonzero(codes[0] >= 0),
    )
    for rows in np.split(target_rows, range(chunk_size, len(target_rows), chunk_size)):
        values = design.take(rows, axis=0)
        flat_indices = offsets + codes.take(rows, axis=1)
        scores = points @ values.T
        chunk_sums, curvature[rows] = compute_batch_loss_terms(
            scores, values, codes[0, rows] & 1, weights.take(flat_indices)
        )
        sums += chunk_sums
        histogram += np.bincount(
            (2 * flat_indices + (scores > 0)).ravel(), minlength=2 * weights.size
        )
    counts = [
        (histogram.reshape(*weights.shape, 2) * mask[..., None])[:, 1 - label :: 2].sum(
            axis=1
        )
        for mask in (weights > 0, test_mask)
        for label in (0, 1)
    ]
    return np.append(
        np.hstack([*counts, sums]), lower_hessian(design, curvature, states[0].working)
    )


def _evaluate_tile_requests(
    tiling: Tiling, work: Mapping, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Evaluate Newton-CG requests on a tile, batching fits that share a design matrix into the same matrix products."""
    totals = {}
    for batch in batches:
        lane = batch["tile"][0].as_py() % tiling.lanes
        problems = {
            fit: problem
            for fit, (problem, _) in work.items()
            if tiling.lane(fit) == lane
        }
        for _, group in groupby(
            _iter_design_matrices(problems, batch),
            lambda item: problems[item[0]].columns,
        ):
            fits, designs, codes = zip(*group)
            weights = np.stack(
                [
                    problems[fit].weights[fit_codes]
                    for fit, fit_codes in zip(fits, codes)
                ]
            )
            results = evaluate_requests(
                [work[fit][1] for fit in fits], designs[0], np.stack(codes) & 1, weights
            )
            totals |= {
                fit: totals.get(fit, 0) + result for fit, result in zip(fits, results)
            }
    yield from _sums_to_batches(totals)


def _sum_by_fit(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for fit, sums in zip(batch["fit"].to_pylist(), batch["sums"]):
            totals[fit] = totals.get(fit, 0) + np.frombuffer(sums.as_buffer())
    return totals


def _combine_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from _sums_to_batches(_sum_by_fit(batches))


def _advance_fits(
    work: Mapping, teams: Mapping[int, list[int]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_states = {}
    for first_fit, totals in _sum_by_fit(batches).items():
        size = 9 + len(work[first_fit][1].point)
        *per_fit, hessian = np.split(
            totals, size * np.arange(1, len(teams[first_fit]) + 1)
        )
        for fit, sums in zip(teams[first_fit], per_fit):
            next_states[fit] = advance_solver(
                *work[fit], np.append(sums[8:], hessian)
            )._replace(confusion=sums[:8])
    yield from _states_to_batches(next_states)


def _sums_to_batches(totals: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if totals:
        yield pa.record_batch(
            {"fit": list(totals), "sums": [sums.tobytes() for sums in totals.values()]}
        )


def _states_to_batches(states: Mapping[int, SolverState]) -> Iterator[pa.RecordBatch]:
    if states:
        fields = dict(zip(SolverState._fields, map(list, zip(*states.values()))))
        yield pa.record_batch({"fit": list(states), **fields})
