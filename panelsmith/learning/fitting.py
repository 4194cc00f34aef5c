"""Define logistic regression fits over a training set, run them in batches and access their results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.batches import matrix_to_column, column_to_matrix
from panelsmith.functions import metrics
from panelsmith.functions.expressions import typed_literal
from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.learning.newton import FitProblem, SolverState
from panelsmith.learning.passes import POINT_FIELDS, Tiling, solve
from panelsmith.operators.cohort import label_samples
from panelsmith.operators.matrix import Matrix, assemble_matrix
from panelsmith.operators.models import INTERCEPT, Model, Term
from panelsmith.operators.moments import Moments
from panelsmith.operators.splitting import (
    LabelCounts,
    count_labels,
    assign_fold_array,
    plan_fold_assignment,
    shuffle_within_labels,
)
from panelsmith.operators.stability import metric_terms, term_kind
from panelsmith.runtime import batch_by_size, create_local_df, materialize, union_all
from panelsmith.settings import SolverConfig

FIT_KEY_SCHEMA = "target_name string, variant string, c double, l1_ratio double, repeat_no int, fold_no int, inner_fold int"
FOLD_TERM_COLUMNS = (
    "target_name",
    "repeat_no",
    "fold_no",
    "term_name",
    "kind",
    "term_value",
)


class FitSpec(NamedTuple):
    """A model that minimises  c * sum(weight * logloss) + l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|^2.

    Without a ``fold`` it trains on all of the target's rows. Otherwise that fold is held out for evaluation.
    If ``inner_fold`` is set, it is held out from the remaining rows and evaluated instead. ``variant`` only
    distinguishes multiple model designs for the same target.
    """

    target: str
    features: tuple[str, ...]
    c: float = 1.0
    l1_ratio: float = 0.0
    balanced: bool = True
    variant: str = ""
    repeat: int = 0
    fold: int | None = None
    inner_fold: int | None = None

    @property
    def key(self) -> tuple:
        return (
            self.target,
            self.variant,
            self.c,
            self.l1_ratio,
            self.repeat,
            self.fold,
            self.inner_fold,
        )


class FoldConfig(NamedTuple):
    """Cross-validation settings for a set of fits. Equal configs give identical folds for a target and repeat."""

    purpose: str = ""
    folds: int = 1
    nested: bool = False

    @property
    def hands(self) -> int:
        """The number of buckets that rows are assigned to. Every fold is a set of buckets."""
        return self.folds**2 if self.nested else self.folds

    def divide(self, fit: FitSpec) -> tuple[list[int], list[int]]:
        """Return the training buckets and test buckets for a fit."""
        train_buckets, test_buckets = list(range(self.hands)), []
        for fold in (fit.fold, fit.inner_fold):
            if fold is not None:
                test_buckets = train_buckets[fold :: self.folds]
                train_buckets = [
                    bucket for bucket in train_buckets if bucket not in test_buckets
                ]
        return train_buckets, test_buckets


@dataclass(frozen=True)
class TrainingSet:
    """Sample feature vectors, stored once and shared by all targets.

    Each row has a ``places`` array with one entry per target in ``counts``: 2 * position + label, or null if
    the sample is not among that target's rows.
    """

    matrix: Matrix
    counts: Mapping[str, LabelCounts]
    seed: int | None
    solver: SolverConfig

    @classmethod
    def by_class(
        cls,
        matrix: Matrix,
        targets: Sequence[str],
        solver: SolverConfig = SolverConfig(),
    ) -> TrainingSet:
        """Build a training set that uses every row of a materialised matrix for each target.

        Labels come from ``class_code``. No rows are shuffled, and cross-validation is not supported.
        """
        counts = count_labels(label_samples(matrix.rows, targets))
        target_names = typed_literal(list(counts), "array<string>")
        places_col = F.transform(
            target_names, lambda name: one_vs_rest_label(target=name).cast("bigint")
        ).alias("places")
        return cls(
            matrix.with_rows(matrix.rows.select("sample_name", "vector", places_col)),
            counts,
            None,
            solver,
        )

    @classmethod
    def build(
        cls,
        matrix: Matrix,
        labels_df: DataFrame,
        seed: int | None = None,
        solver: SolverConfig = SolverConfig(),
    ) -> TrainingSet:
        """Join vectors that have no missing values with the same samples' ``target_name, sample_name, label`` rows.

        Cross-validation requires a ``seed``. Without one the row order is not randomised, which avoids a sort.
        """
        labels_df = labels_df.select("target_name", "sample_name", "label")
        counts = count_labels(labels_df)
        indexed_df = (
            labels_df.withColumn("position", F.lit(0))
            if seed is None
            else shuffle_within_labels(labels_df, seed)
        )
        long_df = indexed_df.selectExpr(
            "sample_name",
            "target_name AS feature",
            "double(2 * position + label) AS place",
        )
        places_df = assemble_matrix(
            long_df, ["sample_name"], "place", list(counts)
        ).rows.selectExpr("sample_name", "CAST(vector AS array<bigint>) AS places")
        # Force a sort-merge join: Spark estimates an array's size as one element and might broadcast the vectors.
        joined_df = matrix.rows.select("sample_name", "vector").join(
            places_df.hint("merge"), "sample_name"
        )
        return cls(matrix.with_rows(materialize(joined_df)), counts, seed, solver)

    def has_each_label(self, target: str, min_count: int) -> bool:
        return min(self.counts.get(target, LabelCounts())) >= min_count


@dataclass(frozen=True)
class FitResults:
    """Fits and their coefficient vectors, held either in ``results`` or in ``stored_points`` keyed by ``fit_no``."""

    spark: SparkSession
    results: Sequence[tuple[FitSpec, SolverState]]
    stored_points: DataFrame | None = None

    def whole(self) -> FitResults:
        """Return only the fits trained on all of a target's rows."""
        return FitResults(
            self.spark, [result for result in self.results if result[0].fold is None]
        )

    def folds(self) -> FitResults:
        """Return only the cross-validation fits."""
        return FitResults(
            self.spark,
            [result for result in self.results if result[0].fold is not None],
        )

    def unconverged(self) -> list[tuple]:
        """Return the keys of the fits that did not converge."""
        return [fit.key for fit, state in self.results if not state.converged]

    def models(self, scaler: Mapping[str, Moments] | None = None) -> list[Model]:
        """Convert the fits to models. Given the ``scaler`` applied before fitting, they accept unscaled values."""

        def make_term(feature: str, coefficient: float) -> Term:
            return Term(feature, coefficient, *(scaler[feature][1:] if scaler else ()))

        return [
            Model(
                fit.target,
                float(state.best[0]),
                tuple(map(make_term, fit.features, state.best[1:].tolist())),
            )
            for fit, state in self.results
        ]

    def scores(self) -> DataFrame:
        """Return one row per fit, with ``train_mcc`` on the training rows and ``mcc`` on the ``n_test`` test rows."""
        return self._table().drop("point")

    def terms(self) -> DataFrame:
        """Return one row per fit and ``term_name``: the intercept, each coefficient and the test metrics."""
        layouts = {
            features: idx
            for idx, features in enumerate(
                dict.fromkeys(fit.features for fit, _ in self.results)
            )
        }
        term_names = typed_literal(
            [[INTERCEPT, *features] for features in layouts], "array<array<string>>"
        )
        layout_idx = typed_literal(
            [layouts[fit.features] for fit, _ in self.results], "array<int>"
        )[F.col("fit_no")]
        coefficients = F.arrays_zip(
            term_names[layout_idx].alias("term_name"),
            F.col("point").alias("term_value"),
        )
        if self.stored_points is None:
            fits_df = self._table(with_points=True)
        else:
            fits_df = self.stored_points.join(F.broadcast(self.scores()), "fit_no")
        terms_df = fits_df.select("*", F.inline(F.concat(coefficients, metric_terms())))
        return terms_df.withColumn("kind", term_kind()).drop("point")

    def coefficients(self) -> DataFrame:
        """Return :meth:`terms` without the metric rows."""
        return (
            self.terms()
            .where("kind <> 'metric'")
            .withColumnRenamed("term_value", "coefficient")
        )

    def _table(self, with_points: bool = False) -> DataFrame:
        """Return one row per fit. ``n_train`` and ``n_positives`` count both its training and test rows.

        The confusion matrix columns first hold the training counts and are then overwritten with the test counts.
        """
        rows = [
            (
                fit_no,
                *fit.key,
                s.best if with_points else None,
                s.confusion,
                s.objective,
                s.iterations,
                s.converged,
            )
            for fit_no, (fit, s) in enumerate(self.results)
        ]
        schema = (
            f"fit_no int, {FIT_KEY_SCHEMA}, point array<double>, confusion array<double>, objective double, "
            "n_iterations int, converged boolean"
        )
        train_counts, test_counts = (
            {
                cell: F.expr(f"bigint(confusion[{idx}])")
                for idx, cell in enumerate(metrics.CONFUSION_CELLS, start)
            }
            for start in (0, 4)
        )
        n_rows = F.expr("tn + fp + fn + tp")
        n_positives = F.expr("fn + tp")
        return (
            create_local_df(self.spark, rows, schema)
            .withColumns(train_counts)
            .withColumns(
                {
                    "train_mcc": metrics.mcc(),
                    "n_train": n_rows,
                    "n_positives": n_positives,
                    **test_counts,
                }
            )
            .withColumns(
                {
                    "mcc": metrics.mcc(),
                    "n_test": n_rows,
                    "n_train": F.col("n_train") + n_rows,
                    "n_positives": F.col("n_positives") + n_positives,
                }
            )
        )


def run_fits(
    data: TrainingSet,
    fits: Sequence[FitSpec],
    fold_config: FoldConfig = FoldConfig(),
    coef_mode: Literal["collect", "store", "whole_only"] = "collect",
) -> FitResults:
    """Solve any number of ``fits`` in batches. Each fit needs both labels among its training rows.

    ``coef_mode`` controls whether coefficient vectors are collected to the driver (``collect``), stored by the tasks
    (``store``), or collected only for the fits trained on all of a target's rows (``whole_only``).
    """
    if fits and fold_config.hands > 1 and data.seed is None:
        raise ValueError(
            "Cross-validation needs a training set that was built with a seed."
        )
    results = []
    coef_dfs = []
    empty_vectors = dict.fromkeys(POINT_FIELDS, np.empty(0))
    for batch in batch_by_size(
        fits, lambda fit: len(fit.features) + 1, data.solver.wave_coefficients
    ):
        batch_dfs = []
        states = _solve_fit_batch(
            data, batch, fold_config, batch_dfs if coef_mode == "store" else None
        )
        coef_dfs += [
            df.selectExpr(f"int(fit + {len(results)}) AS fit_no", "best AS point")
            for df in batch_dfs
        ]
        for fit, state in zip(batch, states):
            drop_coefs = coef_mode == "whole_only" and fit.fold is not None
            results.append(
                (fit, state._replace(**empty_vectors) if drop_coefs else state)
            )
    return FitResults(
        data.matrix.rows.sparkSession,
        results,
        union_all(coef_dfs) if coef_dfs else None,
    )


def _solve_fit_batch(
    data: TrainingSet,
    fits: Sequence[FitSpec],
    fold_config: FoldConfig,
    coef_dfs: list | None,
) -> list[SolverState]:
    n_rows = max(sum(counts) for counts in data.counts.values())
    # Row width in doubles: one per feature, plus a smallint code (a quarter of a double) per target and repeat.
    row_width = (
        1
        + len(data.matrix.features)
        + len({(fit.target, fit.repeat) for fit in fits}) // 4
    )
    n_cores = data.matrix.rows.sparkSession.sparkContext.defaultParallelism
    tiling = Tiling.choose(n_rows, row_width, len(fits), n_cores, data.solver)
    problems, assignments = _build_problems(data, fits, fold_config, tiling)
    return solve(
        _build_tiles(data, tiling, assignments, fold_config), tiling, problems, coef_dfs
    )


def _build_problems(
    data: TrainingSet, fits: Sequence[FitSpec], fold_config: FoldConfig, tiling: Tiling
) -> tuple[list[FitProblem], list[dict]]:
    """Return a solver problem per fit and, for each lane, a map from (target, repeat) to fold assignment index."""
    assignments = [{} for _ in range(tiling.lanes)]
    families = {}
    problems = []
    get_column_indices = cache(lambda features: tuple(data.matrix.positions(features)))
    get_weights_and_flags = cache(
        lambda fit: _row_weights_and_test_flags(
            fit, fold_config, data.counts[fit.target]
        )
    )
    for fit_no, fit in enumerate(fits):
        lane_assignments = assignments[tiling.lane(fit_no)]
        weights, test_flags = get_weights_and_flags(fit._replace(repeat=0))
        problems.append(
            FitProblem(
                columns=get_column_indices(fit.features),
                deal=lane_assignments.setdefault(
                    (fit.target, fit.repeat), len(lane_assignments)
                ),
                weights=weights,
                tested=test_flags,
                l1_ratio=float(fit.l1_ratio),
                total_weight=fit.c * sum(data.counts[fit.target]),
                family=families.setdefault(
                    fit._replace(repeat=0, fold=None, inner_fold=None), fit_no
                ),
            )
        )
    return problems, assignments


def _row_weights_and_test_flags(
    fit: FitSpec, fold_config: FoldConfig, counts: LabelCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return a fit's sample weight and test flag for each row code. Bucket sizes depend only on the label counts."""
    train_buckets, test_buckets = fold_config.divide(fit)
    n_train = sum(
        len(range(bucket, sum(counts), fold_config.hands)) for bucket in train_buckets
    )
    n_negatives = sum(
        len(range(bucket, counts.negatives, fold_config.hands))
        for bucket in train_buckets
    )
    if not 0 < n_negatives < n_train:
        raise ValueError(f"The fit {fit.key} would see only one label.")
    weights = np.zeros((fold_config.hands + 1, 2))
    test_flags = np.zeros((fold_config.hands + 1, 2), dtype=bool)
    weights[train_buckets] = [
        n_train / (2 * n) if fit.balanced else 1
        for n in (n_negatives, n_train - n_negatives)
    ]
    test_flags[test_buckets] = True
    return fit.c * weights.ravel(), test_flags.ravel()


def _build_tiles(
    data: TrainingSet,
    tiling: Tiling,
    assignments: Sequence[Mapping],
    fold_config: FoldConfig,
) -> DataFrame:
    """Partition the rows into tiles and add each row's code for every fold assignment used by the tile's lane."""
    target_index = {name: idx for idx, name in enumerate(data.counts)}

    def plan_folds(name: str, repeat: int) -> tuple[int, list[dict]]:
        return target_index[name], plan_fold_assignment(
            data.counts[name], fold_config.hands, data.seed, fold_config.purpose, repeat
        )

    add_codes = partial(
        _add_fold_codes,
        [[plan_folds(*key) for key in lane] for lane in assignments],
        fold_config.hands,
    )
    tiled_df = _partition_by_tile(data.matrix.rows, tiling).sortWithinPartitions(
        F.xxhash64("sample_name"), "sample_name"
    )
    schema = "tile int, vector array<double>, codes array<smallint>"
    return tiled_df.select(
        "tile", "lane", F.col("vector").cast("array<double>"), "places"
    ).mapInArrow(add_codes, schema)


def _add_fold_codes(
    lanes: Sequence[Sequence], hands: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert the ``places`` of a tile's rows to ``codes`` (2 * bucket + label, or -1 for rows the target excludes).

    Each entry of ``lanes`` lists the target index and per-label plans of that lane's fold assignments.
    ``hands`` is the number of buckets.
    """
    for batch in batches:
        assignments = lanes[batch["lane"][0].as_py()]
        places = np.nan_to_num(column_to_matrix(batch["places"]), nan=-1)
        positions, labels = np.divmod(places.T.astype(np.int64, order="C"), 2)
        codes = np.full((len(assignments), len(batch)), -1, np.int16)
        for assignment_codes, (target_idx, plans) in zip(codes, assignments):
            for label, plan in enumerate(plans):
                row_indices = np.flatnonzero(
                    (positions[target_idx] >= 0) & (labels[target_idx] == label)
                )
                assignment_codes[row_indices] = (
                    2
                    * assign_fold_array(positions[target_idx, row_indices], plan, hands)
                    + label
                )
        yield pa.record_batch(
            {
                "tile": batch["tile"],
                "vector": batch["vector"],
                "codes": matrix_to_column(codes.T),
            }
        )


def _partition_by_tile(df: DataFrame, tiling: Tiling) -> DataFrame:
    """Create one partition per ``tile``. Data large enough for a single lane is already sharded and is not shuffled."""
    if tiling.lanes == 1 and df.rdd.getNumPartitions() >= tiling.shards:
        return df.coalesce(tiling.shards).withColumns(
            {"lane": F.lit(0), "tile": F.spark_partition_id()}
        )
    return (
        df.selectExpr("*", f"explode(sequence(0, {tiling.lanes - 1})) AS lane")
        .withColumn(
            "tile",
            F.expr(
                f"int(pmod(xxhash64(sample_name), {tiling.shards})) * {tiling.lanes} + lane"
            ),
        )
        .repartitionById(tiling.shards * tiling.lanes, "tile")
    )
