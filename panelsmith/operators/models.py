"""Linear models with their scalers, and functions to score samples against many models at once."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.expressions import bind, typed_literal
from panelsmith.functions.numeric import finite_or_null, sigmoid
from panelsmith.operators.matrix import Matrix
from panelsmith.runtime import MAX_MODEL_TERMS, collect_bounded, create_local_df

INTERCEPT = "Intercept"

TERMS_SCHEMA = "target_name string, term_name string, coefficient double, scaler_mean double, scaler_var double"
TERM_FIELDS = "coefficient: double, mean: double, scale: double"

# Spark interprets score terms one at a time. Above this total term count, scoring uses a vectorized Arrow UDF instead.
MAX_INTERPRETED_TERMS = 256


class Term(NamedTuple):
    """A feature's contribution to a score: coefficient * (value - mean) / scale."""

    feature: str
    coefficient: float
    mean: float = 0.0
    variance: float | None = None

    @property
    def scale(self) -> float:
        return math.sqrt(self.variance) if self.variance and self.variance > 0 else 1.0


class Model(NamedTuple):
    """A linear model for one target."""

    name: str
    intercept: float
    terms: tuple[Term, ...]

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]


def clean_terms(terms: DataFrame) -> DataFrame:
    """Replace null or non-finite coefficients and means with 0, and non-finite variances with null."""
    zero_if_missing = {
        name: F.zeroifnull(finite_or_null(F.col(name)))
        for name in ("coefficient", "scaler_mean")
    }
    return terms.withColumns(
        {**zero_if_missing, "scaler_var": finite_or_null(F.col("scaler_var"))}
    )


def models_from_terms(terms: DataFrame) -> list[Model]:
    """Collect a table of terms into models, sorted by name."""
    rows = collect_bounded(clean_terms(terms), MAX_MODEL_TERMS, "model terms")
    rows.sort(key=lambda row: (row.target_name, row.term_name))
    models = []
    for name, group in groupby(rows, key=lambda row: row.target_name):
        terms_by_name = {
            row.term_name: Term(
                row.term_name, row.coefficient, row.scaler_mean, row.scaler_var
            )
            for row in group
        }
        intercept = terms_by_name.pop(INTERCEPT, Term(INTERCEPT, 0.0))
        models.append(Model(name, intercept.coefficient, tuple(terms_by_name.values())))
    return models


def models_to_frame(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Convert models to a DataFrame with one row per term. Inverse of :func:`models_from_terms`."""
    rows = []
    for model in models:
        rows += [(model.name, *term) for term in model.terms]
        rows.append((model.name, INTERCEPT, model.intercept, None, None))
    return create_local_df(spark, rows, TERMS_SCHEMA)


def model_features(models: Iterable[Model]) -> tuple[str, ...]:
    """Return the distinct features used by any of the models, sorted by name."""
    return tuple(sorted({feature for model in models for feature in model.features}))


def find_absent_features(
    models: Iterable[Model], available: Collection[str]
) -> list[tuple[str, str]]:
    """Return a (model name, feature) pair for each model feature that is not in ``available``."""
    available = set(available)
    return [
        (model.name, feature)
        for model in models
        for feature in model.features
        if feature not in available
    ]


def model_scores(matrix: Matrix, models: Sequence[Model]) -> Column:
    """Build an array column with each model's ``target_name``, ``score`` and ``n_missing`` for a matrix row.

    Absent or null features contribute 0 and are counted in ``n_missing``. Terms are summed in a fixed order, so
    identical vectors get identical scores.
    """
    model_records = [
        {
            "name": model.name,
            "intercept": model.intercept,
            "terms": [
                {
                    "at": matrix.index.get(t.feature),
                    "coefficient": t.coefficient,
                    "mean": t.mean,
                    "scale": t.scale,
                }
                for t in model.terms
            ],
        }
        for model in models
    ]
    terms_type = f"array<struct<at: int, {TERM_FIELDS}>>"
    model_array = typed_literal(
        model_records,
        f"array<struct<name: string, intercept: double, terms: {terms_type}>>",
    )

    def score_model(model: Column, values: Column) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            centred = F.get(values, term["at"]) - term["mean"]
            return acc + F.zeroifnull(term["coefficient"] * centred / term["scale"])

        missing_terms = F.filter(
            model["terms"], lambda term: F.get(values, term["at"]).isNull()
        )
        return F.struct(
            model["name"].alias("target_name"),
            F.aggregate(model["terms"], model["intercept"], add_term).alias("score"),
            F.size(missing_terms).cast("bigint").alias("n_missing"),
        )

    return bind(
        "vector",
        lambda values: F.transform(
            model_array, lambda model: score_model(model, values)
        ),
    )


def _batched_scores(matrix: Matrix, models: Sequence[Model]) -> Column:
    """Compute :func:`model_scores` with a vectorized Arrow UDF, using the same operations in the same order."""
    positions = {
        feature: matrix.index.get(feature, -1) for feature in model_features(models)
    }

    @F.arrow_udf("array<struct<target_name: string, score: double, n_missing: bigint>>")
    def score_batch(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(0).to_numpy()
        flat_values = vectors.flatten()
        values = {}
        null_masks = {}
        offsets = np.cumsum(sizes) - sizes
        for feature, position in positions.items():
            column = flat_values.take(
                pa.array(offsets + position, mask=(position < 0) | (sizes <= position))
            )
            values[feature], null_masks[feature] = (
                arr.to_numpy(zero_copy_only=False) for arr in (column, column.is_null())
            )
        scores = np.empty((len(models), len(sizes)))
        missing_counts = np.zeros((len(models), len(sizes)), np.int64)
        for model, score, n_missing in zip(models, scores, missing_counts):
            score[:] = model.intercept
            for term in model.terms:
                contribution = (
                    term.coefficient * (values[term.feature] - term.mean) / term.scale
                )
                score += np.where(null_masks[term.feature], 0, contribution)
                n_missing += null_masks[term.feature]
        names = pa.array([model.name for model in models]).take(
            np.tile(np.arange(len(models)), len(sizes))
        )
        fields = {
            "target_name": names,
            "score": scores.T.ravel(),
            "n_missing": missing_counts.T.ravel(),
        }
        score_structs = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1) * len(models), score_structs
        )

    return score_batch("vector")


def score_samples(
    matrix: Matrix, models: Sequence[Model], absent: Literal["error", "skip"] = "error"
) -> DataFrame:
    """Return one row per sample and model, adding ``target_name, score, n_missing, probability, predicted``.

    ``absent`` controls whether model features that are not in the matrix raise an error or are skipped.
    Scoring does not require a shuffle.
    """
    absent_features = find_absent_features(models, matrix.features)
    if absent_features and absent == "error":
        raise ValueError(f"The cohort lacks model features: {absent_features}")
    score_fn = (
        _batched_scores
        if sum(len(model.terms) for model in models) > MAX_INTERPRETED_TERMS
        else model_scores
    )
    return with_probability(
        matrix.rows.select("*", F.inline(score_fn(matrix, models))).drop("vector")
    )


def with_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {"probability": sigmoid(F.col("score")), "predicted": F.expr("int(score > 0)")}
    )


@dataclass(frozen=True)
class ModelList:
    """A set of models small enough to embed in the query plan, so applying them requires no shuffle."""

    spark: SparkSession
    models: Sequence[Model]

    @property
    def features(self) -> tuple[str, ...]:
        return model_features(self.models)

    def fingerprint(self) -> str:
        """Return a string that changes when any model changes."""
        return json.dumps(self.models)

    def absent(self, available: Sequence[str]) -> DataFrame:
        """Return the ``target_name`` and ``feature`` of each term whose feature is not in ``available``."""
        return create_local_df(
            self.spark,
            find_absent_features(self.models, available),
            "target_name string, feature string",
        )

    def served_by(self, available: Sequence[str]) -> ModelList:
        """Keep only the models whose features are all available."""
        unsupported = dict(find_absent_features(self.models, available))
        return ModelList(
            self.spark,
            [model for model in self.models if model.name not in unsupported],
        )

    def beside(self, rows: DataFrame) -> DataFrame:
        """Add a ``models`` array with each model's ``name`` and ``terms`` (feature, coefficient, mean and scale)."""
        model_records = [
            {
                "name": model.name,
                "terms": [
                    {**term._asdict(), "scale": term.scale} for term in model.terms
                ],
            }
            for model in self.models
        ]
        models = typed_literal(
            model_records,
            f"array<struct<name: string, terms: array<struct<feature: string, {TERM_FIELDS}>>>>",
        )
        return rows.withColumn("models", models)

    def score(self, matrix: Matrix) -> DataFrame:
        """Score the matrix with :func:`score_samples`. Absent features contribute 0."""
        return score_samples(matrix, self.models, absent="skip")

    def ranking(self, matrix: Matrix, k: int) -> DataFrame:
        """Return each sample's top ``k`` ``scores`` (ties broken by model name) and its count of positive scores."""
        scored = matrix.rows.select(
            "sample_name", model_scores(matrix, self.models).alias("found")
        )
        return scored.where(F.lit(bool(self.models))).selectExpr(
            "sample_name",
            f"slice(sort_array(transform(found, s -> struct(-s.score, s.target_name, s.score))), 1, {k}) AS scores",
            "bigint(size(filter(found, s -> s.score > 0))) AS n_positive_models",
        )
