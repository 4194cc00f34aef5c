"""Per-feature means and variances, used for imputation and standardisation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions import aggregates
from panelsmith.functions.draws import normal
from panelsmith.functions.expressions import typed_literal
from panelsmith.operators.matrix import Matrix
from panelsmith.runtime import MAX_FEATURES, collect_bounded, create_local_df
from panelsmith.settings import ImputationConfig


class Moments(NamedTuple):
    """Count, mean and population variance. The mean and variance are None when there are no values."""

    n_values: int = 0
    mean: float | None = None
    variance: float | None = None

    @property
    def sd(self) -> float | None:
        return None if self.variance is None else math.sqrt(self.variance)

    @property
    def scale(self) -> float:
        """The divisor for standardisation: the standard deviation, or 1 for a constant feature."""
        return self.sd or 1.0


def compute_cell_moments(cells: DataFrame, value_col: str) -> dict[str, Moments]:
    """Compute the moments of each ``feature`` in a long-format table, sorted by feature name."""
    summary = cells.groupBy("feature").agg(
        F.count(value_col),
        aggregates.mean(value_col),
        aggregates.population_variance(value_col),
    )
    return {
        row[0]: Moments(*row[1:])
        for row in sorted(collect_bounded(summary, MAX_FEATURES, "features"))
    }


def matrix_moments(matrix: Matrix) -> dict[str, Moments]:
    """Compute the moments of each feature in a matrix, preserving feature order."""
    by_position = compute_cell_moments(
        matrix.rows.selectExpr("posexplode(vector) AS (feature, value)"), "value"
    )
    return {
        feature: by_position.get(position, Moments())
        for position, feature in enumerate(matrix.features)
    }


def pool_moments(parts: Iterable[Moments]) -> Moments:
    """Combine per-group moments into the moments of the pooled values."""
    parts = [part for part in parts if part.n_values]
    if not parts:
        return Moments()
    n_values = sum(part.n_values for part in parts)
    reference_mean = parts[0].mean
    mean = (
        reference_mean
        + math.fsum(part.n_values * (part.mean - reference_mean) for part in parts)
        / n_values
    )
    sum_of_squares = math.fsum(
        part.n_values * (part.variance + (part.mean - mean) ** 2) for part in parts
    )
    return Moments(n_values, mean, sum_of_squares / n_values)


def empty_features(moments: Mapping[str, Moments]) -> list[str]:
    """Return the features that have no observed values."""
    return [feature for feature, stats in moments.items() if not stats.n_values]


def without_gaps(matrix: Matrix, moments: Mapping[str, Moments]) -> Matrix:
    """Drop features with missing values. ``moments`` must be computed from the same matrix."""
    n_rows = matrix.rows.count()
    return matrix.restrict(
        feature for feature in matrix.features if moments[feature].n_values == n_rows
    )


def imputation_distributions(
    features: Iterable[str],
    moments: Mapping[str, Moments],
    imputation: ImputationConfig,
) -> Column:
    """Build an array of the distributions (``feature``, ``mean``, ``sd``) that missing values are drawn from."""

    def build_distribution(feature: str) -> dict:
        stats = moments.get(feature, Moments())
        if not stats.n_values:
            return {"feature": feature}
        mean = stats.mean - imputation.downshift * stats.sd
        return {"feature": feature, "mean": mean, "sd": imputation.width * stats.sd}

    return typed_literal(
        list(map(build_distribution, features)),
        "array<struct<feature: string, mean: double, sd: double>>",
    )


def impute(
    matrix: Matrix,
    moments: Mapping[str, Moments],
    imputation: ImputationConfig,
    purpose: str,
) -> Matrix:
    """Impute missing values from the lower tail of each feature's distribution, where undetected proteins lie.

    The original vector is kept as ``observed``. Each draw depends only on the seed, ``purpose``, sample and
    feature. ``moments`` may be computed from any rows, such as the training samples only.
    """
    distributions = imputation_distributions(matrix.features, moments, imputation)

    def fill_missing(value: Column, position: Column) -> Column:
        distribution = distributions[position]
        draw = normal(imputation.seed, purpose, "sample_name", distribution["feature"])
        return F.coalesce(value, distribution["mean"] + distribution["sd"] * draw)

    df = matrix.rows.withColumnRenamed("vector", "observed")
    return matrix.with_rows(
        df.withColumn("vector", F.transform("observed", fill_missing))
    )


def standardize(matrix: Matrix, scaler: Mapping[str, Moments]) -> Matrix:
    """Subtract each feature's mean and divide by its scale."""
    means = typed_literal(
        [scaler[feature].mean for feature in matrix.features], "array<double>"
    )
    scales = typed_literal(
        [scaler[feature].scale for feature in matrix.features], "array<double>"
    )
    scaled = F.transform(
        "vector", lambda value, position: (value - means[position]) / scales[position]
    )
    return matrix.with_rows(matrix.rows.withColumn("vector", scaled))


def scaler_to_frame(spark: SparkSession, scaler: Mapping[str, Moments]) -> DataFrame:
    """Convert a scaler to a DataFrame so that it can be saved."""
    rows = [
        (feature, stats.mean, stats.variance, stats.scale)
        for feature, stats in scaler.items()
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, scaler_mean double, scaler_var double, scaler_scale double",
    )
