"""Persistence for models and sample matrices."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.operators.matrix import Matrix
from panelsmith.operators.moments import matrix_moments, without_gaps
from panelsmith.sources.buckets import (
    SAMPLE_KEY,
    get_bucket_count,
    read_bucketed_table,
    save_buckets,
)
from panelsmith.sources.outputs import Merge, Table, UpsertTable


def nest_terms(terms_df: DataFrame, version: int = 0) -> DataFrame:
    """Aggregate coefficients and scaler parameters into one row per model, matching the :class:`ModelStore` schema."""
    terms_expr = "sort_array(collect_list(struct(term_name, coefficient, scaler_mean, scaler_var))) AS terms"
    return (
        terms_df.groupBy("target_name")
        .agg(F.expr(terms_expr))
        .withColumn("saved_in", F.lit(version))
    )


class ModelStore:
    """Stores one model and its scaler per target. Saving a target again overwrites only that target."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark,
            path,
            Merge(["target_name"], ["saved_in"]),
            partition_by=["target_name"],
        )

    def save(self, terms_df: DataFrame) -> None:
        """Upsert models from a DataFrame of ``target_name, term_name, coefficient, scaler_mean, scaler_var``."""
        self._table.upsert(nest_terms(terms_df, self._table.next_number()))

    def load(self) -> DataFrame:
        """Load all stored models with one row per term."""
        return self._table.read().selectExpr("target_name", "inline(terms)")


def save_matrix(matrix: Matrix, path: str, by: Sequence[str] = ()) -> None:
    """Save a matrix bucketed by sample.

    The bucket count and feature names are stored in the vector column's metadata so they stay in sync with the data.
    """
    spark = matrix.rows.sparkSession
    n_buckets = get_bucket_count(spark)
    annotated_df = matrix.rows.withMetadata(
        "vector", {"features": list(matrix.features), "buckets": n_buckets}
    )
    Table(spark, path, by).replace(
        annotated_df.repartition(n_buckets, SAMPLE_KEY),
        partial(save_buckets, spark, n_buckets),
    )


def load_matrix(spark: SparkSession, path: str) -> Matrix:
    """Load a matrix written by :func:`save_matrix`, preserving its bucketing if present."""
    table = Table(spark, path)
    df = table.read()
    metadata = df.schema["vector"].metadata
    if "buckets" in metadata:
        df = read_bucketed_table(
            spark, metadata["buckets"], df.schema, *table.live_paths()
        )
    return Matrix(df, tuple(metadata["features"]))


def load_complete_features(spark: SparkSession, path: str) -> Matrix:
    """Load a matrix and drop the features that have any missing values."""
    matrix = load_matrix(spark, path)
    return without_gaps(matrix, matrix_moments(matrix))
