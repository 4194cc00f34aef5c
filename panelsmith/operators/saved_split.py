"""Validate and deduplicate the train and held-out vectors saved by an earlier run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.numeric import finite_or_null
from panelsmith.operators.latest import keep_latest
from panelsmith.operators.matrix import Matrix


def _rejection_reason(n_features: int) -> Column:
    return F.expr(
        f"""CASE WHEN split_name NOT IN ('train', 'held_out') THEN 'unknown_split'
                 WHEN sample_name IS NULL THEN 'no_name'
                 WHEN size(intensities) <> {n_features} THEN 'wrong_length'
                 WHEN exists(intensities, x -> x IS NULL OR abs(x) >= double('inf')) THEN 'missing_values' END"""
    )


def build_split_matrix(
    saved_df: DataFrame,
    features: Sequence[str],
    selected_features: Iterable[str] | None = None,
) -> Matrix:
    """Build a matrix from each sample's latest valid row: ``split_name, class_code, tcc, tcc_group, vector``.

    Passing ``selected_features`` prunes the vectors before the shuffle.
    """
    valid_df = saved_df.where(_rejection_reason(len(features)).isNull()).select(
        "sample_name",
        "row_id",
        "split_name",
        F.col("code_oncotree").alias("class_code"),
        finite_or_null(F.col("tcc")).alias("tcc"),
        "tcc_group",
        F.col("intensities").alias("vector"),
    )
    matrix = Matrix(valid_df, tuple(features)).restrict(
        features if selected_features is None else selected_features
    )
    return matrix.with_rows(
        keep_latest(matrix.rows, ["sample_name"], ["row_id"]).drop("row_id")
    )


def left_out_rows(saved_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the saved rows that :func:`build_split_matrix` drops, with the rejection ``reason``."""
    validated_df = saved_df.select(
        "row_id",
        "sample_name",
        "split_name",
        _rejection_reason(len(features)).alias("reason"),
    )
    latest_valid_df = (
        validated_df.where("reason IS NULL")
        .groupBy("sample_name")
        .agg(F.max("row_id").alias("row_id"))
    )
    return validated_df.join(latest_valid_df, "row_id", "left_anti").fillna(
        {"reason": "saved_again"}
    )
