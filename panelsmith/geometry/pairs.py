"""Pair plot data: the joint distribution of two panel features, for the target class and for the rest.

Each sample is exploded into its panels' feature pairs and pre-aggregated within its partition. This needs no self-join
or materialised list of pairs, and only the partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions import aggregates
from panelsmith.functions.expressions import typed_literal
from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.operators.matrix import Matrix

_PAIR_KEYS = ("target", "label", "i", "j")


def pair_correlations(matrix: Matrix, panels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute the count, both means and Pearson correlation per target, label and pair of distinct features."""
    pairs_df, resolve_names = _pair_values(matrix, panels, with_itself=False)
    sd_product = aggregates.population_sd("a") * aggregates.population_sd("b")
    return resolve_names(
        pairs_df.groupBy(*_PAIR_KEYS).agg(
            F.count("*").alias("n_samples"),
            aggregates.mean("a").alias("mean_a"),
            aggregates.mean("b").alias("mean_b"),
            F.try_divide(F.covar_pop("a", "b"), sd_product).alias("correlation"),
        )
    )


def pair_histograms(
    matrix: Matrix, panels: Mapping[str, Sequence[str]], bin_width: float
) -> DataFrame:
    """Count the samples in each square 2D bin per target, label and feature pair, including self-pairs."""
    pairs_df, resolve_names = _pair_values(matrix, panels, with_itself=True)
    bins = [F.floor(F.col(axis) / bin_width).alias(f"bin_{axis}") for axis in "ab"]
    return resolve_names(
        pairs_df.groupBy(*_PAIR_KEYS, *bins).agg(F.count("*").alias("n_samples"))
    )


def _pair_values(
    matrix: Matrix, panels: Mapping[str, Sequence[str]], with_itself: bool
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return rows of :data:`_PAIR_KEYS` with values ``a`` and ``b``, and a function that maps indices to names."""
    panel_structs = typed_literal(
        [
            {"target": idx, "target_name": name, "own": matrix.positions(panels[name])}
            for idx, name in enumerate(panels)
        ],
        "array<struct<target: int, target_name: string, own: array<int>>>",
    )
    pairs_df = (
        matrix.rows.select("class_code", "vector", F.inline(panel_structs))
        .withColumn("label", one_vs_rest_label())
        .selectExpr("*", "posexplode(own) AS (i, first)")
        .selectExpr("*", "posexplode(own) AS (j, second)")
        .where("i <= j" if with_itself else "i < j")
        .selectExpr(*_PAIR_KEYS, "vector[first] AS a", "vector[second] AS b")
    )

    def resolve_names(summary_df: DataFrame) -> DataFrame:
        features = typed_literal(list(panels.values()), "array<array<string>>")[
            F.col("target")
        ]
        return summary_df.select(
            typed_literal(list(panels), "array<string>")[F.col("target")].alias(
                "target_name"
            ),
            "label",
            features[F.col("i")].alias("feature_a"),
            features[F.col("j")].alias("feature_b"),
            *summary_df.columns[len(_PAIR_KEYS) :],
        )

    return pairs_df, resolve_names
