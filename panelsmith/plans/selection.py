"""Jobs that analyse the fold coefficients exported by feature selection runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.operators import stability
from panelsmith.operators.evaluation import RUN_KEY
from panelsmith.operators.ranking import top_k_per_group
from panelsmith.plans.study import Study
from panelsmith.runtime import run_concurrently, materialize
from panelsmith.settings import MethodConfig
from panelsmith.sources.outputs import JobOutputs, partition_dir_name


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and selection frequency of each term per run."""
    return stability.compute_term_statistics(
        Study(spark, data_dir).fold_terms(), RUN_KEY
    )


def wald_fdr_significance(
    spark: SparkSession, data_dir: str, method: MethodConfig = MethodConfig()
) -> DataFrame:
    """Test each term against zero with a Wald test, controlling the false discovery rate within each run."""
    significance = _compute_term_significance(spark, data_dir, method)
    return significance.select(
        *RUN_KEY, "term_name", "kind", "wald", "p_value", "p_adjusted", "significant"
    )


def stability_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Rank each run's significant proteins.

    Writes ``statistics`` for all tested terms, ``panels`` as text partitioned by run, and ``panel_index``, which maps
    each run to its partition directory.
    """
    significance = materialize(_compute_term_significance(spark, data_dir, method))
    panel = stability.rank_panel_features(significance, RUN_KEY)
    feature_lists = stability.aggregate_panel_features(panel, RUN_KEY).withColumn(
        "run", F.concat_ws("_", *RUN_KEY)
    )
    panel_texts = feature_lists.select(
        "run", F.array_join("features", "\n").alias("value")
    )
    outputs = JobOutputs(spark, output_dir, "stability_panel")
    run_concurrently(
        spark,
        partial(outputs.write, "statistics", significance),
        partial(
            outputs.write,
            "panel_index",
            feature_lists.select(*RUN_KEY, partition_dir_name("run").alias("folder")),
        ),
        # The lists are tiny, but each is written to its own file, so repartition across all cores regardless of size.
        partial(
            outputs.write,
            "panels",
            panel_texts.repartition(spark.sparkContext.defaultParallelism),
            ["run"],
            "text",
        ),
    )
    return panel.select(*RUN_KEY, "feature", "panel_rank", "mean_value", "p_adjusted")


def grade_selection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each run as poor, good or reliable by its mean MCC across folds."""
    return stability.grade_runs(Study(spark, data_dir).fold_terms(), RUN_KEY)


def top_abs_coefficients(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` proteins with the largest absolute coefficients in each fit."""
    feature_terms = (
        Study(spark, data_dir).fold_terms().where(stability.term_kind() == "feature")
    )
    top_terms = top_k_per_group(
        feature_terms,
        [*RUN_KEY, "fit_no"],
        [F.abs("term_value").desc(), "term_name"],
        k,
        "importance_rank",
    )
    return top_terms.selectExpr(
        *RUN_KEY,
        "fit_no",
        "importance_rank",
        "term_name AS feature",
        "term_value AS coefficient",
    )


def _compute_term_significance(
    spark: SparkSession, data_dir: str, method: MethodConfig
) -> DataFrame:
    statistics = coefficient_stability(spark, data_dir)
    return stability.compute_significance(statistics, RUN_KEY, method)
