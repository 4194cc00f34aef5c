"""Jobs that profile the measurement matrices and impute or drop missing values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions import aggregates
from panelsmith.functions.proteomics import is_detected
from panelsmith.operators import cells
from panelsmith.operators.matrix import Matrix
from panelsmith.operators.moments import (
    Moments,
    compute_cell_moments,
    empty_features,
    imputation_distributions,
    impute,
    matrix_moments,
    pool_moments,
    without_gaps,
)
from panelsmith.operators.quantiles import exact_quantiles
from panelsmith.operators.spreading import repartition_by_keys
from panelsmith.plans.study import Study
from panelsmith.runtime import create_local_df, materialize
from panelsmith.settings import ImputationConfig
from panelsmith.sources.outputs import JobOutputs

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Approximate quartiles have a rank error of at most 0.1%; distinct counts have a relative error of about 0.8%.
QUANTILE_ACCURACY = 1_000
HLL_PRECISION_BITS = 14


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-protein and overall mean and population standard deviation used for imputation."""
    moments = compute_cell_moments(
        Study(spark, data_dir).intensity_cells(), "intensity"
    )
    overall = pool_moments(moments.values())
    return create_local_df(
        spark,
        [
            (feature, stats.n_values, stats.mean, stats.sd, overall.mean, overall.sd)
            for feature, stats in moments.items()
        ],
        "feature string, n_values bigint, mean_value double, sd_value double, overall_mean double, overall_sd double",
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each protein's intensities."""
    intensities_df = materialize(
        Study(spark, data_dir).intensity_cells().drop("sample_name")
    )
    summary_df = intensities_df.groupBy("feature").agg(
        *aggregates.summary_stats("intensity")
    )
    return summary_df.join(
        exact_quantiles(intensities_df, "feature", "intensity", QUARTILES),
        "feature",
        "left",
    ).select(
        "feature",
        "n_values",
        "mean_value",
        "sd_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's min, max and approximate quartiles per tumour class."""
    study = Study(spark, data_dir)
    classes_df = (
        study.samples()
        .where("class_code IS NOT NULL")
        .select("sample_name", "class_code")
    )
    return (
        study.intensity_cells()
        .where("intensity IS NOT NULL")
        .join(classes_df, "sample_name")
        .groupBy("class_code", "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.min("intensity").alias("min_value"),
            F.max("intensity").alias("max_value"),
            F.percentile_approx(
                "intensity", list(QUARTILES.values()), QUANTILE_ACCURACY
            ).alias("quartiles"),
        )
        .selectExpr(
            "* EXCEPT (quartiles)",
            *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        )
    )


def approx_detection_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct samples and batches each protein was detected in, using mergeable HLL sketches."""
    quant_df = (
        Study(spark, data_dir)
        .quant_rows()
        .withColumn("detected", is_detected(F.col("peptides")))
    )
    return quant_df.groupBy("feature").agg(
        *(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(
                    F.when(F.col("detected"), F.col(key)), HLL_PRECISION_BITS
                )
            ).alias(name)
            for name, key in {
                "n_samples": "sample_name",
                "n_batches": "batch_id",
            }.items()
        )
    )


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's measurement counts, detection depth and median intensity, including superseded batches.

    Rows are deduplicated and materialized as one row per sample and batch. The pooled control appears in every batch
    and skews the data, so its median is computed with a distributed sort.
    """
    detected_feature = F.when(is_detected(F.col("peptides")), F.col("feature")).alias(
        "detected_feature"
    )
    raw_df = (
        Study(spark, data_dir)
        .quant_rows()
        .select(
            "sample_name", *cells.SOURCE_ORDER_COLUMNS, "intensity", detected_feature
        )
    )
    partitioned_df, partition_keys = repartition_by_keys(
        raw_df, ["sample_name", "batch_id"]
    )
    aggregated_df = (
        partitioned_df.distinct()
        .groupBy(*partition_keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("collect_list(intensity) AS intensities"),
            F.expr("collect_list(detected_feature) AS detected"),
        )
    )
    batches_df = materialize(aggregated_df)
    counts_df = batches_df.groupBy("sample_name").agg(
        F.expr("count(*) AS n_batches"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_rows - size(intensities)) AS n_missing"),
    )
    features_by_sample = batches_df.selectExpr(
        "sample_name", "explode_outer(detected) AS feature"
    ).groupBy("sample_name")
    detected_counts_df = features_by_sample.agg(
        F.expr("bigint(size(collect_set(feature))) AS n_detected_features")
    )
    intensities_df = batches_df.selectExpr(
        "sample_name", "explode(intensities) AS intensity"
    )
    medians_df = exact_quantiles(
        intensities_df, "sample_name", "intensity", {"median_intensity": 0.5}
    )
    return counts_df.join(detected_counts_df, "sample_name").join(
        medians_df, "sample_name", "left"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each protein's missing values (absent rows and nulls) in the intensity and z-score matrices."""
    study = Study(spark, data_dir)

    def count_missing(df: DataFrame, value: str, raw_df: DataFrame) -> DataFrame:
        # Values compress poorly, so shuffle only a non-null flag when deduplicating to the latest cells.
        latest_df = cells.get_latest_cells(
            df.withColumn("has_value", F.isnotnull(value)), ["has_value"]
        )
        counts_df = latest_df.groupBy("feature").agg(
            F.expr("count(*) AS n_cells"), F.expr("count_if(has_value) AS n_values")
        )
        return counts_df.withColumn(
            "n_samples", cells.measured_ids(raw_df).agg(F.count("*")).scalar()
        ).selectExpr(
            f"'{value}' AS matrix_name",
            "feature",
            "n_samples",
            "n_samples - n_cells AS n_absent",
            "n_samples - n_values AS n_missing",
            "(n_samples - n_values) / n_samples AS missing_share",
            "n_values = 0 AS all_missing",
        )

    intensity_profile_df = count_missing(
        study.quant_rows(), "intensity", study.table("quant_cells")
    )
    return intensity_profile_df.unionByName(
        count_missing(study.zscore_rows(), "zscore", study.table("zscore_cells"))
    )


def drop_incomplete_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the intensities of proteins that have a value in every sample, as an alternative to imputation.

    Writes ``empty_features``, the features with no value in any sample.
    """
    matrix = cells.materialize_matrix(Study(spark, data_dir).quant_rows(), "intensity")
    moments = matrix_moments(matrix)
    _report_empty_features(
        JobOutputs(spark, output_dir, "drop_incomplete_features"), moments
    )
    return without_gaps(matrix, moments).melt(["sample_name"], intensity="vector")


def impute_downshift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    imputation: ImputationConfig = ImputationConfig(),
) -> DataFrame:
    """Return the full intensity matrix, imputing missing values from each protein's downshifted distribution.

    Writes ``empty_features``, the features with no observed value, which are left unimputed.
    """
    matrix = cells.materialize_matrix(Study(spark, data_dir).quant_rows(), "intensity")
    moments = matrix_moments(matrix)
    _report_empty_features(JobOutputs(spark, output_dir, "impute_downshift"), moments)
    return _melt_imputed_cells(matrix, moments, imputation, "intensity")


def impute_zscores_overall(
    spark: SparkSession,
    data_dir: str,
    imputation: ImputationConfig = ImputationConfig(),
) -> DataFrame:
    """Return the full z-score matrix, imputing missing values from a single matrix-wide downshifted distribution."""
    matrix = cells.materialize_matrix(Study(spark, data_dir).zscore_rows(), "zscore")
    overall = pool_moments(matrix_moments(matrix).values())
    return _melt_imputed_cells(
        matrix, dict.fromkeys(matrix.features, overall), imputation, "zscore"
    )


def _report_empty_features(outputs: JobOutputs, moments: Mapping[str, Moments]) -> None:
    empty_features_df = outputs.findings(
        "Features without any value", zip(empty_features(moments)), "feature string"
    )
    outputs.write("empty_features", empty_features_df)


def _melt_imputed_cells(
    matrix: Matrix,
    moments: Mapping[str, Moments],
    imputation: ImputationConfig,
    value: str,
) -> DataFrame:
    imputed_matrix = impute(matrix, moments, imputation, value)
    distributions = imputation_distributions(matrix.features, moments, imputation)
    annotated_matrix = imputed_matrix.with_rows(
        imputed_matrix.rows.withColumn("gaps", distributions)
    )
    return annotated_matrix.melt(
        ["sample_name"], observed="observed", filled="vector", gap="gaps"
    ).selectExpr(
        "sample_name",
        "feature",
        "observed",
        "observed IS NULL AND filled IS NOT NULL AS imputed",
        "gap.mean AS draw_mean",
        "gap.sd AS draw_sd",
        f"filled AS {value}",
    )
