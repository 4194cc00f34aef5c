"""Jobs that build model inputs from the saved split: scaled values, labels, weights, folds and panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.functions import aggregates
from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.learning.tuning import STABILITY_FOLDS
from panelsmith.operators.cells import measured_ids, materialize_matrix
from panelsmith.operators.cohort import add_balanced_weights, label_samples
from panelsmith.operators.matrix import to_wide_frame
from panelsmith.operators.moments import matrix_moments, scaler_to_frame, standardize
from panelsmith.operators.saved_split import left_out_rows
from panelsmith.operators.splitting import IS_TRAIN, assign_folds
from panelsmith.plans.study import Study
from panelsmith.runtime import run_concurrently, create_local_df, materialize
from panelsmith.settings import MethodConfig
from panelsmith.sources.outputs import JobOutputs, to_path_segment


def standardize_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the training and held-out sets by each protein's mean and population standard deviation.

    The scaler is fitted on training rows only, to avoid data leakage. Writes the ``scaler`` and the saved split's
    rejected rows (``left_out_rows``).
    """
    study = Study(spark, data_dir)
    split = study.saved_split().materialize()
    scaler = matrix_moments(split.where(IS_TRAIN))
    rejected_df = left_out_rows(study.table("saved_split"), study.split_features)
    JobOutputs(spark, output_dir, "standardize_split").write_all(
        {"scaler": scaler_to_frame(spark, scaler), "left_out_rows": rejected_df}
    )
    scalable_split = split.restrict(
        feature for feature, moments in scaler.items() if moments.n_values
    )
    scaled_df = standardize(scalable_split, scaler).melt(
        ["sample_name", "split_name", "class_code"], scaled_value="vector"
    )
    return scaled_df.select(
        "sample_name", "feature", "split_name", "class_code", "scaled_value"
    )


def align_zscores_to_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join z-scores to the saved split on sample name, and write unmatched samples to ``samples_without_zscores``."""
    study = Study(spark, data_dir)
    samples_df = materialize(
        study.saved_split([]).rows.select("sample_name", "split_name", "class_code")
    )
    unmatched_df = samples_df.join(
        measured_ids(study.table("zscore_cells")), "sample_name", "left_anti"
    )
    JobOutputs(spark, output_dir, "align_zscores_to_split").write(
        "samples_without_zscores", unmatched_df
    )
    aligned_df = study.zscore_cells().join(samples_df, "sample_name")
    return aligned_df.select(
        "sample_name", "feature", "split_name", "class_code", "zscore"
    )


def audit_saved_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-sample drift between the saved split and the current data, to show when a new snapshot is needed.

    Reports whether the class has changed in the sample sheet, how much the saved values differ from the
    ``n_compared`` current measurements, and how many proteins have a z-score. The three matrices are co-partitioned
    by sample, so joining them does not shuffle the vectors.
    """
    study = Study(spark, data_dir)
    features = study.split_features
    split, intensities_df, zscores_df = run_concurrently(
        spark,
        lambda: study.saved_split().by_sample(),
        lambda: materialize_matrix(study.quant_rows(), "intensity", features).rows.toDF(
            "sample_name", "measured"
        ),
        lambda: materialize_matrix(study.zscore_rows(), "zscore", features).rows.toDF(
            "sample_name", "zscores"
        ),
    )
    current_classes_df = study.samples().selectExpr(
        "sample_name", "class_code AS current_class"
    )
    joined_df = (
        split.join(intensities_df, "left")
        .join(zscores_df, "left")
        .join(current_classes_df, "left")
        .rows
    )
    abs_diffs_expr = "array_compact(zip_with(vector, coalesce(measured, array()), (saved, now) -> abs(now - saved)))"
    return joined_df.withColumn("changes", F.expr(abs_diffs_expr)).selectExpr(
        "sample_name",
        "split_name",
        "class_code",
        "current_class",
        "NOT class_code <=> current_class AS class_changed",
        "bigint(size(changes)) AS n_compared",
        "try_divide(aggregate(changes, 0d, (total, change) -> total + change), size(changes)) AS mean_change",
        "array_max(changes) AS max_change",
        "bigint(size(array_compact(coalesce(zscores, array())))) AS n_zscores",
    )


def balanced_label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training sample's label and balanced class weight for every target."""
    return add_balanced_weights(_label_training_rows(Study(spark, data_dir)))


def stratified_folds(
    spark: SparkSession, data_dir: str, method: MethodConfig = MethodConfig()
) -> DataFrame:
    """Return the label-stratified folds per target and repeat, identical to those of the repeated elastic net fits."""
    study = Study(spark, data_dir)
    repeats = {target.name: target.elnet_repeats for target in study.targets}
    n_folds = method.folds_in(STABILITY_FOLDS)
    folds_df = assign_folds(
        _label_training_rows(study), repeats, n_folds, method.fold_seed, STABILITY_FOLDS
    )
    return folds_df.select(
        "target_name", "repeat_no", "sample_name", "label", "fold_no"
    )


def panel_model_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each target's model input: sample metadata, label and feature values in panel order.

    Writes ``frames/<target>`` in wide format, with one named column per panel feature.
    """
    study = Study(spark, data_dir)
    split = study.panel_split().drop("tcc_group").materialize()
    wide_dfs = {
        f"frames/{to_path_segment(name)}": to_wide_frame(
            split.with_rows(label_samples(split.rows, [name])).restrict(panel)
        )
        for name, panel in study.filled_panels.items()
    }
    JobOutputs(spark, output_dir, "panel_model_frame").write_all(wide_dfs)
    return split.per_panel(study.filled_panels).select(
        "target_name",
        "sample_name",
        "split_name",
        "class_code",
        "tcc",
        one_vs_rest_label().alias("label"),
        F.col("vector").alias("feature_values"),
    )


def rank_panel_by_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each panel's proteins by descending mean abundance, as a proxy for how easy they are to measure."""
    study = Study(spark, data_dir)
    panel_features = [
        (name, feature) for name, panel in study.panels.items() for feature in panel
    ]
    panel_features_df = create_local_df(
        spark, panel_features, "target_name string, feature string"
    )
    summary_df = (
        study.panel_split()
        .melt([], value="vector")
        .groupBy("feature")
        .agg(*aggregates.summary_stats("value"))
    )
    rank = F.row_number().over(
        Window.partitionBy("target_name").orderBy(F.desc("mean_value"), "feature")
    )
    return summary_df.join(panel_features_df, "feature").select(
        "target_name", "feature", rank.alias("abundance_rank"), *summary_df.columns[1:]
    )


def _label_training_rows(study: Study) -> DataFrame:
    train_df = materialize(
        study.saved_split([]).rows.where(IS_TRAIN).select("sample_name", "class_code")
    )
    return label_samples(train_df, study.target_names).select(
        "target_name", "sample_name", "label"
    )
