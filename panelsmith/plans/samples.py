"""Cohort composition jobs: sample sheet joins, exclusions and class sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.proteomics import is_detected
from panelsmith.operators import cells, cohort
from panelsmith.operators.ranking import running_total
from panelsmith.operators.splitting import split_stratified
from panelsmith.plans.study import Study
from panelsmith.runtime import materialize
from panelsmith.settings import LEGACY_EXCLUSIONS, ExclusionCriteria, MethodConfig
from panelsmith.sources.outputs import JobOutputs

# Minimum number of eligible samples for each size band, in descending order.
SIZE_BANDS = {"large": 9, "medium": 4, "small": 2, "single": 1, "none": 0}


def join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample in the sample sheet and measured protein, with its intensity and z-score if any.

    Unmeasured samples are kept. The sample sheet is joined to the materialized vectors before they are unpivoted.
    """
    study = Study(spark, data_dir)
    intensities = cells.materialize_matrix(study.quant_rows(), "intensity")
    zscores = cells.materialize_matrix(
        study.zscore_rows(), "zscore", intensities.features
    )
    joined = (
        study.samples()
        .join(intensities.rows, "sample_name", "left")
        .join(
            zscores.rows.withColumnRenamed("vector", "zscores"), "sample_name", "left"
        )
        .withColumn("measured", F.isnotnull("vector"))
    )
    metadata_cols = ["class_code", "tcc", "tcc_group", "measured"]
    melted = intensities.with_rows(joined).melt(
        ["sample_name", *metadata_cols], intensity="vector", zscore="zscores"
    )
    return melted.select(
        "sample_name", "feature", *metadata_cols, "intensity", "zscore"
    )


def peptide_detection_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peptide count and detection flag of each protein for every measured sample in the sample sheet."""
    study = Study(spark, data_dir)
    quant_rows = study.quant_rows().withColumn("has_cell", F.lit(1.0))
    peptide_matrix = cells.materialize_matrix(
        quant_rows, "peptides", also=["has_cell"]
    ).join(study.samples())
    return peptide_matrix.melt(
        ["sample_name", "class_code"], peptides="vector", has_cell="has_cell"
    ).select(
        "sample_name",
        "feature",
        "class_code",
        F.expr("IF(has_cell IS NULL, 0, peptides) AS peptides"),
        is_detected(F.col("peptides")).cast("int").alias("detected"),
    )


def high_confidence_features(
    spark: SparkSession, data_dir: str, method: MethodConfig = MethodConfig()
) -> DataFrame:
    """Return each target's candidate markers: the proteins reliably detected in its positive samples."""
    study = Study(spark, data_dir)
    peptide_matrix = cells.materialize_matrix(study.quant_rows(), "peptides").join(
        study.samples()
    )
    return cohort.select_well_detected_features(
        peptide_matrix, study.target_names, method.detection_threshold
    )


def exclude_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ExclusionCriteria = ExclusionCriteria(),
) -> DataFrame:
    """Return each sample's training eligibility and, if excluded, the first matching exclusion reason.

    Writes ``removed_samples``, partitioned by reason, and ``remaining_samples``.
    """
    screened = materialize(Study(spark, data_dir).screened_samples(rules))
    remaining, removed = cohort.split_by_exclusion(
        screened, "reason", cohort.EXCLUSION_STEPS
    )
    JobOutputs(spark, output_dir, "exclude_samples").write_all(
        {"removed_samples": removed, "remaining_samples": remaining},
        by={"removed_samples": ["reason"]},
    )
    return screened.select(
        "sample_name", "class_code", "tcc_group", "reason", "eligible"
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples removed and remaining at each exclusion step, under the current and legacy rules."""
    study = Study(spark, data_dir)
    return cohort.compute_attrition(
        study.samples(),
        study.measured_ids(),
        {"current": ExclusionCriteria(), "older": LEGACY_EXCLUSIONS},
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per tumour class and per tumour content group, with a size band based on the eligible count."""
    counts = (
        Study(spark, data_dir)
        .screened_samples()
        .selectExpr(
            "eligible",
            "stack(2, 'class', class_code, 'tcc_group', tcc_group) AS (dimension, category)",
        )
        .where("category IS NOT NULL")
        .groupBy("dimension", "category")
        .agg(
            F.count("*").alias("n_samples"), F.count_if("eligible").alias("n_eligible")
        )
        .transform(materialize)
    )
    size_band = F.coalesce(
        *(
            F.when(F.col("n_eligible") >= min_count, name)
            for name, min_count in SIZE_BANDS.items()
        )
    )
    category_counts = counts.groupBy("dimension").agg(
        F.count("*").alias("n_categories")
    )
    return counts.withColumn("size_band", size_band).join(category_counts, "dimension")


def class_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tumour classes by descending size and compute each one's wedge angle and radius for a radial chart."""
    classified = Study(spark, data_dir).samples().where("class_code IS NOT NULL")
    class_sizes = materialize(
        classified.groupBy("class_code").agg(F.count("*").alias("n_samples"))
    )
    min_size, max_size = (
        F.lit(size)
        for size in class_sizes.agg(F.min("n_samples"), F.max("n_samples")).first()
    )
    ranked = running_total(
        class_sizes, [], [F.desc("n_samples"), "class_code"], F.lit(1)
    )
    return ranked.select(
        "class_code",
        "n_samples",
        F.expr("int(preceding + 1) AS size_rank"),
        F.expr("2 * pi() * preceding / total AS angle"),
        (
            0.3 + 0.7 * F.try_divide(F.col("n_samples") - min_size, max_size - min_size)
        ).alias("radius"),
    )


def sample_sets_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples missing from the sample sheet, intensities or z-scores. Empty if all three match."""
    study = Study(spark, data_dir)
    membership = cohort.set_membership(
        "sample_name",
        in_metadata=study.samples(),
        in_intensities=study.measured_ids(),
        in_zscores=cells.measured_ids(study.table("zscore_cells")),
    )
    return membership.where("NOT (in_metadata AND in_intensities AND in_zscores)")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    split_size: float = 0.3,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Split the eligible samples into train and held-out sets, preserving class proportions exactly."""
    eligible = (
        Study(spark, data_dir).screened_samples(method.exclusions).where("eligible")
    )
    candidates = materialize(
        eligible.select(
            "sample_name", "class_code", F.lit(split_size).alias("split_size")
        )
    )
    return split_stratified(candidates, "class_code", method.split_seed).selectExpr(
        "sample_name",
        "class_code",
        "split_name",
        "stratum_train AS class_train",
        "stratum_held_out AS class_held_out",
    )


def find_samples(
    spark: SparkSession, data_dir: str, pattern: str = "-M[0-9]"
) -> DataFrame:
    """Return the split assignment and prediction statistics of the samples whose name matches ``pattern``.

    The default pattern matches metastases.
    """
    study = Study(spark, data_dir)
    name_matches = F.col("sample_name").rlike(pattern)
    prediction_stats = (
        study.predictions()
        .where(name_matches)
        .groupBy("sample_name")
        .agg(
            F.expr("count(*) AS n_predictions"),
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr(
                "avg(probability) FILTER (WHERE label = 1) AS mean_positive_probability"
            ),
        )
    )
    return (
        study.samples()
        .where(name_matches)
        .drop("tcc_group")
        .join(
            study.saved_split([])
            .rows.where(name_matches)
            .select("sample_name", "split_name"),
            "sample_name",
            "left",
        )
        .join(prediction_stats, "sample_name", "left")
        .fillna(0, ["n_predictions", "n_positive"])
    )
