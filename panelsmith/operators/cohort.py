"""Select the samples and features that are eligible for classifier training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.expressions import typed_literal
from panelsmith.functions.proteomics import is_detected, one_vs_rest_label
from panelsmith.operators.matrix import Matrix
from panelsmith.operators.splitting import count_labels
from panelsmith.runtime import union_all
from panelsmith.settings import ExclusionCriteria

# Sample exclusion reasons, in evaluation order.
EXCLUSION_STEPS = ("unspecified_class", "low_content", "no_class", "unmeasured")


def is_listed(column: str, values: Sequence[str]) -> Column:
    """Return whether the column's value is in ``values``. Null-safe: a null value gives false."""
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def split_by_exclusion(
    df: DataFrame, column: str, values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (retained, excluded), excluding those whose ``column`` is in ``values``. Nulls are retained."""
    is_excluded = is_listed(column, values)
    return df.where(~is_excluded), df.where(is_excluded)


def mark_measured(samples_df: DataFrame, measured_df: DataFrame) -> DataFrame:
    """Add a ``measured`` flag for whether the sample's name is among the distinct names in ``measured_df``."""
    flags_df = measured_df.selectExpr("sample_name", "true AS measured")
    return samples_df.join(flags_df, "sample_name", "left").fillna({"measured": False})


def exclusion_reason(criteria: ExclusionCriteria) -> Column:
    """Return the first step that excludes a sample, or null. Requires ``class_code``, ``tcc_group`` and ``measured``."""
    is_unspecified = F.col("class_code").endswith(
        criteria.unspecified_suffix
    ) | is_listed("class_code", criteria.other_classes)
    is_low_content = is_listed("tcc_group", criteria.low_content_groups)
    if criteria.content_group_required:
        is_low_content |= F.isnull("tcc_group")
    conditions = (
        is_unspecified,
        is_low_content,
        F.isnull("class_code"),
        ~F.col("measured"),
    )
    return F.coalesce(
        *(
            F.when(condition, step)
            for step, condition in zip(EXCLUSION_STEPS, conditions)
        )
    )


def screen_samples(
    samples_df: DataFrame, measured_df: DataFrame, criteria: ExclusionCriteria
) -> DataFrame:
    """Add ``measured``, the exclusion ``reason`` and ``eligible`` to every sample."""
    screened_df = mark_measured(samples_df, measured_df).withColumn(
        "reason", exclusion_reason(criteria)
    )
    return screened_df.withColumn("eligible", F.isnull("reason"))


def compute_attrition(
    samples_df: DataFrame,
    measured_df: DataFrame,
    rule_sets: Mapping[str, ExclusionCriteria],
) -> DataFrame:
    """Count the samples first excluded at each step and those remaining after it, per rule set, in a single pass."""
    reason_columns = {
        f"reason_{i}": exclusion_reason(criteria)
        for i, criteria in enumerate(rule_sets.values())
    }
    steps = [
        F.struct(
            F.lit(rule_set).alias("rule_set"),
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step_name"),
            F.count_if(F.col(reason_column) == step).alias("n_removed"),
            F.count_if(~is_listed(reason_column, EXCLUSION_STEPS[:step_no])).alias(
                "n_left"
            ),
        )
        for rule_set, reason_column in zip(rule_sets, reason_columns)
        for step_no, step in enumerate(EXCLUSION_STEPS, start=1)
    ]
    counts_df = (
        mark_measured(samples_df, measured_df)
        .withColumns(reason_columns)
        .agg(F.array(*steps).alias("steps"))
    )
    return counts_df.selectExpr("inline(steps)")


def label_samples(samples_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return one row per sample and target, adding ``target_name`` and the one-vs-rest ``label``."""
    per_target_df = samples_df.withColumn(
        "target_name", F.explode(typed_literal(list(targets), "array<string>"))
    )
    return per_target_df.withColumn("label", one_vs_rest_label())


def is_any_positive(targets: Sequence[str]) -> Column:
    """Return whether a row's ``class_code`` belongs to any of the targets."""
    return F.exists(
        typed_literal(list(targets), "array<string>"),
        lambda target: one_vs_rest_label(target=target) == 1,
    )


def add_balanced_weights(labelled_df: DataFrame) -> DataFrame:
    """Add a class ``weight`` of n / (2 * label count), so that both labels of a target have equal total weight."""
    label_counts = typed_literal(
        count_labels(labelled_df), "map<string, array<bigint>>"
    )[F.col("target_name")]
    return labelled_df.withColumn(
        "weight",
        (label_counts[0] + label_counts[1]) / (2 * label_counts[F.col("label")]),
    )


def select_well_detected_features(
    peptides: Matrix, targets: Sequence[str], threshold: float
) -> DataFrame:
    """Return, for each target, the features whose detection rate in positive samples is at least ``threshold``.

    ``peptides`` holds the peptide counts and ``class_code`` of the samples to consider. Detections are
    pre-aggregated by class to avoid exploding every cell by target.
    """
    class_counts_df = (
        peptides.where(is_any_positive(targets))
        .melt(["class_code"], peptides="vector")
        .groupBy("class_code", "feature")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(is_detected(F.col("peptides"))).alias("n_detected"),
        )
    )
    return (
        label_samples(class_counts_df, targets)
        .where("label = 1")
        .groupBy("target_name", "feature")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum("n_detected").alias("n_detected"),
        )
        .where(
            F.col("n_detected")
            >= F.lit(threshold).cast("decimal(12, 10)") * F.col("n_samples")
        )
        .withColumn("detection_rate", F.expr("n_detected / n_samples"))
    )


def set_membership(key: str, **sets: DataFrame) -> DataFrame:
    """Return one row per key found in any of the sets, with a boolean membership column for each set."""
    tagged_dfs = [
        df.select(key, F.lit(name).alias("_set")) for name, df in sets.items()
    ]
    flags = [F.bool_or(F.col("_set") == name).alias(name) for name in sets]
    return union_all(tagged_dfs).groupBy(key).agg(*flags)
