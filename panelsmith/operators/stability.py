"""Stability selection: derive a ranked marker panel from the coefficients of many fits.

Windows in this module cover the terms of one run after its fits have been aggregated, so their size is
bounded by the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions import aggregates, metrics
from panelsmith.functions.numeric import chi_square_tail, finite_or_null
from panelsmith.operators.evaluation import mcc_interval
from panelsmith.operators.models import INTERCEPT
from panelsmith.operators.ranking import top_k_per_group
from panelsmith.operators.spreading import SALT_COLUMN, repartition_by_keys
from panelsmith.settings import MethodConfig

MCC_TERM = "MCC_score"

# Metrics stored alongside a fit's coefficients, keyed by term name.
METRIC_TERMS = {
    "F1_1": metrics.f1_positive,
    "F1_0": metrics.f1_negative,
    "F1_weighted": metrics.f1_weighted,
    MCC_TERM: metrics.mcc,
}

# P-values below this threshold are reported as 0.
MIN_REPORTED_P_VALUE = 1e-15

# Mean scores within this tolerance are treated as tied.
SCORE_TIE_TOLERANCE = 1e-9


def term_kind() -> Column:
    """Classify ``term_name`` as ``intercept``, ``metric`` or ``feature``."""
    name = F.col("term_name")
    return (
        F.when(name == INTERCEPT, "intercept")
        .when(name.isin(*METRIC_TERMS), "metric")
        .otherwise("feature")
    )


def metric_terms() -> Column:
    """Compute the metrics from a row's confusion counts, as an array of ``term_name`` and ``term_value`` structs."""
    return F.array(
        *(
            F.struct(F.lit(name).alias("term_name"), metric_fn().alias("term_value"))
            for name, metric_fn in METRIC_TERMS.items()
        )
    )


def deduplicate_terms(terms: DataFrame) -> DataFrame:
    """Drop non-finite or null values and duplicate rows from exported fit terms, keeping task sizes bounded.

    ``distinct`` holds each of a task's rows in two hash tables, so large inputs are deduplicated with a single sort
    instead. Adding zero normalises -0.0 to 0.0, as ``distinct`` does.
    """
    valid_df = terms.where(finite_or_null(F.col("term_value")).isNotNull())
    partitioned_df = repartition_by_keys(valid_df, ["run_id", "term_name"]).rows
    if partitioned_df is valid_df:
        return valid_df.distinct()
    deduplicated_df = top_k_per_group(
        partitioned_df, partitioned_df.columns, ["run_id"], 1, "_copy"
    ).drop("_copy", SALT_COLUMN)
    return deduplicated_df.withColumn("term_value", F.col("term_value") + 0.0)


def compute_term_statistics(terms: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Compute ``kind, n_fits, mean_value, sd_value, frequency`` per run and term, excluding terms with mean 0."""
    summary = terms.groupBy(*run_keys, "term_name").agg(
        F.count("*").alias("n_fits"),
        aggregates.cancellation_safe_mean("term_value").alias("mean_value"),
        aggregates.sample_sd("term_value").alias("sd_value"),
        F.expr("count_if(term_value <> 0) / count(*) AS frequency"),
    )
    return summary.where("mean_value <> 0").select(
        *run_keys,
        "term_name",
        term_kind().alias("kind"),
        "n_fits",
        "mean_value",
        "sd_value",
        "frequency",
    )


def get_mean_terms(statistics: DataFrame) -> DataFrame:
    """Return the mean coefficients from :func:`compute_term_statistics` as model terms with an identity scaler."""
    return statistics.where("kind <> 'metric'").selectExpr(
        "target_name",
        "term_name",
        "mean_value AS coefficient",
        "0d AS scaler_mean",
        "1d AS scaler_var",
    )


def wald_test(statistics: DataFrame) -> DataFrame:
    """Add ``wald``, the squared mean divided by the variance across fits, and its ``p_value``."""
    wald = F.expr("IF(sd_value = 0, double('inf'), pow(mean_value / sd_value, 2))")
    wald_df = statistics.where("n_fits >= 2").withColumn("wald", wald)
    return wald_df.withColumn("p_value", chi_square_tail(F.col("wald")))


def adjust_p_values(tests: DataFrame, family_keys: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted``, the Benjamini-Hochberg adjusted ``p_value`` within each family of tests."""
    descending_window = Window.partitionBy(*family_keys).orderBy(F.desc("p_value"))
    # All windows share one ordering, so the rows are sorted and buffered only once.
    n_tests = F.count("*").over(
        descending_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    scaled_df = tests.withColumn(
        "p_adjusted",
        F.col("p_value") * n_tests / (n_tests + 1 - F.rank().over(descending_window)),
    )
    return scaled_df.withColumn(
        "p_adjusted", F.least(F.min("p_adjusted").over(descending_window), F.lit(1.0))
    )


def compute_significance(
    statistics: DataFrame, run_keys: Sequence[str], method: MethodConfig
) -> DataFrame:
    """Test each run's terms against zero and flag those that are ``significant`` at the configured false discovery rate.

    By default the family of tests includes the intercept and the metrics, which makes the correction slightly
    more lenient than testing the features alone.
    """
    family_df = (
        statistics.where("kind = 'feature'")
        if method.test_features_only
        else statistics
    )
    adjusted_df = adjust_p_values(wald_test(family_df), run_keys)
    reported_p_values = {
        p: F.expr(f"IF({p} < {MIN_REPORTED_P_VALUE}, 0d, {p})")
        for p in ("p_value", "p_adjusted")
    }
    return adjusted_df.withColumns(
        {
            **reported_p_values,
            "significant": F.col("p_adjusted") <= method.false_discovery_rate,
        }
    )


def rank_panel_features(
    significance_df: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Return the significant features with a ``panel_rank`` by descending signed mean, so negative markers rank last."""
    panel = significance_df.where("significant AND kind = 'feature'").withColumnRenamed(
        "term_name", "feature"
    )
    rank_window = Window.partitionBy(*run_keys).orderBy(F.desc("mean_value"), "feature")
    return panel.withColumn("panel_rank", F.row_number().over(rank_window))


def aggregate_panel_features(panel: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Aggregate each run's ``features`` into one array in rank order."""
    return panel.groupBy(*run_keys).agg(
        F.expr(
            "sort_array(collect_list(struct(panel_rank, feature))).feature AS features"
        )
    )


def grade_runs(terms: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Compute the interval and ``grade`` of each run's cross-validated MCC."""
    interval = mcc_interval(
        terms.where(F.col("term_name") == MCC_TERM), run_keys, "term_value"
    )
    return interval.withColumn("grade", metrics.grade_mcc(F.col("mean_mcc")))


def tally_votes(votes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count votes and average ``mcc`` per group and ``c``, and flag the C selected by each of two rules.

    ``chosen_by_count`` ranks by vote count, then mean MCC. ``chosen_by_mean`` ranks by mean MCC, then vote
    count. Remaining ties go to the smaller C.
    """
    group_window = Window.partitionBy(*by)
    tally = votes.groupBy(*by, "c").agg(
        F.count("*").alias("n_votes"), aggregates.mean("mcc").alias("mean_mcc")
    )
    most_votes = (F.col("n_votes"), 0)
    best_mean = (F.col("mean_mcc"), SCORE_TIE_TOLERANCE)
    smallest_c = (-F.col("c"), 0)
    rules = {
        "chosen_by_count": (most_votes, best_mean, smallest_c),
        "chosen_by_mean": (best_mean, most_votes, smallest_c),
    }
    tally = tally.withColumns({flag: F.lit(True) for flag in rules})
    for criteria in zip(*rules.values()):
        tally = tally.withColumns(
            {
                flag: F.col(flag)
                & (
                    score
                    >= F.max(F.when(F.col(flag), score)).over(group_window) - tolerance
                )
                for flag, (score, tolerance) in zip(rules, criteria)
            }
        )
    return tally
