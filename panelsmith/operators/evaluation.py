"""Evaluate predicted probabilities against true labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions import aggregates, metrics
from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.operators.latest import keep_latest
from panelsmith.operators.ranking import running_total

RUN_KEY = ("run_id", "target_name")

# Critical value of the standard normal distribution for a two-sided 95% interval.
INTERVAL_Z_SCORE = 1.96

_IS_VALID_PROBABILITY = "probability BETWEEN 0 AND 1"


def get_valid_predictions(export_df: DataFrame) -> DataFrame:
    """Return exported rows with a probability in [0, 1], renaming ``code_oncotree`` to ``class_code``."""
    return export_df.where(_IS_VALID_PROBABILITY).withColumnRenamed(
        "code_oncotree", "class_code"
    )


def get_invalid_predictions(export_df: DataFrame) -> DataFrame:
    """Return exported rows whose probability is null, NaN or out of range."""
    return export_df.where(
        f"probability IS NULL OR isnan(probability) OR NOT {_IS_VALID_PROBABILITY}"
    )


def with_outcome(predictions: DataFrame) -> DataFrame:
    """Add the true ``label`` and the ``predicted`` label."""
    predicted = metrics.predicted_label(F.col("probability"))
    return predictions.withColumns(
        {"label": one_vs_rest_label(), "predicted": predicted}
    )


def get_latest_predictions(export_df: DataFrame) -> DataFrame:
    """Return the latest valid prediction per run, target and sample, with ``label`` and ``predicted`` added."""
    return with_outcome(
        keep_latest(
            get_valid_predictions(export_df), [*RUN_KEY, "sample_name"], ["row_id"]
        ).drop("row_id")
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix counts ``tn, fp, fn, tp`` per group."""
    return predictions.groupBy(*by).agg(
        *(
            F.expr(f"count_if(2 * label + predicted = {code}) AS {cell}")
            for code, cell in enumerate(metrics.CONFUSION_CELLS)
        )
    )


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add the MCC and the five F1 scores to confusion counts."""
    metric_fns = (
        metrics.mcc,
        metrics.f1_positive,
        metrics.f1_negative,
        metrics.f1_macro,
        metrics.f1_micro,
        metrics.f1_weighted,
    )
    return confusion_df.withColumns(
        {metric_fn.__name__: metric_fn() for metric_fn in metric_fns}
    )


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, MCC and F1 scores per group."""
    return with_metrics(confusion_counts(predictions, by))


def get_misclassified_rows(predictions: DataFrame) -> DataFrame:
    """Return the misclassified predictions with their ``error_kind``."""
    error_kind = F.expr("IF(label = 0, 'false_positive', 'false_negative')")
    return predictions.where("label <> predicted").withColumn("error_kind", error_kind)


def compute_log_likelihood(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unclipped log-likelihood per group, which is ``-inf`` if any true label has probability 0."""
    return (
        predictions.withColumn(
            "q", F.expr("IF(label = 1, probability, 1 - probability)")
        )
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_predictions"),
            F.expr("count_if(q = 0) AS n_impossible"),
            F.expr("IF(min(q) = 0, double('-inf'), sum(ln(q))) AS log_likelihood"),
        )
    )


def roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group from ranks rather than pairwise comparisons. Ties count as 0.5."""
    label_counts = predictions.groupBy(*by, "probability").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    return (
        running_total(label_counts, by, ["probability"], F.col("negatives"))
        .groupBy(*by)
        .agg(
            F.expr("sum(positives) AS n_positives"),
            F.expr("sum(negatives) AS n_negatives"),
            F.expr("sum(positives * (preceding + negatives / 2)) AS wins"),
        )
        .selectExpr(
            "* EXCEPT (wins)",
            "try_divide(wins, double(n_positives) * n_negatives) AS roc_auc",
        )
    )


def mcc_interval(scores: DataFrame, by: Sequence[str], mcc_col: str) -> DataFrame:
    """Compute the mean and population SD of cross-validation scores, and the interval covering about 95% of them."""
    summary = scores.groupBy(*by).agg(
        F.count(mcc_col).alias("n_fits"),
        aggregates.mean(mcc_col).alias("mean_mcc"),
        aggregates.population_sd(mcc_col).alias("sd_mcc"),
    )
    margin = INTERVAL_Z_SCORE * F.col("sd_mcc")
    return summary.withColumns(
        {"ci_low": F.col("mean_mcc") - margin, "ci_high": F.col("mean_mcc") + margin}
    )
