"""Jobs that evaluate and publish the predicted probabilities exported by model runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.operators import evaluation
from panelsmith.operators.evaluation import RUN_KEY
from panelsmith.operators.splitting import IS_HELD_OUT
from panelsmith.plans.study import Study
from panelsmith.runtime import run_concurrently
from panelsmith.sources.arrivals import process_new_files
from panelsmith.sources.outputs import Merge, JobOutputs, UpsertTable


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, MCC and F1 scores, separately for training and held-out samples."""
    return evaluation.evaluate(
        Study(spark, data_dir).predictions(), [*RUN_KEY, "split_name"]
    )


def log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of the true labels per run and split, which penalizes confident errors."""
    return evaluation.compute_log_likelihood(
        Study(spark, data_dir).predictions(), [*RUN_KEY, "split_name"]
    )


def held_out_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC on held-out samples, a threshold-independent measure of ranking quality."""
    return evaluation.roc_auc(
        Study(spark, data_dir).predictions().where(IS_HELD_OUT), RUN_KEY
    )


def misclassified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's false positives and false negatives for review by a pathologist."""
    misclassified_df = evaluation.get_misclassified_rows(
        Study(spark, data_dir).predictions()
    )
    return misclassified_df.select(
        *RUN_KEY, "sample_name", "split_name", "class_code", "probability", "error_kind"
    )


def probability_vs_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each held-out probability to the sample's tumour cell content, for use in a scatter plot."""
    study = Study(spark, data_dir)
    joined_df = (
        study.predictions()
        .where(IS_HELD_OUT)
        .join(study.samples().select("sample_name", "tcc"), "sample_name")
    )
    return joined_df.select(*RUN_KEY, "sample_name", "label", "probability", "tcc")


def recall_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out recall per target and tumour cell content group."""
    study = Study(spark, data_dir)
    return (
        study.predictions()
        .where(f"{IS_HELD_OUT} AND label = 1")
        .join(study.samples().select("sample_name", "tcc_group"), "sample_name", "left")
        .fillna({"tcc_group": "unknown"})
        .groupBy("target_name", "tcc_group")
        .agg(
            F.count("*").alias("n_positives"),
            F.sum("predicted").alias("n_found"),
            F.avg("predicted").alias("recall"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def publish_latest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exported runs into ``predictions``, keeping the latest probability per target and sample.

    The job is incremental: rerunning it with the same ``output_dir`` reads only new files. Published rows are kept
    unless a later run supersedes them. Rows without a valid probability are written to ``quarantined_rows``.
    """
    study = Study(spark, data_dir)
    outputs = JobOutputs(spark, output_dir, "publish_latest_predictions")
    merge_rule = Merge(keys=["target_name", "sample_name"], order=["run_id", "row_id"])
    predictions_table = UpsertTable(
        spark, outputs.path("predictions"), merge_rule, partition_by=["target_name"]
    )
    quarantine_table = UpsertTable(
        spark,
        outputs.path("quarantined_rows"),
        Merge(keys=["row_id"], order=["row_id"]),
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            partial(
                predictions_table.upsert, evaluation.get_valid_predictions(batch_df)
            ),
            partial(
                quarantine_table.upsert, evaluation.get_invalid_predictions(batch_df)
            ),
        )

    process_new_files(outputs, study.data_dir, "run_predictions", upsert_batch)
    schema = evaluation.get_valid_predictions(study.table("run_predictions")).schema
    return evaluation.with_outcome(predictions_table.read(if_absent=schema)).select(
        "target_name",
        "sample_name",
        "run_id",
        "split_name",
        "class_code",
        "label",
        "probability",
        "predicted",
    )
