"""Summaries of the logs and feature lists in a results directory.

These jobs read the ``run_files`` table or, if ``results_dir`` is set, the text files in that directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.text import parse_name_list
from panelsmith.operators import run_files
from panelsmith.operators.stability import tally_votes
from panelsmith.plans.study import Study
from panelsmith.runtime import run_concurrently, materialize
from panelsmith.sources.outputs import JobOutputs
from panelsmith.sources.texts import read_text_files_by_path


def collect_run_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    results_dir: str | None = None,
    log_extension: str = ".txt",
    log_files: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row of settings and scores per run log. Writes ``summary`` as CSV, and ``unreadable_files``.

    Reads the files in ``results_dir`` that end in ``log_extension``, or the paths in ``log_files`` if given.
    """
    study = Study(spark, data_dir)
    files = (
        study.log_files(results_dir, log_extension)
        if log_files is None
        else read_text_files_by_path(spark, log_files)
    )
    log_filter = "true" if results_dir or log_files else run_files.IS_LOG
    summary = materialize(
        run_files.parse_log_summaries(files, which=log_filter).drop("modified_at")
    )
    outputs = JobOutputs(spark, output_dir, "collect_run_results")
    run_concurrently(
        spark,
        partial(outputs.write, "summary", summary, file_format="csv"),
        partial(
            outputs.write,
            "unreadable_files",
            run_files.unreadable_files(files, log_filter),
        ),
    )
    return summary


def run_summary_gaps(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Count the logs missing each summary field, which shows the stage at which runs tend to stop."""
    summary = run_files.parse_log_summaries(
        Study(spark, data_dir).log_files(results_dir)
    )
    field_names = [field.name for field in run_files.SUMMARY_FIELDS]
    null_counts = summary.selectExpr(
        "count(*) AS n_logs",
        *(f"count_if({name} IS NULL) AS {name}" for name in field_names),
    )
    return null_counts.unpivot("n_logs", field_names, "field_name", "n_missing").select(
        "field_name", "n_logs", "n_missing"
    )


def best_run_per_target(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the run with the highest held-out MCC per tumour type, breaking ties by latest log, then by path."""
    best_run_expr = """min_by(
        struct(source_file, mcc_test, ridge_c, proteins_selected),
        struct(-mcc_test, -unix_micros(modified_at), source_file)
    ) AS best"""
    return (
        run_files.parse_log_summaries(Study(spark, data_dir).log_files(results_dir))
        .dropna(subset=["tumor_type", "mcc_test"])
        .groupBy("tumor_type")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("mcc_test").alias("mean_mcc_test"),
            F.expr(best_run_expr),
        )
        .select("tumor_type", "n_runs", "mean_mcc_test", "best.*")
    )


def ridge_c_votes(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Aggregate the nested cross-validation results of all logs and select a ridge ``C`` per tumour type."""
    return tally_votes(
        run_files.parse_log_votes(Study(spark, data_dir).log_files(results_dir)),
        ["tumor_type"],
    )


def build_feature_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Return one row per entry of each final feature list.

    Writes ``catalog``, partitioned by ``catalog_key``, and ``unreadable_files``.
    """
    files = Study(spark, data_dir).list_files(results_dir)
    entries = run_files.parse_final_lists(files).selectExpr(
        "*", "posexplode(features) AS (position, feature)"
    )
    tables = {
        "catalog": entries.selectExpr(
            "file_path", "position + 1 AS list_rank", "catalog_key", "feature"
        ),
        "unreadable_files": run_files.unreadable_files(files, run_files.IS_FINAL_LIST),
    }
    outputs = JobOutputs(spark, output_dir, "build_feature_catalog")
    return outputs.write_all(tables, by={"catalog": ["catalog_key"]})["catalog"].read()


def marker_recurrence(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute how often each protein appears in a target's final lists, and how many targets list it."""
    final_lists = run_files.parse_final_lists(
        Study(spark, data_dir).list_files(results_dir)
    )
    feature_counts = (
        final_lists.selectExpr(
            "catalog_key", "explode(array_distinct(features)) AS feature"
        )
        .groupBy("catalog_key", "feature")
        .agg(F.count("*").alias("n_lists"))
    )
    return (
        feature_counts.join(
            final_lists.groupBy("catalog_key").agg(F.count("*").alias("n_all_lists")),
            "catalog_key",
        )
        .join(
            feature_counts.groupBy("feature").agg(F.count("*").alias("n_keys")),
            "feature",
        )
        .selectExpr(
            "catalog_key",
            "feature",
            "n_lists",
            "n_lists / n_all_lists AS list_share",
            "n_keys",
        )
    )


def panel_overlap(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compare each final list with its target's current list, counting the features in both and in only one."""
    study = Study(spark, data_dir)
    current_lists = study.table("target_settings").select(
        "target_name", parse_name_list("feature_list").alias("in_use")
    )
    return (
        run_files.parse_final_lists(study.list_files(results_dir))
        .withColumnRenamed("catalog_key", "target_name")
        .join(current_lists, "target_name")
        .withColumn("shared", F.sort_array(F.array_intersect("features", "in_use")))
        .selectExpr(
            "file_path",
            "target_name",
            "bigint(size(shared)) AS n_shared",
            "bigint(size(array_except(features, in_use))) AS n_only_final",
            "bigint(size(array_except(in_use, features))) AS n_only_current",
            "array_join(shared, '|') AS shared_features",
        )
    )
