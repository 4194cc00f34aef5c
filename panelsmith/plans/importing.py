"""Jobs that import raw files and the outputs of other jobs into a study folder."""

from __future__ import annotations

import json
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.operators import deliveries
from panelsmith.operators.ranking import running_total
from panelsmith.plans.study import Study
from panelsmith.runtime import (
    MAX_TARGETS,
    collect_bounded,
    create_local_df,
    materialize,
    union_all,
)
from panelsmith.settings import Target, validate_targets
from panelsmith.sources.artifacts import load_complete_features
from panelsmith.sources.files import (
    SAMPLE_SHEET_HEADERS,
    read_matrix_lines,
    read_sample_sheet,
    read_table,
)
from panelsmith.sources.filesystem import Folder
from panelsmith.sources.outputs import Table
from panelsmith.sources.tables import (
    SCHEMAS,
    create_study_table,
    append_study_table,
    require_columns,
)
from panelsmith.sources.texts import read_text_files


def import_study(
    spark: SparkSession,
    data_dir: str,
    sheet: str,
    deliveries_dir: str,
    targets_file: str,
    id_column: str = SAMPLE_SHEET_HEADERS["sample_name"],
    class_column: str = SAMPLE_SHEET_HEADERS["code_oncotree"],
) -> DataFrame:
    """Create the tables required for training and return the validation report for the matrix files.

    ``sheet`` is the sample sheet as CSV, TSV or Parquet. ``deliveries_dir`` contains the wide matrices in ``quant/``
    and ``zscore/``; each file becomes a batch, and paths that sort later take precedence. ``targets_file`` is a
    JSON list of objects with the fields of :class:`~panelsmith.settings.Target`. Fails if a table already exists.

    ``id_column`` and ``class_column`` are the sheet's column headers for the sample names and the class labels.
    """
    targets = read_targets(spark, targets_file)
    headers = SAMPLE_SHEET_HEADERS | {
        "sample_name": id_column,
        "code_oncotree": class_column,
    }
    create_study_table(
        read_sample_sheet(spark, sheet, headers), data_dir, "sample_metadata"
    )
    target_rows = [
        (*astuple(t)[:-2], "\n".join(t.feature_list), "\n".join(t.old_feature_list))
        for t in targets
    ]
    create_study_table(
        create_local_df(spark, target_rows, SCHEMAS["target_settings"]),
        data_dir,
        "target_settings",
    )

    lines = materialize(read_matrix_lines(spark, deliveries_dir))
    create_study_table(lines, data_dir, "matrix_lines")
    files = lines.groupBy("file_path").agg(F.max("modified_at").alias("measured_at"))
    batches = running_total(files, [], ["file_path"], F.lit(1)).withColumn(
        "batch_id", F.col("preceding") + 1
    )
    column_mapping = {"feature": "gene_names", "sample_name": "sample_header"}
    quant = deliveries.melt_quant_lines(
        deliveries.filter_by_folder(lines, deliveries.QUANT_FOLDER)
    )
    identification = F.expr(
        "coalesce('num_peptides=' || peptides || ';', 'unreadable')"
    )
    zscores = deliveries.melt_zscore_lines(
        deliveries.filter_by_folder(lines, deliveries.ZSCORE_FOLDER)
    )
    for name, melted in {
        "quant_cells": quant.withColumn("identification", identification),
        "zscore_cells": zscores,
    }.items():
        create_study_table(
            melted.join(batches, "file_path").withColumnsRenamed(column_mapping),
            data_dir,
            name,
        )
    return deliveries.build_file_report(Study(spark, data_dir).table("matrix_lines"))


def import_external_cohorts(
    spark: SparkSession, data_dir: str, cohorts_dir: str, ranges_file: str
) -> DataFrame:
    """Create ``external_files`` from the CSV files under ``cohorts_dir`` and return each file's read status.

    ``ranges_file`` maps each ``file_path``, relative to that folder, to the ``first_col`` and ``end_col`` of its
    intensity columns. Each file is stored as a single row, so pass very large files directly to the scoring jobs.
    """
    ranges = read_table(spark, ranges_file)
    require_columns(ranges, ["file_path", "first_col", "end_col"], ranges_file)
    file_contents = read_text_files(spark, cohorts_dir, ".csv")
    create_study_table(
        ranges.join(file_contents, "file_path", "left"), data_dir, "external_files"
    )
    return (
        Study(spark, data_dir)
        .table("external_files")
        .selectExpr("file_path", "file_text IS NOT NULL AS was_read")
    )


def import_split(spark: SparkSession, data_dir: str, split_dir: str) -> DataFrame:
    """Import a split from ``export_cohort_split`` as the study's ``saved_split`` and return the sample count per set.

    Features with no values are dropped.
    """
    split = load_complete_features(spark, split_dir)
    header = create_local_df(
        spark, enumerate(split.features, start=1), "col_no bigint, gene_names string"
    )
    rows = split.rows.withColumnsRenamed(
        {"class_code": "code_oncotree", "vector": "intensities"}
    )
    create_study_table(header, data_dir, "split_columns")
    create_study_table(
        rows.withColumn("row_id", F.monotonically_increasing_id()),
        data_dir,
        "saved_split",
    )
    return (
        Study(spark, data_dir)
        .table("saved_split")
        .groupBy("split_name")
        .agg(F.count("*").alias("n_samples"))
    )


def import_run(
    spark: SparkSession, data_dir: str, results_dir: str, run_id: int
) -> DataFrame:
    """Append a training job's output to ``fold_coefficients`` and ``run_predictions`` and return its summary.

    Later runs should have higher ids. Importing a run twice only adds duplicate rows, which every job deduplicates.
    """
    summary = Table(spark, f"{results_dir}/summary").read().where("status = 'ok'")
    target_names = [
        row.target_name for row in collect_bounded(summary, MAX_TARGETS, "targets")
    ]
    trained_targets = Study(spark, data_dir).select_targets(target_names)
    if not trained_targets:
        raise ValueError(f"{results_dir} holds no trained target.")

    def read_results(table_name: str) -> DataFrame:
        tables = (
            Table(spark, f"{results_dir}/{target.run_name}/{table_name}").read()
            for target in trained_targets
        )
        return union_all(tables).withColumn("run_id", F.lit(run_id))

    fit_no = (
        F.dense_rank().over(
            Window.partitionBy("target_name").orderBy("repeat_no", "fold_no")
        )
        - 1
    )
    predictions = read_results("probabilities").withColumns(
        {
            "row_id": F.xxhash64("run_id", "target_name", "sample_name"),
            "code_oncotree": F.col("class_code"),
        }
    )
    append_study_table(
        read_results("fold_coefficients").withColumn("fit_no", fit_no),
        data_dir,
        "fold_coefficients",
    )
    append_study_table(predictions, data_dir, "run_predictions")
    return summary


def read_targets(spark: SparkSession, path: str) -> list[Target]:
    """Read and validate target settings from a JSON file. Only ``name`` is required."""
    folder, _, file_name = path.rpartition("/")
    targets = []
    for entry in json.loads(Folder(spark, folder or ".").read_text(file_name)):
        fields = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in entry.items()
        }
        if "run_date" in fields:
            fields["run_date"] = date.fromisoformat(fields["run_date"])
        targets.append(Target(**fields))
    validate_targets(targets)
    if len({target.name for target in targets}) < len(targets):
        raise ValueError(f"{path} names a target twice.")
    return targets
