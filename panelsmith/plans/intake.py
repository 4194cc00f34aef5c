"""Jobs that ingest and validate laboratory deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators import cells, deliveries, sheet
from panelsmith.plans.study import Study
from panelsmith.sources.arrivals import process_new_files
from panelsmith.sources.outputs import Merge, JobOutputs, UpsertTable


def read_sample_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the manually maintained sample sheet into a typed table with the latest entry for each sample.

    Writes ``samples``, plus ``unnamed_rows`` and ``unreadable_percentages`` for the sheet's maintainers to review.
    """
    study = Study(spark, data_dir)
    study.check("sample_metadata")
    entries = study.table("sample_metadata")
    tables = {
        "samples": sheet.get_latest_samples(entries),
        "unnamed_rows": sheet.get_unnamed_entries(entries),
        "unreadable_percentages": sheet.unreadable_percentages(entries),
    }
    return (
        JobOutputs(spark, output_dir, "read_sample_metadata")
        .write_all(tables)["samples"]
        .read()
    )


def validate_matrix_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the format and shape of every delivered file, to catch malformed files before ingestion."""
    report = deliveries.build_file_report(Study(spark, data_dir).table("matrix_lines"))
    return (
        JobOutputs(spark, output_dir, "validate_matrix_files")
        .write("file_report", report)
        .read()
    )


def ingest_quant_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Melt the wide quantification files into rows of intensity and peptide count.

    Writes ``cells``, ``rejected_files`` and ``quarantined_lines``.
    """
    lines = _load_delivery_lines(Study(spark, data_dir), deliveries.QUANT_FOLDER)
    return _ingest(
        lines,
        deliveries.melt_quant_lines,
        JobOutputs(spark, output_dir, "ingest_quant_files"),
    )


def ingest_zscore_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Melt the wide z-score files into rows with normalised sample ids.

    Writes ``cells``, ``rejected_files`` and ``quarantined_lines``.
    """
    lines = _load_delivery_lines(Study(spark, data_dir), deliveries.ZSCORE_FOLDER)
    return _ingest(
        lines,
        deliveries.melt_zscore_lines,
        JobOutputs(spark, output_dir, "ingest_zscore_files"),
    )


def current_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate measurements across batches, keeping the latest for each sample and protein.

    Writes ``measurements``, plus ``unidentified_rows`` for rows with a missing protein or sample key.
    """
    raw_cells = Study(spark, data_dir).table("quant_cells")
    tables = {
        "measurements": cells.get_latest_cells(
            cells.quant_rows(raw_cells), ["batch_id", "intensity", "peptides"]
        ),
        "unidentified_rows": cells.unidentified_rows(raw_cells),
    }
    return (
        JobOutputs(spark, output_dir, "current_measurements")
        .write_all(tables)["measurements"]
        .read()
    )


def merge_delivered_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the current measurements, then upsert the delivered quantification files into them.

    Delivered values override stored ones, and among deliveries the last file, line and column takes precedence.
    The result is independent of merge order, so an interrupted merge is safe to rerun. Runs with the same
    ``output_dir`` are incremental: only input files added since the last merge are read and written.
    """
    study = Study(spark, data_dir)
    outputs = JobOutputs(spark, output_dir, "merge_delivered_batches")
    merge_rule = Merge(
        cells.CELL_KEY,
        ["source_file", *cells.SOURCE_ORDER_COLUMNS],
        {"stored": "bool_or(stored)"},
        bulk=True,
    )
    table = UpsertTable(spark, outputs.path("measurements"), merge_rule)
    measurement_columns = [*cells.CELL_KEY, "intensity", "line_no", "col_no"]

    def build_stored_rows(raw_cells: DataFrame) -> DataFrame:
        source_exprs = "string(NULL) AS source_file", "true AS stored"
        return cells.quant_rows(raw_cells).selectExpr(
            *measurement_columns, "batch_id", *source_exprs
        )

    def upsert_deliveries(new_lines: DataFrame) -> None:
        # A file's header may have arrived before its other lines, so melt the whole file, not just the new lines.
        lines = _load_delivery_lines(study, deliveries.QUANT_FOLDER)
        if outputs.has("applied_files/matrix_lines"):
            lines = lines.join(
                new_lines.select("file_path").distinct(), "file_path", "left_semi"
            )
        melted = deliveries.melt_quant_lines(lines)
        table.upsert(
            melted.selectExpr(
                *measurement_columns,
                "0L AS batch_id",
                "file_path AS source_file",
                "false AS stored",
            )
        )

    process_new_files(
        outputs,
        study.data_dir,
        "quant_cells",
        lambda raw_cells: table.upsert(build_stored_rows(raw_cells)),
    )
    process_new_files(outputs, study.data_dir, "matrix_lines", upsert_deliveries)
    merged = table.read(if_absent=build_stored_rows(study.table("quant_cells")).schema)
    outcome_expr = "CASE WHEN source_file IS NULL THEN 'kept' WHEN stored THEN 'updated' ELSE 'inserted' END AS outcome"
    return merged.selectExpr(*cells.CELL_KEY, "intensity", outcome_expr, "source_file")


def _load_delivery_lines(study: Study, folder: str) -> DataFrame:
    return deliveries.filter_by_folder(study.table("matrix_lines"), folder)


def _ingest(
    lines: DataFrame, melt_fn: Callable[[DataFrame], DataFrame], outputs: JobOutputs
) -> DataFrame:
    tables = {
        "cells": melt_fn(lines),
        "rejected_files": deliveries.rejected_files(lines),
        "quarantined_lines": deliveries.quarantined_lines(lines),
    }
    return outputs.write_all(tables)["cells"].read()
