"""Readers that load raw laboratory files into the study table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.text import parse_name_list
from panelsmith.operators.deliveries import SEPARATORS
from panelsmith.operators.external import ExternalCohorts
from panelsmith.operators.latest import keep_latest
from panelsmith.operators.ranking import running_total_by_range
from panelsmith.operators.run_files import LIST_SUFFIX
from panelsmith.runtime import MAX_TARGETS, collect_bounded, materialize
from panelsmith.sources.filesystem import Folder, literal_glob, decode_file_uri
from panelsmith.sources.tables import require_columns
from panelsmith.sources.texts import read_text_files

# Maps each output column to its header in the sample sheet.
SAMPLE_SHEET_HEADERS = {
    "sample_name": "Sample name",
    "code_oncotree": "code_oncotree",
    "tumor_cell_content": "Tumor cell content",
    "tcc_bioinfo": "TCC_Bioinfo",
    "tcc_group": "TCC GROUP",
}

MAX_CSV_COLUMNS = 1_000_000


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet or delimited text with a header, based on the file extension. Text is read as string columns."""
    extension = PurePosixPath(path).suffix.lower()
    if extension == ".parquet":
        return spark.read.parquet(literal_glob(path))
    if extension not in SEPARATORS:
        raise ValueError(
            f"Cannot read {path}: the extension must be .parquet, {', '.join(SEPARATORS)}."
        )
    return spark.read.csv(
        literal_glob(path),
        sep=SEPARATORS[extension],
        header=True,
        escape='"',
        maxColumns=MAX_CSV_COLUMNS,
    )


def read_sample_sheet(
    spark: SparkSession, path: str, headers: Mapping[str, str] = SAMPLE_SHEET_HEADERS
) -> DataFrame:
    """Read a sample sheet into the ``sample_metadata`` schema, ignoring extra columns."""
    sheet_df = read_table(spark, path)
    require_columns(sheet_df, headers.values(), path)
    columns = [
        F.col(f"`{header}`").cast("string").alias(name)
        for name, header in headers.items()
    ]
    indexed_df = sheet_df.select(
        *columns, *_file_order_columns("struct(_metadata.file_path, {})")
    )
    return running_total_by_range(indexed_df, [], ["_row"], F.lit(1)).selectExpr(
        "preceding + 1 AS sheet_row", *headers
    )


def read_matrix_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under ``input_dir`` into the ``matrix_lines`` schema, plus a ``modified_at`` column.

    Large files are split across tasks.
    """
    lines_df = spark.read.text(
        literal_glob(input_dir), recursiveFileLookup=True
    ).select(
        Folder(spark, input_dir)
        .relative(decode_file_uri(F.col("_metadata.file_path")))
        .alias("file_path"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        *_file_order_columns("{}"),
    )
    numbered_df = running_total_by_range(lines_df, ["file_path"], ["_row"], F.lit(1))
    return numbered_df.selectExpr(
        "file_path", "int(preceding) AS line_no", "line_text", "modified_at"
    )


def read_cohort_files(
    spark: SparkSession, input_dir: str, ranges_file: str
) -> ExternalCohorts:
    """Read external cohorts from the CSV files under ``input_dir`` as lines, so large files are split across tasks.

    ``ranges_file`` is a table with one row per file: its ``file_path`` relative to ``input_dir``, and the ``first_col``
    and ``end_col`` of its intensity columns. A listed file that is missing or empty gets a null ``file_text``.
    """
    ranges_df = read_table(spark, ranges_file)
    require_columns(ranges_df, ["file_path", "first_col", "end_col"], ranges_file)
    raw_df = spark.read.text(
        literal_glob(input_dir), lineSep="\n", recursiveFileLookup=True
    )

    def extract_lines(df: DataFrame) -> DataFrame:
        indexed_df = df.select(
            Folder(spark, input_dir)
            .relative(decode_file_uri(F.col("_metadata.file_path")))
            .alias("file_path"),
            F.expr(
                r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
            ),
            *_file_order_columns("{}"),
        )
        return indexed_df.selectExpr(
            "file_path", "struct(_range, _row) AS line_no", "line"
        )

    first_splits_df = extract_lines(raw_df.where("_metadata.file_block_start = 0"))
    headers_df = first_splits_df.groupBy("file_path").agg(
        F.min_by("line", "line_no").alias("file_text")
    )
    files_df = ranges_df.selectExpr("file_path", "int(first_col)", "int(end_col)").join(
        headers_df, "file_path", "left"
    )
    return ExternalCohorts(materialize(files_df), extract_lines(raw_df))


def read_feature_lists(
    spark: SparkSession, input_dir: str
) -> dict[str, tuple[str, ...]]:
    """The lines of each ``<target>_selected_features.txt`` below a folder, by target.

    If a target has several, the last path counts, which among results folders is the newest run.
    """
    lists_df = read_text_files(spark, input_dir, LIST_SUFFIX).select(
        F.replace(F.substring_index("file_path", "/", -1), F.lit(LIST_SUFFIX)).alias(
            "target_name"
        ),
        "file_path",
        parse_name_list("file_text").alias("features"),
    )
    latest_rows = collect_bounded(
        keep_latest(lists_df, ["target_name"], ["file_path"]), MAX_TARGETS, "targets"
    )
    return {row.target_name: tuple(row.features) for row in latest_rows}


def _file_order_columns(range_template: str) -> list[Column]:
    """Return columns for a row's file split and a monotonically increasing ID within that split."""
    split_id = F.expr(range_template.format("_metadata.file_block_start"))
    return [split_id.alias("_range"), F.monotonically_increasing_id().alias("_row")]
