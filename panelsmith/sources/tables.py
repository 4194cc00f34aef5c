"""Schemas, readers and writers for the Parquet tables in a study directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelsmith.sources.filesystem import literal_glob

_CELL_LOCATION_SCHEMA = (
    "batch_id bigint, line_no int, col_no int, gene_names string, sample_header string"
)

# The columns that jobs require. Any additional columns in a table are ignored.
SCHEMAS = {
    "sample_metadata": (
        "sheet_row bigint, sample_name string, code_oncotree string, tumor_cell_content string, "
        "tcc_bioinfo string, tcc_group string"
    ),
    "quant_cells": f"{_CELL_LOCATION_SCHEMA}, intensity double, identification string, measured_at timestamp",
    "zscore_cells": f"{_CELL_LOCATION_SCHEMA}, zscore double",
    "matrix_lines": "file_path string, line_no int, line_text string",
    "external_files": "file_path string, first_col int, end_col int, file_text string",
    "target_settings": (
        "target_name string, split_size double, l1_ratios array<double>, c_values array<double>, "
        "elnet_repeats int, nested_repeats int, run_date date, feature_list string, old_feature_list string"
    ),
    "split_columns": "gene_names string, col_no bigint",
    "saved_split": (
        "row_id bigint, sample_name string, split_name string, code_oncotree string, tcc double, "
        "tcc_group string, intensities array<double>"
    ),
    "saved_models": "target_name string, term_name string, coefficient double, scaler_mean double, scaler_var double",
    "fold_coefficients": "run_id bigint, target_name string, fit_no int, term_name string, term_value double",
    "run_predictions": (
        "row_id bigint, run_id bigint, target_name string, split_name string, sample_name string, "
        "code_oncotree string, probability double"
    ),
    "run_files": "file_path string, file_text string, modified_at timestamp",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_study_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_glob(get_table_path(data_dir, name))
    )


def create_study_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new table with its declared schema. Fails if the table already exists."""
    _cast_to_schema(df, name).write.parquet(get_table_path(data_dir, name))


def append_study_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to a table stored as a directory, creating it if it does not exist."""
    _cast_to_schema(df, name).write.mode("append").parquet(
        get_table_path(data_dir, name)
    )


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        *(
            df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
    )


def stream_study_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # A plain path would have to be a directory, whereas a glob also matches a single file. The large
    # maxFileAge keeps the source from ignoring files that arrive with an old modification time.
    return reader.option("maxFileAge", "36500d").parquet(
        get_table_path(literal_glob(data_dir), f"{{{name}}}")
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise a ``ValueError`` listing all required columns that are missing from ``df``."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"{source_name} lacks the required columns {', '.join(missing_cols)}."
        )


def check_study_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail fast if a table is missing or lacks required columns, which an explicit schema would read as null."""
    stored_df = spark.read.parquet(literal_glob(get_table_path(data_dir, name)))
    require_columns(stored_df, StructType.fromDDL(SCHEMAS[name]).names, name)
