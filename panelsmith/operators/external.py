"""Parse cohorts from external studies: wide CSV files, each with a range of intensity columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions import aggregates
from panelsmith.functions.expressions import evaluate_once, typed_literal
from panelsmith.functions.proteomics import parse_sample_id
from panelsmith.functions.text import field_at, parse_number, split_fields, split_lines
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.latest import keep_latest
from panelsmith.operators.matrix import Matrix, assemble_matrix
from panelsmith.operators.model_blocks import ModelBlocks
from panelsmith.operators.models import ModelList
from panelsmith.runtime import materialize

# Header of the column that holds the protein name.
FEATURE_COLUMN = "Gene names"


class ExternalCohorts(NamedTuple):
    """External cohort data. ``files`` follows the ``external_files`` schema, with one file's full text per row.

    Arbitrarily large files can be passed as ``lines`` instead (``file_path``, ``line`` and ``line_no`` for ordering), in
    which case ``file_text`` holds only the header. Any line identical to the header is treated as a header line.
    """

    files: DataFrame
    lines: DataFrame | None = None


def _with_header(files: DataFrame) -> DataFrame:
    """Add the ``header`` fields and the feature column index ``key_col``, which is negative or null for unusable files."""
    first_line = F.regexp_replace(F.substring_index("file_text", "\n", 1), r"\r\z", "")
    parsed = files.withColumn("header", evaluate_once(split_fields(first_line, ",")))
    return parsed.withColumn(
        "key_col",
        evaluate_once(F.array_position("header", FEATURE_COLUMN).cast("int") - 1),
    )


def _filter_usable_files(files: DataFrame) -> DataFrame:
    return _with_header(files).where("key_col >= 0")


def unusable_files(cohorts: ExternalCohorts) -> DataFrame:
    """Return the files that have no text or no feature column, with the ``reason``."""
    return (
        _with_header(cohorts.files)
        .where("key_col IS NULL OR key_col < 0")
        .selectExpr(
            "file_path",
            "IF(file_text IS NULL, 'no_text', 'no_feature_column') AS reason",
        )
    )


def materialize_feature_subset(
    cohorts: ExternalCohorts, features: Sequence[str]
) -> ExternalCohorts:
    """Materialize the cohorts, keeping only each file's header and the lines for the given features."""
    files = cohorts.files
    if cohorts.lines is not None:
        return ExternalCohorts(
            files,
            materialize(
                _read_feature_lines(cohorts, features).select(cohorts.lines.columns)
            ),
        )
    feature_array = typed_literal(list(features), "array<string>")

    def should_keep(line: Column, line_no: Column) -> Column:
        return (line_no == 0) | (
            (F.col("key_col") >= 0)
            & F.array_contains(feature_array, _extract_feature(line))
        )

    filtered_text = F.array_join(
        F.filter(split_lines("file_text"), should_keep), "\r\n"
    )
    return ExternalCohorts(
        materialize(
            _with_header(files)
            .withColumn("file_text", filtered_text)
            .select(*files.columns)
        )
    )


def _with_sample_ids(files: DataFrame) -> DataFrame:
    """Return the usable files with their sample ``ids``, parsed from the header starting at ``first_col``."""
    sample_headers = F.expr(
        "slice(header, first_col + 1, greatest(0, least(end_col, size(header)) - first_col))"
    )
    return (
        _filter_usable_files(files)
        .withColumn("first_col", F.expr("least(greatest(first_col, 0), size(header))"))
        .withColumn(
            "ids",
            evaluate_once(
                F.transform(sample_headers, lambda header: parse_sample_id(header))
            ),
        )
    )


def _read_lines(cohorts: ExternalCohorts, *extra_cols: str) -> DataFrame:
    """Return each ``line`` of the usable files with its ``feature`` (null for headers) and sample column positions.

    Only the feature is parsed here. The other fields are parsed after a file's lines have been distributed across
    tasks. The file's sample ``ids`` are included only if listed in ``extra_cols``.
    """
    unnamed_positions = F.expr(
        "array_compact(transform(ids, (id, position) -> IF(id = '', first_col + position, NULL)))"
    )
    files = _with_sample_ids(cohorts.files).withColumns(
        {"n_columns": F.size("ids"), "nameless": unnamed_positions}
    )
    layout_cols = ["first_col", "n_columns", "nameless", *extra_cols]
    if cohorts.lines is None:
        lines = files.select(
            "*", F.posexplode(split_lines("file_text")).alias("line_no", "line")
        )
        is_header = F.col("line_no") == 0
    else:
        file_layouts = files.select(
            "file_path",
            "key_col",
            F.xxhash64("file_text").alias("header_hash"),
            *layout_cols,
        )
        lines = lookup_join(cohorts.lines, file_layouts, ["file_path"], "line")
        is_header = F.xxhash64("line") == F.col("header_hash")
    parsed = lines.withColumn(
        "feature", evaluate_once(F.when(~is_header, _extract_feature(F.col("line"))))
    )
    return parsed.select("file_path", "feature", "line_no", "line", *layout_cols)


def _read_feature_lines(cohorts: ExternalCohorts, features: Sequence[str]) -> DataFrame:
    """Return the lines for the given features. Headers are kept so that files with no matches are not dropped."""
    is_requested = F.array_contains(
        typed_literal(list(features), "array<string>"), F.col("feature")
    )
    return _read_lines(cohorts).where(F.isnull("feature") | is_requested)


def _extract_feature(line: Column) -> Column:
    return field_at(line, F.col("key_col"), ",")


def _explode_cells(lines: DataFrame, *extra_cols: Column) -> DataFrame:
    return (
        keep_latest(lines.where("n_columns > 0"), ["file_path", "feature"], ["line_no"])
        .withColumn("fields", split_fields(F.col("line"), ","))
        .selectExpr(
            "*",
            "explode(array_except(sequence(first_col, first_col + n_columns - 1), nameless)) AS col_no",
        )
        .withColumn("intensity", parse_number(F.get("fields", "col_no")))
        .select("file_path", "col_no", "feature", *extra_cols, "intensity")
    )


def parse_external_cells(cohorts: ExternalCohorts) -> DataFrame:
    """Unpivot to ``file_path, col_no, feature, sample_name, intensity``, keeping the last line per file and feature."""
    return _explode_cells(
        _read_lines(cohorts, "ids").where("feature <> ''"),
        F.expr("ids[col_no - first_col] AS sample_name"),
    )


def build_external_matrix(cohorts: ExternalCohorts, features: Sequence[str]) -> Matrix:
    """Build a matrix with one vector of ``features`` per intensity column.

    Sample IDs are joined after the vectors are assembled, so each ID is shuffled once instead of with every line and cell.
    """
    join_keys = ["file_path", "col_no"]
    ids = _with_sample_ids(cohorts.files).selectExpr(
        "file_path", "first_col", "posexplode(ids) AS (position, sample_name)"
    )
    sample_names = ids.selectExpr(
        "file_path", "first_col + position AS col_no", "sample_name"
    )
    matrix = assemble_matrix(
        _explode_cells(_read_feature_lines(cohorts, features)),
        join_keys,
        "intensity",
        features,
    )
    return matrix.with_rows(
        sample_names.hint("shuffle_hash").join(matrix.rows, join_keys)
    )


def compute_feature_coverage(
    cohorts: ExternalCohorts, models: ModelList | ModelBlocks
) -> DataFrame:
    """Count the model features present and list the absent ones, per usable file and model."""
    files = (
        _read_feature_lines(cohorts, models.features)
        .groupBy("file_path")
        .agg(F.collect_set("feature").alias("listed"))
    )
    return (
        models.beside(files.withColumn("listed", F.sort_array("listed")))
        .selectExpr("file_path", "listed", "inline(models)")
        .withColumn("absent", F.sort_array(F.array_except("terms.feature", "listed")))
        .selectExpr(
            "file_path",
            "name AS target_name",
            "bigint(size(terms)) AS n_model_features",
            "bigint(size(terms) - size(absent)) AS n_shared",
            "bigint(size(absent)) AS n_absent",
            "array_join(absent, '|') AS absent_features",
        )
    )


def compute_feature_shifts(
    cohorts: ExternalCohorts, models: ModelList | ModelBlocks
) -> DataFrame:
    """Compute the mean and SD per usable file and model feature, and their shift relative to the model's scaler."""
    cells = _explode_cells(
        _read_feature_lines(cohorts, models.features).where("feature IS NOT NULL")
    )
    feature_stats = cells.groupBy("file_path", "feature").agg(
        F.count("intensity").alias("n_values"),
        aggregates.mean("intensity").alias("cohort_mean"),
        aggregates.population_sd("intensity").alias("cohort_sd"),
    )
    return (
        models.beside(_filter_usable_files(cohorts.files).select("file_path"))
        .selectExpr("file_path", "inline(models)")
        .selectExpr("file_path", "name AS target_name", "inline(terms)")
        .join(feature_stats, ["file_path", "feature"], "left")
        .selectExpr(
            "file_path",
            "target_name",
            "feature",
            "zeroifnull(n_values) AS n_values",
            "cohort_mean",
            "cohort_sd",
            "(cohort_mean - mean) / scale AS mean_shift",
            "cohort_sd / scale AS sd_ratio",
            "coefficient * mean_shift AS score_shift",
        )
    )
