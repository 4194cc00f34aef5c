"""Parse wide matrix files, loaded as one row per line, where each file has its own header.

Headers are parsed once per file and joined to the lines by file and section (a fixed-size range of lines),
so even a single large file is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.expressions import evaluate_once
from panelsmith.functions.proteomics import parse_peptide_count, parse_sample_id
from panelsmith.functions.text import parse_number, split_fields

QUANT_FOLDER = "quant/"
ZSCORE_FOLDER = "zscore/"

# Field separator by file extension. Extensions are matched case-insensitively.
SEPARATORS = {".csv": ",", ".tsv": "\t", ".txt": "\t"}

SECTION_LINES = 2_048


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Return the lines of files under ``folder``, either :data:`QUANT_FOLDER` or :data:`ZSCORE_FOLDER`."""
    return lines.where(F.col("file_path").startswith(folder))


def _separator() -> Column:
    path = F.lower("file_path")
    return F.coalesce(
        *(
            F.when(path.endswith(extension), sep)
            for extension, sep in SEPARATORS.items()
        )
    )


def _fields() -> Column:
    line = F.col("line_text")
    separators = sorted(set(SEPARATORS.values()))
    return F.coalesce(
        *(
            F.when(F.col("separator") == sep, split_fields(line, sep))
            for sep in separators
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each readable file's ``separator``, ``n_fields`` and sample ``ids`` (all fields after the first)."""
    return (
        lines.where("line_no = 0")
        .withColumn("separator", _separator())
        .where("separator IS NOT NULL")
        .withColumn(
            "ids",
            evaluate_once(
                F.transform(_fields(), lambda header: parse_sample_id(header))
            ),
        )
        .selectExpr(
            "file_path",
            "separator",
            "size(ids) AS n_fields",
            "slice(ids, 2, size(ids)) AS ids",
        )
    )


def _add_column_blocks(headers: DataFrame) -> DataFrame:
    """Split a quantification file's sample columns into intensities (first half) and evidence (second half)."""
    evidence_ids = F.expr("reverse(slice(ids, int(size(ids) / 2) + 1, size(ids)))")
    return headers.withColumn(
        "evidence_ids_from_end", evaluate_once(evidence_ids)
    ).selectExpr("* EXCEPT (ids)", "slice(ids, 1, int(size(ids) / 2)) AS value_ids")


def _parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    sectioned = lines.withColumn("section", F.expr(f"line_no DIV {SECTION_LINES}"))
    section_headers = (
        sectioned.select("file_path", "section")
        .distinct()
        .join(headers, "file_path")
        .hint("shuffle_hash")
    )
    joined = sectioned.where("line_no <> 0 AND line_text <> ''").join(
        section_headers, ["file_path", "section"]
    )
    return joined.withColumn("fields", evaluate_once(_fields()))


def _explode_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Explode each valid line into one row per entry in the header's ``columns``."""
    return (
        _parse_data_lines(lines, headers)
        .where("fields[0] <> '' AND size(fields) <= n_fields")
        .selectExpr(
            "file_path",
            "line_no",
            "inline_outer(columns)",
            "fields[0] AS feature",
            "fields",
        )
        .where("sample_name <> ''")
    )


def melt_quant_lines(lines: DataFrame) -> DataFrame:
    """Unpivot quantification files to ``file_path, line_no, col_no, sample_name, feature, intensity, peptides``.

    Evidence is matched to intensities by sample ID, not by position. If a sample has several evidence columns,
    the last one is used.
    """
    headers = _add_column_blocks(_parse_headers(lines)).selectExpr(
        "file_path",
        "separator",
        "n_fields",
        """transform(value_ids, (id, i) -> struct(
               i + 1 AS col_no,
               id AS sample_name,
               n_fields - int(nullif(array_position(evidence_ids_from_end, id), 0)) AS evidence_col
           )) AS columns""",
    )
    evidence = F.expr("nullif(get(fields, evidence_col), '')")
    value_cols = {
        "intensity": parse_number(F.get("fields", "col_no")),
        "peptides": F.when(
            F.col("evidence_col").isNotNull(), parse_peptide_count(evidence)
        ),
    }
    return (
        _explode_cells(lines, headers)
        .withColumns(value_cols)
        .drop("fields", "evidence_col")
    )


def melt_zscore_lines(lines: DataFrame) -> DataFrame:
    """Unpivot z-score files to ``file_path, line_no, col_no, sample_name, feature, zscore``."""
    headers = _parse_headers(lines).selectExpr(
        "* EXCEPT (ids)",
        "transform(ids, (id, i) -> struct(i + 1 AS col_no, id AS sample_name)) AS columns",
    )
    return (
        _explode_cells(lines, headers)
        .withColumn("zscore", parse_number(F.get("fields", "col_no")))
        .drop("fields")
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Return the unreadable files with their rejection ``reason``."""
    files = lines.groupBy("file_path").agg(F.expr("bool_or(line_no = 0) AS has_header"))
    reason = F.when(_separator().isNull(), "unsupported_extension").when(
        ~F.col("has_header"), "no_header"
    )
    return files.select("file_path", reason.alias("reason")).where("reason IS NOT NULL")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed data lines of readable files with their quarantine ``reason``."""
    reason = "CASE WHEN size(fields) > n_fields THEN 'overlong' WHEN fields[0] = '' THEN 'no_feature' END AS reason"
    flagged = _parse_data_lines(lines, _parse_headers(lines)).selectExpr(
        "file_path", "line_no", "line_text", reason
    )
    return flagged.where("reason IS NOT NULL")


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each file's ``status``, plus field, line and feature counts for readable files."""
    headers = _add_column_blocks(_parse_headers(lines)).selectExpr(
        "file_path",
        "separator",
        "n_fields",
        """sort_array(array_except(value_ids, array(''))) =
           sort_array(array_except(evidence_ids_from_end, array(''))) AS paired""",
    )
    count_exprs = {
        "n_lines": "count(*)",
        "n_short": "count_if(size(fields) < n_fields)",
        "n_overlong": "count_if(size(fields) > n_fields)",
        "n_features": "count(DISTINCT nullif(fields[0], ''))",
    }
    file_stats = (
        _parse_data_lines(lines, headers)
        .groupBy("file_path")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    files = (
        lines.select("file_path")
        .distinct()
        .withColumn("supported", _separator().isNotNull())
    )
    return (
        files.join(headers, "file_path", "left")
        .join(file_stats, "file_path", "left")
        .selectExpr(
            "file_path",
            f"""CASE WHEN NOT supported THEN 'unsupported_extension'
                     WHEN n_fields IS NULL THEN 'no_header'
                     WHEN n_fields < 2 THEN 'no_samples'
                     WHEN n_lines IS NULL THEN 'no_rows'
                     WHEN startswith(file_path, '{QUANT_FOLDER}') AND NOT paired THEN 'unpaired_blocks'
                     ELSE 'ok' END AS status""",
            "bigint(n_fields) AS n_fields",
            *(
                f"IF(n_fields IS NULL, NULL, coalesce({name}, 0)) AS {name}"
                for name in count_exprs
            ),
        )
    )
