"""Parse and validate the manually maintained sample sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.text import parse_number, strip
from panelsmith.operators.latest import keep_latest

# Manually entered placeholders that are treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "NaN",
    "nan",
    "N/A",
    "n/a",
    "None",
    "TBD",
    "notavailable",
    "missing",
)

# Source columns for tumour cell content, in order of precedence.
CONTENT_COLUMNS = ("tcc_bioinfo", "tumor_cell_content")


def _nullable_field(name: str) -> Column:
    return F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name))


def _clean_sample_name() -> Column:
    return F.coalesce(strip(_nullable_field("sample_name")), F.lit(""))


def parse_entries(sheet: DataFrame) -> DataFrame:
    """Parse each row that has a sample name into ``sample_name, sheet_row, class_code, tcc, tcc_group``."""
    return sheet.select(
        _clean_sample_name().alias("sample_name"),
        "sheet_row",
        _nullable_field("code_oncotree").alias("class_code"),
        F.coalesce(*map(parse_number, CONTENT_COLUMNS)).alias("tcc"),
        _nullable_field("tcc_group").alias("tcc_group"),
    ).where("sample_name <> ''")


def get_latest_samples(sheet: DataFrame) -> DataFrame:
    """Return the latest entry for each sample, with ``n_entries``. Nulls are not filled from earlier entries."""
    return keep_latest(
        parse_entries(sheet), ["sample_name"], ["sheet_row"], n_entries=F.count("*")
    )


def get_unnamed_entries(sheet: DataFrame) -> DataFrame:
    """Return the raw rows that have no sample name."""
    return sheet.where(_clean_sample_name() == "")


def unreadable_percentages(sheet: DataFrame) -> DataFrame:
    """Return the tumour cell content fields that are populated but not numeric."""
    fields = sheet.unpivot(
        ["sheet_row", "sample_name"], list(CONTENT_COLUMNS), "column_name", "field_text"
    )
    return fields.where(
        _nullable_field("field_text").isNotNull() & parse_number("field_text").isNull()
    )
