"""Clean raw measurement batches and deduplicate them to the latest cell per sample and feature."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.expressions import evaluate_once
from panelsmith.functions.numeric import finite_or_null
from panelsmith.functions.proteomics import parse_peptide_count, parse_sample_id
from panelsmith.operators.latest import keep_latest_in_bulk
from panelsmith.operators.matrix import Matrix
from panelsmith.operators.partial_vectors import materialize_vectors
from panelsmith.runtime import MAX_FEATURES, collect_bounded

CELL_KEY = ("sample_name", "feature")

# A row's position in the source batches. Later rows supersede earlier ones; rows at the same position are duplicates.
SOURCE_ORDER_COLUMNS = ("batch_id", "line_no", "col_no")


def _has_valid_keys() -> Column:
    header = F.col("sample_header")
    # Fast path: parsing never strips digits, so most headers pass the filter without being parsed.
    has_digit = reduce(or_, [*map(header.endswith, digits), header.rlike("[0-9]")])
    return (F.col("gene_names") != "") & (has_digit | (parse_sample_id(header) != ""))


def _normalize_keys(raw_df: DataFrame) -> DataFrame:
    key_columns = {
        "sample_name": parse_sample_id(F.col("sample_header")),
        "feature": F.col("gene_names"),
    }
    return raw_df.where(_has_valid_keys()).withColumns(key_columns).drop("gene_names")


def quant_rows(raw_df: DataFrame) -> DataFrame:
    """Return the quantification rows that have valid keys, with a finite or null ``intensity`` and a ``peptides`` count."""
    cleaned_columns = {
        "intensity": finite_or_null(F.col("intensity")),
        "peptides": parse_peptide_count(F.col("identification")),
    }
    return _normalize_keys(raw_df).withColumns(cleaned_columns).drop("identification")


def zscore_rows(raw_df: DataFrame) -> DataFrame:
    """Return the z-score rows that have valid keys, with a finite or null ``zscore``."""
    return _normalize_keys(raw_df).withColumn("zscore", finite_or_null(F.col("zscore")))


def unidentified_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that are missing a feature or a sample id."""
    return raw_df.where(~F.coalesce(_has_valid_keys(), F.lit(False)))


def get_latest_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest row for each sample and feature, even if its value is null."""
    required_columns = dict.fromkeys([*CELL_KEY, *SOURCE_ORDER_COLUMNS, *columns])
    return keep_latest_in_bulk(
        df.select(*required_columns), CELL_KEY, SOURCE_ORDER_COLUMNS
    ).select(*CELL_KEY, *columns)


def measured_ids(raw_df: DataFrame) -> DataFrame:
    """Return the distinct ``sample_name`` values that have a cell. Each header is parsed once rather than per row."""
    headers_df = raw_df.where("gene_names <> ''").select("sample_header").distinct()
    names_df = headers_df.select(
        evaluate_once(parse_sample_id(F.col("sample_header"))).alias("sample_name")
    )
    return names_df.where("sample_name <> ''").distinct()


def collect_feature_names(df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct feature names in ascending order."""
    feature_rows = collect_bounded(
        df.select("feature").distinct(), MAX_FEATURES, "features"
    )
    return tuple(sorted(row.feature for row in feature_rows))


def materialize_matrix(
    df: DataFrame,
    value_column: str,
    features: Sequence[str] | None = None,
    also: Sequence[str] = (),
) -> Matrix:
    """Build a vector of the latest values for each measured sample, over the given ``features`` (default: all).

    Vectors are assembled eagerly in a single shuffle and bucketed by sample. Rows that still have a
    ``sample_header`` are packed by that column, so that it is parsed once per vector rather than once per cell.
    """
    order_by = SOURCE_ORDER_COLUMNS
    if features is None:
        features, sort_key = _get_features_and_sort_key(df)
        if sort_key is not None:
            df = df.withColumn("_place", sort_key)
            order_by = ["_place"]
    if "sample_header" not in df.columns:
        return materialize_vectors(df, value_column, features, order_by, also)
    header_keyed_df = df.withColumn("sample_name", F.col("sample_header"))
    return materialize_vectors(
        header_keyed_df,
        value_column,
        features,
        order_by,
        also,
        parse_sample_id(F.col("sample_name")),
    )


def _get_features_and_sort_key(df: DataFrame) -> tuple[tuple[str, ...], Column | None]:
    """Return the feature names (as in :func:`collect_feature_names`) and a bit-packed sort key, in a single scan.

    The key orders rows like :data:`SOURCE_ORDER_COLUMNS`, and is None if they do not fit in a non-negative bigint.
    Packing them helps because every column of a cell adds time and memory when building partial vectors.
    """
    bitmasks_df = df.groupBy("feature").agg(
        *(
            F.coalesce(F.bit_or(name), F.lit(0)).alias(name)
            for name in SOURCE_ORDER_COLUMNS
        )
    )
    feature_rows = collect_bounded(bitmasks_df, MAX_FEATURES, "features")
    features = tuple(sorted(row.feature for row in feature_rows))
    masks = [
        reduce(or_, (row[name] for row in feature_rows), 0)
        for name in SOURCE_ORDER_COLUMNS
    ]
    if min(masks) < 0 or sum(mask.bit_length() for mask in masks) > 63:
        return features, None
    sort_key = F.lit(0).cast("bigint")
    for name, mask in zip(SOURCE_ORDER_COLUMNS, masks):
        sort_key = F.shiftleft(sort_key, mask.bit_length()) + F.col(name)
    return features, sort_key
