"""Corpus table reader, and the column expressions and filters shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm.joins import skew_aware_join
from panelsmith.runtime import materialize
from panelsmith.sources.filesystem import literal_glob
from panelsmith.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` with all its columns."""
    return spark.read.parquet(literal_glob(get_table_path(data_dir, table_name)))


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def select_texts(documents_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns``, dropping the rest to avoid name collisions."""
    return documents_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def unique_column_name(df: DataFrame, suffix: str) -> str:
    """Return a temporary column name that is longer than any in ``df``, and so cannot collide."""
    return "_" * max(map(len, df.columns)) + suffix


def row_key() -> Column:
    """Return a struct of ``doc_id`` and ``text_hash``, for use as a null-safe join key."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())


def consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls, non-binary values and ids with conflicting labels."""
    valid_df = labels_df.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.where("label = highest").drop("highest")


def filter_by_verdicts(documents_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Filter ``documents_df`` to the rows that an operator marked as kept, preserving all columns.

    ``verdicts_df`` must have ``doc_id``, ``text_hash`` and ``kept`` for every row. Rows with the same id and text
    are deduplicated: one is returned if any of them is kept.
    """
    join_key = unique_column_name(documents_df, "row")
    verdict_summary_df = verdicts_df.groupBy(
        F.struct("doc_id", "text_hash").alias(join_key)
    ).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    affected_keys_df = materialize(verdict_summary_df.where("NOT kept OR n_rows > 1"))
    keyed_df = documents_df.withColumn(join_key, row_key())
    result_df = skew_aware_join(
        keyed_df, affected_keys_df, [join_key], "n_rows", "left_anti"
    )
    duplicate_keys_df = affected_keys_df.where("kept")
    if duplicate_keys_df.count():
        result_df = result_df.unionByName(
            skew_aware_join(
                keyed_df, duplicate_keys_df, [join_key], "n_rows", "left_semi"
            ).dropDuplicates([join_key])
        )
    return result_df.drop(join_key)


def drop_flagged(
    documents_df: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    drop_condition: Column,
) -> DataFrame:
    """Drop documents for which a row-wise operator's output meets ``drop_condition``, preserving all columns.

    The operator receives each text's hash as its ``doc_id``, so null and duplicate ids do not affect the result.
    """
    join_key = unique_column_name(documents_df, "hash")
    evaluated_df = operator(documents_df.select(text_hash().alias("doc_id"), "text"))
    flagged_df = materialize(
        evaluated_df.where(drop_condition)
        .groupBy(F.col("doc_id").alias(join_key))
        .count()
    )
    return skew_aware_join(
        documents_df.withColumn(join_key, text_hash()),
        flagged_df,
        [join_key],
        "count",
        "left_anti",
    ).drop(join_key)
