"""Sort-based exact deduplication, using only DataFrame functions.

The normalised texts are range-partitioned using sampled splitters. Spark's external sort orders each range so that
equal texts are adjacent, and comparing each full text with the previous one identifies runs of duplicates. The texts
are shuffled once. A group too large for one range spans several, so runs at range boundaries are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions.expressions import typed_literal
from panelsmith.llm.corpus import text_hash, select_texts
from panelsmith.runtime import materialize

ASCII_WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Ranges are hash-partitioned across tasks, so several per task balance the load. The depth bounds the size of the
# splitters, their sample and the merged boundary runs, which are the only data collected or broadcast.
RANGES_PER_TASK = 8
MAX_SPLITTER_DEPTH = 16
SAMPLES_PER_RANGE = 4
SPLITTER_BYTES = 12

# Boundary runs are merged in a two-stage aggregation; each stage groups at most this many copies of a text.
STITCHED_AT_ONCE = 1 << MAX_SPLITTER_DEPTH // 2


def exact_duplicate_groups(
    documents_df: DataFrame,
    ignore_pattern: str = ASCII_WHITE_SPACE,
    prefer_longest: bool = True,
) -> DataFrame:
    """Group documents whose texts are identical after removing all matches of ``ignore_pattern``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the normalised
    text, and ``text_hash``. Exactly one row per group is kept: the longest original text if ``prefer_longest``,
    then the smallest id.

    A null text is treated as empty, and empty texts form one group. Null ids sort last when breaking ties. Duplicate
    rows are counted separately and only one of them is kept. Long texts are compared in full. Other columns are
    ignored, and empty input gives empty output.
    """
    texts_df = select_texts(documents_df, text_hash())
    ranged_df = _with_range_id(
        _normalise_texts(texts_df, ignore_pattern, prefer_longest),
        _sample_splitters(texts_df, ignore_pattern),
    )
    runs_df = materialize(_sorted_runs(ranged_df))
    groups_df = runs_df.join(
        F.broadcast(_merge_boundary_runs(runs_df)), ["range", "run"], "left"
    )
    best_row = F.coalesce("group_best", "run_best")
    return groups_df.select(
        "doc_id",
        best_row["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (
            (best_row["range"] == F.col("range"))
            & (best_row["place"] == F.col("place"))
        ).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _normalise_texts(
    texts_df: DataFrame, ignore_pattern: str, prefer_longest: bool = False
) -> DataFrame:
    content = F.regexp_replace("text", ignore_pattern, "").cast("binary")
    length_sort_key = -F.length("text") if prefer_longest else F.lit(0)
    normalised_df = texts_df.select(
        "doc_id",
        "text_hash",
        length_sort_key.alias("demerit"),
        content.alias("content"),
    )
    return normalised_df.withColumn("text_sha256", F.sha2("content", 256))


def _range_key() -> Column:
    """Build the range partitioning key, which sorts by the leading bytes of the content.

    The digest separates texts with a common prefix, and the id hash acts as a salt to spread large duplicate groups.
    """
    prefix = F.hex(F.substring("content", 1, SPLITTER_BYTES))
    return F.concat_ws(
        " ",
        prefix,
        F.substring("text_sha256", 1, 16),
        F.hex(F.hash("doc_id", "text_hash")),
    )


def _sample_splitters(texts_df: DataFrame, ignore_pattern: str) -> list[list[str]]:
    """Return quantiles of the sampled range keys, arranged as the levels of a binary search tree."""
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = min((RANGES_PER_TASK * n_partitions - 1).bit_length(), MAX_SPLITTER_DEPTH)
    sample_size = SAMPLES_PER_RANGE << depth
    sample_df = texts_df.sample(
        min(1.0, sample_size / max(texts_df.count(), 1)), seed=0
    )
    keys = sorted(
        key
        for (key,) in _normalise_texts(sample_df, ignore_pattern)
        .select(_range_key())
        .collect()
    ) or [""]
    return [
        [keys[len(keys) * (2 * node + 1) >> (level + 1)] for node in range(1 << level)]
        for level in range(depth)
    ]


def _with_range_id(df: DataFrame, splitters: list[list[str]]) -> DataFrame:
    df = df.withColumns({"key": _range_key(), "range": F.lit(0)})
    for level in splitters:
        is_above_splitter = (
            F.col("key") > typed_literal(level, "array<string>")[F.col("range")]
        )
        df = df.withColumn("range", 2 * F.col("range") + is_above_splitter.cast("int"))
    return df.drop("key")


def _sorted_runs(ranged_df: DataFrame) -> DataFrame:
    """Assign each row to its run of equal texts. Only the first and last row of a range retain their content."""
    range_window = Window.partitionBy("range")
    ranged_df = ranged_df.withColumn(
        "leading", F.substring("content", 1, SPLITTER_BYTES)
    )
    content_window = range_window.orderBy(
        "leading",
        "text_sha256",
        "content",
        "demerit",
        F.asc_nulls_last("doc_id"),
        "text_hash",
    )
    previous_content = F.lag("content").over(content_window)
    next_hash = F.lead("text_hash").over(content_window)
    run_starts_df = ranged_df.withColumns(
        {
            "place": F.row_number().over(content_window),
            "starts_run": ~F.col("content").eqNullSafe(previous_content),
            "edge_content": F.when(
                previous_content.isNull() | next_hash.isNull(), F.col("content")
            ),
        }
    ).drop("content", "leading")
    rank_key = F.struct(
        "demerit",
        F.col("doc_id").isNull().alias("nameless"),
        "doc_id",
        "text_hash",
        "range",
        "place",
    )
    cumulative_window = range_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        run_starts_df.withColumn(
            "run_best",
            F.last(F.when(F.col("starts_run"), rank_key), ignorenulls=True).over(
                cumulative_window
            ),
        )
        .withColumn("run", F.col("run_best.place"))
        .withColumn("run_size", F.count("*").over(Window.partitionBy("range", "run")))
        .drop("starts_run", "demerit")
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return the group's best row and size for each range's first and last run, which may continue in other ranges."""
    boundary_runs_df = runs_df.where(
        "edge_content IS NOT NULL AND (place = 1 OR run > 1)"
    )
    partial_groups_df = boundary_runs_df.groupBy(
        "edge_content", F.floor(F.col("range") / STITCHED_AT_ONCE)
    ).agg(
        F.min("run_best").alias("best"),
        F.sum("run_size").alias("size"),
        F.collect_list(F.struct("range", "run")).alias("runs"),
    )
    groups_df = partial_groups_df.groupBy("edge_content").agg(
        F.min("best").alias("group_best"),
        F.sum("size").alias("group_size"),
        F.flatten(F.collect_list("runs")).alias("runs"),
    )
    return groups_df.select(F.inline("runs"), "group_best", "group_size")
