"""Exact ranks and running totals within groups of any size.

A plain window processes a whole group in one task. These operators range-partition the rows instead: each
range is summed, the sums are accumulated into offsets, and each range is then ranked independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions.draws import random_bits
from panelsmith.runtime import materialize


def running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight`` over a group's earlier rows, and ``total``, the sum over all its rows.

    ``order_by`` must be unique within a group and ``by`` must not be null.
    """
    # Range boundaries are sampled, so materialize them before two branches of the plan depend on them.
    ranged_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return running_total_by_range(ranged_df, by, order_by, weight)


def shuffle_within_groups(
    df: DataFrame, by: Sequence[str], key: str, seed: int, purpose: str
) -> DataFrame:
    """Give each group a reproducible random order, adding a zero-based ``position`` and ``group_size``.

    The order depends only on ``seed``, ``purpose`` and ``key``. ``df`` is scanned twice.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    range_bits = (4 * n_partitions).bit_length()
    random_key = random_bits(seed, purpose, key)
    ranged_df = df.withColumns(
        {"_draw": random_key, "_range": F.shiftright(random_key, 64 - range_bits)}
    )
    ranked_df = running_total_by_range(ranged_df, by, ["_draw", key], F.lit(1))
    return ranked_df.drop("_draw").withColumnsRenamed(
        {"preceding": "position", "total": "group_size"}
    )


def running_total_by_range(
    ranged_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Compute :func:`running_total` for rows that already have a ``_range``, ordering by it and then by ``order_by``."""
    group_window = Window.partitionBy(*by)
    offsets = (
        ranged_df.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *by,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window already requires a shuffle by range, so a shuffle hash join can share that exchange.
    return (
        ranged_df.join(offsets.hint("shuffle_hash"), [*by, "_range"])
        .withColumn(
            "preceding",
            F.col("_offset") + F.sum(weight).over(cumulative_window) - weight,
        )
        .drop("_range", "_offset")
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).where(f"{rank_col} <= {k}")
