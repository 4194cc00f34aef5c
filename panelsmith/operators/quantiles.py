"""Exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.operators.ranking import running_total
from panelsmith.runtime import create_local_df

# Spark's exact percentile holds a group's values in one task's memory, so it is only used for groups up to this size.
MAX_IN_MEMORY_VALUES = 100_000

# Maximum number of oversized groups to separate with a broadcast join. Above this, all groups use the distributed sort.
MAX_COLLECTED_GROUPS = 100_000


def exact_quantiles(
    df: DataFrame,
    by: str,
    value_col: str,
    probabilities: Mapping[str, float],
    max_in_memory_values: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Return one row per group with a non-null value, and one quantile column per entry of ``probabilities``.

    The quantile for probability p lies at position p * (n - 1) of the sorted values, interpolated linearly.
    Oversized groups are sorted across tasks. ``df`` is scanned more than once.
    """
    values_df = df.select(by, F.col(value_col).alias("value")).where(
        "value IS NOT NULL"
    )
    oversized_df = (
        values_df.groupBy(by)
        .count()
        .where(F.col("count") > max_in_memory_values)
        .select(by)
    )
    oversized_keys = oversized_df.take(MAX_COLLECTED_GROUPS + 1)
    if not oversized_keys:
        return _in_memory_quantiles(values_df, by, probabilities)
    if len(oversized_keys) > MAX_COLLECTED_GROUPS:
        return _distributed_quantiles(values_df, by, probabilities)
    broadcast_keys = F.broadcast(
        create_local_df(df.sparkSession, oversized_keys, oversized_df.schema)
    )
    return _in_memory_quantiles(
        values_df.join(broadcast_keys, by, "left_anti"), by, probabilities
    ).unionByName(
        _distributed_quantiles(
            values_df.join(broadcast_keys, by, "left_semi"), by, probabilities
        )
    )


def _in_memory_quantiles(
    values_df: DataFrame, by: str, probabilities: Mapping[str, float]
) -> DataFrame:
    quantiles_df = values_df.groupBy(by).agg(
        F.percentile("value", list(probabilities.values())).alias("quantiles")
    )
    return quantiles_df.select(
        by,
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(probabilities)
        ),
    )


def _distributed_quantiles(
    values_df: DataFrame, by: str, probabilities: Mapping[str, float]
) -> DataFrame:
    ranked_df = running_total(
        values_df.groupBy(by, "value").count(), [by], ["value"], F.col("count")
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("preceding") <= index, F.col("value")))

    def quantile(probability: float) -> Column:
        position = probability * (F.col("total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    return ranked_df.groupBy(by).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
