"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.operators.spreading import SALT_COLUMN, repartition_by_keys


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order`` for each key, preserving any null values in that row.

    ``aggregates`` are computed over all of a key's rows and replace columns of the same name. This uses an
    aggregation rather than a window, so partial aggregation reduces a key with millions of rows to one row
    per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *aggregates)]
    latest = F.expr(
        f"max(struct({', '.join(dict.fromkeys([*order, *value_cols]))})) AS latest"
    )
    grouped = rows.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.selectExpr(
        *keys, *(f"latest.{name}" for name in value_cols), *aggregates
    )


def keep_latest_in_bulk(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Apply :func:`keep_latest` to a long, narrow table with bounded task sizes. The key columns are read twice."""
    return keep_latest(
        *repartition_by_keys(rows, keys, bundled=True), order, **aggregates
    ).drop(SALT_COLUMN)
