"""Join helpers that check row counts before broadcasting and avoid shuffling a hot key to a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Both limits assume narrow rows (a few numbers or short strings). They affect the join strategy, never the result.
MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small. Otherwise its join shuffles."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    weight_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one narrow row per key and its row count in ``weight_col``.

    A small lookup table is broadcast in full. For a large one, only the hot keys are broadcast and the rest are
    shuffled. A key is hot if it has over ``1 / MAX_HOT_KEYS`` of the total weight, which bounds the broadcast size.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    n_keys, n_rows = lookup_df.agg(F.count("*"), F.sum(weight_col)).first()
    if n_keys <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_keys_df = F.broadcast(
        lookup_df.where(F.col(weight_col) > n_rows / MAX_HOT_KEYS)
    )
    shuffled_df = df.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys, how)
    if how == "left_anti":
        return shuffled_df
    return shuffled_df.unionByName(
        df.join(hot_keys_df, keys, "left_semi" if how == "left_semi" else "inner")
    )
