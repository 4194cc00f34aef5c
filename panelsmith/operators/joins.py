"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if its measured size is small enough, otherwise fall back to :func:`salted_join`."""
    (size_bytes,) = lookup_df.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys))
    return salted_join(df, lookup_df, keys, salt_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner-join to a lookup table with one row per key, salting by a hash of the ``salt_by`` column to reduce skew.

    Each lookup row is replicated only for the salt values that occur with its key. ``df`` is read twice.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_share", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    replicated_df = (
        salted_df.select(*keys, "_share").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_share"]).drop("_share")
