"""Partitioning for high-cardinality aggregations, in which nearly every row is its own group.

Spark sizes tasks by compressed bytes and runs a partial aggregation before the shuffle. A long-format measurement
table takes two or three bytes per row, so each task sorts or hashes tens of millions of rows and spills them with
almost no reduction. Repartitioning by row count first lets the table be aggregated once, in memory.

Shuffled individually, these rows take ten times their stored size. Rows with the same first key can therefore be
packed into bundles with one array per column, which store the key once and compress far better.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.runtime import batch_by_size

# This many narrow rows take 200 to 300 MB to sort or hash.
ROWS_PER_TASK = 1_500_000
SAMPLE_ROWS_PER_TASK = 128

# Number of rows that a task packs at a time, which also caps the size of a bundle.
BUNDLE_CHUNK_ROWS = 2**17

SALT_COLUMN = "_key_share"


class Spread(NamedTuple):
    """A DataFrame and its grouping ``keys``. Both may include :data:`SALT_COLUMN`, which never splits a group."""

    rows: DataFrame
    keys: list[str]


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], bundled: bool = False
) -> Spread:
    """Co-locate the rows of each key in partitions of about :data:`ROWS_PER_TASK` rows.

    Rows are partitioned by the first key so that they compress well, and its skewed values are salted. Sizes are
    estimated eagerly from a sample of the keys, which only affects partitioning. Small inputs are returned unchanged.
    So are inputs in which a single key would overload a task, because partial aggregation is what reduces such a key.

    With ``bundled``, rows are packed into arrays for the shuffle. The resulting rows are the same.
    """
    first_key = keys[0]
    fraction = min(1.0, SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK)
    key_sizes = (
        df.select(*keys)
        .sample(fraction, 0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_size"))
    )
    rollup_df = key_sizes.rollup(first_key).agg(
        F.grouping(first_key).alias("is_total"),
        F.sum("_size").alias("n_rows"),
        F.max("_size").alias("largest"),
    )
    large_groups = (
        rollup_df.where(F.col("n_rows") > ROWS_PER_TASK / 4)
        .withColumn(first_key, F.xxhash64(first_key))
        .collect()
    )
    total = next((group for group in large_groups if group.is_total), None)
    if (
        total is None
        or total.n_rows <= ROWS_PER_TASK
        or total.largest > 2 * ROWS_PER_TASK
    ):
        return Spread(df, list(keys))

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(total.n_rows / ROWS_PER_TASK / n_cores)
    skewed_key_hashes = [
        group[first_key] for group in large_groups if not group.is_total
    ]
    if not skewed_key_hashes:
        return Spread(
            _repartition_rows(df, n_partitions, [first_key], bundled), list(keys)
        )
    salted_df = df.withColumn(
        SALT_COLUMN,
        F.when(F.xxhash64(first_key).isin(skewed_key_hashes), F.hash(*keys)),
    )
    return Spread(
        _repartition_rows(salted_df, n_partitions, [first_key, SALT_COLUMN], bundled),
        [*keys, SALT_COLUMN],
    )


def _repartition_rows(
    df: DataFrame, n_partitions: int, by: list[str], bundled: bool
) -> DataFrame:
    """Repartition on ``by``. Bundles are exploded with built-in functions so that Spark keeps the output partitioning."""
    if not bundled:
        return df.repartition(n_partitions, *by)
    value_cols = [name for name in df.columns if name not in by]
    schema = df.select(
        *by, *(F.array(name).alias(name) for name in value_cols)
    ).schema.toNullable()
    bundles = df.mapInArrow(partial(_bundle_rows, by, value_cols), schema).repartition(
        n_partitions, *by
    )
    return bundles.select(*by, F.inline(F.arrays_zip(*value_cols))).select(*df.columns)


def _bundle_rows(
    by: list[str], carried: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batch_by_size(batches, len, BUNDLE_CHUNK_ROWS):
        for batch in pa.Table.from_batches(chunk).combine_chunks().to_batches():
            group_ids = np.zeros(len(batch), np.int64)
            for name in by:
                group_ids = (
                    group_ids * len(batch)
                    + batch[name].dictionary_encode("encode").indices.to_numpy()
                )
            order = np.argsort(group_ids, kind="stable")
            offsets = np.flatnonzero(np.diff(group_ids[order], prepend=-1, append=-1))
            arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name].take(order))
                for name in carried
            }
            yield pa.record_batch(
                {
                    **{name: batch[name].take(order[offsets[:-1]]) for name in by},
                    **arrays,
                }
            )
