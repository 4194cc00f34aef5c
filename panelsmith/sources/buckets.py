"""Parquet directories bucketed by sample, so that joins on ``sample_name`` do not shuffle them.

Spark only reads bucketing metadata from its catalog, so each directory is registered under a unique temporary name
while it is written or opened. These are external tables, so dropping them does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from panelsmith.runtime import make_scratch_path
from panelsmith.sources.filesystem import Folder

SAMPLE_KEY = "sample_name"

# Unless this option is false, Spark treats brackets and asterisks in a table path as glob patterns.
_GLOB_PATHS_OPTION = "__globPaths__"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, so that buckets are co-partitioned with the shuffled side of a join."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_by_sample(df: DataFrame, shuffled: bool = False) -> DataFrame:
    """Materialize a DataFrame in the shared directory, bucketed by sample with one file per bucket.

    Spark skips the shuffle when it can infer that the input is already hash-partitioned by sample. Set ``shuffled``
    if it is but Spark cannot infer that.
    """
    return materialize_bucketed(
        (
            df
            if shuffled
            else df.repartition(get_bucket_count(df.sparkSession), SAMPLE_KEY)
        ),
        SAMPLE_KEY,
    )


def materialize_bucketed(df: DataFrame, key: str, **options: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory, bucketed by ``key``. Each task writes one file per bucket it holds."""
    spark = df.sparkSession
    path = make_scratch_path(spark, f"by-{key}")
    n_buckets = get_bucket_count(spark)
    save_buckets(spark, n_buckets, df.write.options(**options), path, key)
    return read_bucketed_table(spark, n_buckets, df.schema, path, key)


def save_buckets(
    spark: SparkSession,
    n_buckets: int,
    writer: DataFrameWriter,
    path: str,
    key: str = SAMPLE_KEY,
) -> None:
    """Write bucketed Parquet to a new directory, with the bucket ID encoded in each file name."""
    with _temp_table_name(spark) as table_name:
        bucketed_writer = (
            writer.format("parquet")
            .option(_GLOB_PATHS_OPTION, False)
            .bucketBy(n_buckets, key)
        )
        bucketed_writer.saveAsTable(table_name, path=Folder(spark, path).qualified())


def read_bucketed_table(
    spark: SparkSession,
    n_buckets: int,
    schema: StructType,
    path: str,
    key: str = SAMPLE_KEY,
) -> DataFrame:
    """Read a bucketed table written by :func:`save_buckets` in any session."""
    location = Folder(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true, {_GLOB_PATHS_OPTION} false) "
            f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.panelsmith_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
