"""File tracking for incremental processing. Files are identified by path, size and modification time."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.runtime import materialize
from panelsmith.sources.filesystem import literal_glob
from panelsmith.sources.outputs import Merge, JobOutputs, UpsertTable
from panelsmith.sources.tables import read_study_table, get_table_path

# Filter the scan by path for up to this many new files. Beyond that, filter by their earliest modification time.
LISTED_FILES = 1_000

_FILE_KEY_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short digest that changes when any file at or under ``paths`` is added, removed or rewritten."""
    n_files, digest = (
        _files(spark, paths)
        .agg(F.count("*"), F.bit_xor(F.xxhash64(*_FILE_KEY_COLUMNS)))
        .first()
    )
    return f"{n_files}:{digest}"


def process_new_files(
    outputs: JobOutputs,
    data_dir: str,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``process_batch`` on the rows of a study table's new files, if any, then mark those files as processed.

    State is stored in ``applied_files/<name>``. Delivery is at least once: rows can be replayed after an interrupted
    run or when there are more than ``LISTED_FILES`` new files, so ``process_batch`` must be idempotent.
    """
    state_table = UpsertTable(
        outputs.spark,
        outputs.path(f"applied_files/{name}"),
        Merge(_FILE_KEY_COLUMNS, _FILE_KEY_COLUMNS),
    )
    files_df = _files(outputs.spark, [get_table_path(data_dir, name)])
    new_files_df = materialize(
        files_df.join(
            state_table.read(if_absent=files_df.schema), _FILE_KEY_COLUMNS, "left_anti"
        )
    )
    new_paths = [row.file_path for row in new_files_df.take(LISTED_FILES + 1)]
    if not new_paths:
        return
    is_new = F.col("_metadata.file_path").isin(new_paths)
    if len(new_paths) > LISTED_FILES:
        (min_mtime_micros,) = new_files_df.agg(
            F.min(F.unix_micros("file_modification_time"))
        ).first()
        is_new = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_mtime_micros)
        )
    process_batch(read_study_table(outputs.spark, data_dir, name).where(is_new))
    state_table.upsert(new_files_df)


def _files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    files_df = spark.read.load(
        [literal_glob(path) for path in paths],
        format="binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.select(*(f"_metadata.{name}" for name in _FILE_KEY_COLUMNS))
