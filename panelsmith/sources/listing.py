"""Distributed listing and reading of directories with many small files, without collecting the listing on one node.

Directories are listed breadth-first, one task per directory. The files are then repartitioned, so reads are spread
across all tasks even for a single directory. Unlike Spark's built-in readers, this also includes empty files, names
that start with ``_`` or ``.``, and names that contain a colon.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.runtime import batch_by_size, create_local_df, materialize, union_all

# Concurrent requests per task. On a remote store, request latency exceeds the transfer time of a small file.
MAX_CONCURRENT_REQUESTS = 8

BATCH_ROWS = 4_096
BATCH_BYTES = 16 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, modified_at timestamp"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


@dataclass(frozen=True)
class ArrowStore:
    """A file system or bucket that tasks access through Arrow. Paths within the store start with ``/``."""

    uri: str

    @classmethod
    def of(cls, qualified_path: str) -> tuple[ArrowStore, str]:
        """Split a fully qualified path into its store and the path within that store."""
        scheme, host, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", qualified_path, re.S
        ).groups(default="")
        return cls(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(host, safe=':@')}/"
        ), path.rstrip("/")

    def has(self, path: str) -> bool:
        """Return whether Arrow can access the store and the path exists in it."""
        try:
            fs, root = self._open()
            return fs.get_file_info(root + path).type != FileType.NotFound
        except (OSError, ValueError, NotImplementedError):
            return False

    def walk(
        self, spark: SparkSession, base_dir: str, dir_filter: Callable[[Column], Column]
    ) -> DataFrame:
        """List each file's ``path``, ``size`` and ``modified_at``, recursing where ``dir_filter`` matches."""
        level_dfs = []
        dirs_df = create_local_df(spark, [(base_dir,)], "path string")
        while not level_dfs or not dirs_df.isEmpty():
            level_dfs.append(materialize(dirs_df.mapInArrow(self._list, _ENTRY_SCHEMA)))
            dirs_df = _repartition_entries(
                level_dfs[-1].where(F.col("is_folder") & dir_filter(F.col("path")))
            )
        return union_all(level_dfs).where("NOT is_folder")

    def look_up(self, paths_df: DataFrame) -> DataFrame:
        """Like :meth:`walk`, for the files in the ``path`` column. Missing files have a null size and timestamp."""
        return (
            _repartition_entries(paths_df)
            .mapInArrow(self._look_up, _ENTRY_SCHEMA)
            .where("NOT is_folder")
        )

    def read(self, entries_df: DataFrame) -> DataFrame:
        """Add a ``content`` column with each file's bytes, or null if the file cannot be read."""
        return _repartition_entries(entries_df).mapInArrow(
            self._read, f"{_ENTRY_SCHEMA}, content binary"
        )

    def _open(self) -> tuple[FileSystem, str]:
        fs, root = FileSystem.from_uri(self.uri)
        return fs, root.rstrip("/")

    def _list(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = self._open()
        selectors = (
            FileSelector(f"{root}{path}/")
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        yield from _to_entry_batches(
            (info for selector in selectors for info in fs.get_file_info(selector)),
            root,
        )

    def _look_up(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = self._open()
        for batch in batches:
            yield from _to_entry_batches(
                fs.get_file_info([root + path for path in batch["path"].to_pylist()]),
                root,
            )

    def _read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = self._open()

        def read_bytes(path: str) -> bytes | None:
            try:
                with fs.open_input_stream(root + path, compression=None) as stream:
                    return stream.read()
            except OSError:
                return None

        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            for batch in batches:
                sizes = batch["size"].fill_null(0).to_pylist()
                for chunk in map(
                    batch.take,
                    batch_by_size(range(len(batch)), sizes.__getitem__, BATCH_BYTES),
                ):
                    contents = list(pool.map(read_bytes, chunk["path"].to_pylist()))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )


def _repartition_entries(entries_df: DataFrame) -> DataFrame:
    """Repartition by path with a fixed partition count, since the listing's size does not reflect the I/O cost."""
    spark = entries_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return entries_df.repartition(num_partitions, "path")


def _to_entry_batches(
    file_infos: Iterable[FileInfo], root: str
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(file_infos, BATCH_ROWS):
        rows = [
            (
                info.path[len(root) :],
                info.type == FileType.Directory,
                info.size,
                info.mtime,
            )
            for info in chunk
        ]
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_ARROW_SCHEMA)
