"""Read whole text files into the ``run_files`` schema. Unreadable and non-UTF-8 files have a null ``file_text``.

Files are listed and read on the executors, and the result is materialized so that downstream steps all see the same
files. Stores that Arrow cannot open fall back to Spark's built-in reader, which skips empty and hidden files.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.runtime import create_local_df, materialize, union_all
from panelsmith.sources.filesystem import Folder, literal_glob
from panelsmith.sources.listing import ArrowStore

logger = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, content binary, modified_at timestamp"

type _Condition = Callable[[Column], Column]


def read_text_files(
    spark: SparkSession, base_dir: str, suffix: str = ".txt"
) -> DataFrame:
    """Recursively read the non-hidden files under ``base_dir`` whose lowercased path ends in ``suffix``."""

    def is_visible(path: Column) -> Column:
        return ~path.rlike(r"(\A|/)[_.]")

    return _read_matching_files(
        Folder(spark, base_dir),
        lambda path: is_visible(path) & F.lower(path).endswith(suffix),
        is_visible,
    )


def read_text_files_shallow(
    spark: SparkSession, base_dir: str, suffix: str, subdir_suffix: str | None = None
) -> DataFrame:
    """Read the files ending in ``suffix`` directly under ``base_dir``.

    If ``subdir_suffix`` is given, read them from the immediate subdirectories with that suffix instead.
    No other directories are listed.
    """

    def is_matching_subdir(path: Column) -> Column:
        return (
            ~path.contains("/") & path.endswith(subdir_suffix)
            if subdir_suffix
            else F.lit(False)
        )

    def is_matching_file(path: Column) -> Column:
        parent = F.regexp_extract(path, "(?s)(.*)/", 1)
        return path.endswith(suffix) & (
            is_matching_subdir(parent) if subdir_suffix else parent == ""
        )

    return _read_matching_files(
        Folder(spark, base_dir), is_matching_file, is_matching_subdir
    )


def read_text_files_by_path(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files, using each base name as ``file_path``. Missing files are treated as unreadable."""
    files_by_store = defaultdict(dict)
    dfs = [create_local_df(spark, [], _FILE_SCHEMA)]
    for file in (Folder(spark, path) for path in paths):
        store, path = ArrowStore.of(file.qualified())
        files_by_store[store][path] = file
    for store, files in files_by_store.items():
        if any(map(store.has, files)):
            dfs.append(
                store.read(
                    store.look_up(create_local_df(spark, zip(files), "path string"))
                )
            )
            continue
        missing_paths = [path for path, file in files.items() if not file.has("")]
        dfs.append(
            create_local_df(
                spark, [(path, None, None) for path in missing_paths], _FILE_SCHEMA
            )
        )
        if existing_paths := [
            files[path].path for path in files.keys() - missing_paths
        ]:
            dfs.append(_scan(spark, existing_paths))
    return _decode_text_files(
        union_all(df.select(dfs[0].columns) for df in dfs),
        F.substring_index("path", "/", -1),
    )


def _read_matching_files(
    folder: Folder, file_filter: _Condition, dir_filter: _Condition
) -> DataFrame:
    """Read the matching files. Both filters and the returned ``file_path`` use paths relative to ``folder``."""
    store, root = ArrowStore.of(folder.qualified())

    def to_relative(path: Column) -> Column:
        return F.substr(path, F.lit(len(root) + 2))

    if not store.has(root):
        file_path = folder.relative(F.col("path"))
        return _decode_text_files(
            _scan(folder.spark, [folder.path]).where(file_filter(file_path)), file_path
        )
    listing_df = store.walk(
        folder.spark, root, lambda path: dir_filter(to_relative(path))
    )
    file_path = to_relative(F.col("path"))
    return _decode_text_files(
        store.read(listing_df.where(file_filter(file_path))), file_path
    )


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    files_df = reader.load(list(map(literal_glob, paths)), "binaryFile")
    logger.warning(
        "Arrow cannot open %s, so empty and hidden files there are passed over.",
        paths[0],
    )
    # A metadata-only scan does not open any files, so it also includes the unreadable ones.
    listing_df = files_df.selectExpr("path", "modificationTime AS modified_at")
    return listing_df.join(files_df.select("path", "content"), "path", "left")


def _decode_text_files(files_df: DataFrame, file_path: Column) -> DataFrame:
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return materialize(
        files_df.select(
            file_path.alias("file_path"), text.alias("file_text"), "modified_at"
        )
    )
