"""Job outputs: versioned Parquet, CSV or text tables that are safe to rewrite.

Each write goes to a new version directory and becomes visible only once its commit marker exists. A job that
fails mid-write therefore leaves the previous version readable, and nothing is ever overwritten or
deleted. Assumes a single writer per table.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelsmith.operators.latest import keep_latest, keep_latest_in_bulk
from panelsmith.runtime import (
    run_concurrently,
    create_local_df,
    make_scratch_path,
    union_all,
)
from panelsmith.sources.filesystem import Folder, literal_glob

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_complete.json"
VERSION_DIGITS = 8
MAX_LOGGED_FINDINGS = 20
MAX_PARTITION_VALUE_LENGTH = 80

# Tiered compaction: this many upserts are compacted into one version, and likewise at each higher tier. Both the
# number of times a row is rewritten and the number of directories a read opens are therefore logarithmic.
FOLD_EVERY = 8

FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": {"header": True, "escape": '"', "multiLine": True},
}

type Save = Callable[[DataFrameWriter, str], None]


class Merge(NamedTuple):
    """Merge rule for upserts: deduplicate on ``keys``, keeping the row with the greatest ``order``.

    ``aggregates`` maps a column to the SQL aggregate, over all rows of a key, that replaces it. The result must
    not depend on row order, grouping or duplicates, so that replays and late data are safe.
    ``bulk`` is for tables with one row per measurement. It sizes tasks by row count and does not affect the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    aggregates: Mapping[str, str] = {}
    bulk: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        deduplicate = keep_latest_in_bulk if self.bulk else keep_latest
        return deduplicate(
            df,
            self.keys,
            self.order,
            **{name: F.expr(sql) for name, sql in self.aggregates.items()},
        )


class TableVersion(NamedTuple):
    """Metadata of a committed write, which supersedes all earlier versions from ``first`` onwards."""

    number: int
    first: int
    file_format: str
    schema: dict
    merge: Sequence | None = None
    partition_by: Sequence[str] = ()


class Table:
    """A versioned table in which each write replaces the full contents.

    ``partition_by`` partitions the files into ``by_<column>=<value>`` directories. The partition columns are also
    stored in the files, so empty, long and non-ASCII values round-trip unchanged. Text files cannot store them;
    use :func:`partition_dir_name` to find the directory for a value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.merge: Merge | None = None

    def read(self, if_absent: StructType | str | None = None, **only: Any) -> DataFrame:
        """Read the current snapshot.

        If the table has no committed write, return an empty DataFrame with the schema ``if_absent``, or raise if
        none is given. ``only`` specifies equality filters by column; those on partition columns prune partitions.
        """
        if versions := self._live_versions():
            if len(versions) == 1:
                df = self._scan(versions, only)
            else:
                merge = Merge(*versions[0].merge)
                df = merge.apply(
                    self._scan(
                        versions,
                        {name: only[name] for name in merge.keys if name in only},
                    )
                )
            for name, value in only.items():
                df = (
                    df.where(F.col(name).eqNullSafe(value))
                    if name in df.columns
                    else df
                )
            return df
        if if_absent is None:
            raise FileNotFoundError(f"No completed write in {self.folder.path}.")
        return create_local_df(self.spark, [], if_absent)

    def replace(self, df: DataFrame, save_fn: Save = DataFrameWriter.save) -> None:
        """Replace the table's contents with ``df``. ``save_fn`` receives the writer and the new version's path."""
        self._write(df, self.next_number(), 1, save_fn)

    def adopt(self, staging_dir: str | None, schema: StructType) -> None:
        """Replace the table's contents by moving in a directory written by Spark. ``None`` commits an empty table."""
        number = self.next_number()
        if staging_dir is not None:
            self.folder.move_in(staging_dir, _format_version_name(number))
        self._complete(TableVersion(number, 1, self.file_format, schema.jsonValue()))

    def live_paths(self) -> list[str]:
        """Return the version directories in the current snapshot. All others can be archived."""
        return [self._path(version.number) for version in self._live_versions()]

    def next_number(self) -> int:
        """Return the version number for the next write."""
        return 1 + int(
            (self.folder.last_match("v" + "[0-9]" * VERSION_DIGITS) or "v0")[1:]
        )

    def _path(self, number: int) -> str:
        return f"{self.folder.path}/{_format_version_name(number)}"

    def _live_versions(self) -> list[TableVersion]:
        versions, number = [], self.next_number() - 1
        while number > 0:
            marker = f"{_format_version_name(number)}/{COMMIT_MARKER}"
            if self.folder.has(marker):
                versions.append(
                    TableVersion(**json.loads(self.folder.read_text(marker)))
                )
                number = versions[-1].first
            number -= 1
        return versions

    def _write(
        self,
        df: DataFrame,
        number: int,
        first: int,
        save_fn: Save = DataFrameWriter.save,
    ) -> TableVersion:
        partition_cols = {
            f"by_{name}": _encode_partition_value(F.col(name))
            for name in self.partition_by
        }
        output_df = df.withColumns(partition_cols) if partition_cols else df
        if self.file_format == "text":
            output_df = output_df.drop(*self.partition_by)
        writer = output_df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        save_fn(writer.partitionBy(*partition_cols), self._path(number))
        schema = output_df.drop(*partition_cols).schema.jsonValue()
        return self._complete(
            TableVersion(
                number, first, self.file_format, schema, self.merge, self.partition_by
            )
        )

    def _complete(self, version: TableVersion) -> TableVersion:
        self.folder.publish_text(
            f"{_format_version_name(version.number)}/{COMMIT_MARKER}",
            json.dumps(version._asdict()),
        )
        return version

    def _scan(
        self, versions: Sequence[TableVersion], only: Mapping[str, Any]
    ) -> DataFrame:
        latest = versions[0]
        paths = [literal_glob(self._path(version.number)) for version in versions]
        schema = StructType.fromJson(latest.schema)
        partition_cols = [f"by_{name}" for name in latest.partition_by]
        options = FORMAT_OPTIONS[latest.file_format]
        reader = self.spark.read.format(latest.file_format).options(
            nullValue="\0", **options
        )
        partition_filters = {
            name: only[name]
            for name in only
            if all(name in v.partition_by for v in versions)
        }
        if not partition_filters:
            return reader.load(paths, schema=schema, recursiveFileLookup=True)
        for partition_col in partition_cols:
            schema.add(partition_col, "string")
        df = union_all(reader.load(path, schema=schema) for path in paths)
        for name, value in partition_filters.items():
            df = df.where(
                F.col(f"by_{name}").eqNullSafe(_encode_partition_value(F.lit(value)))
            )
        return df.drop(*partition_cols)


class UpsertTable(Table):
    """A keyed, merge-on-read table whose upsert cost scales with the size of the change rather than of the table.

    The merge rule is stored in the version metadata, so a plain :class:`Table` can read the table too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self.merge = merge

    def upsert(self, df: DataFrame) -> None:
        number, compaction_span = self.next_number(), 1
        while number % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        to_compact = [
            version
            for version in self._live_versions()
            if version.number > number - compaction_span
        ]
        if to_compact:
            df = df.unionByName(self._scan(to_compact, {}))
        self._write(
            self.merge.apply(df),
            number,
            first=to_compact[-1].first if to_compact else number,
        )

    def replace(self, df: DataFrame, save_fn: Save = DataFrameWriter.save) -> None:
        super().replace(self.merge.apply(df), save_fn)


class JobOutputs:
    """A job's output directory, containing its named tables."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark = spark
        self.root = (
            output_dir.rstrip("/") if output_dir else make_scratch_path(spark, job)
        )
        logger.info("%s writes to %s", job, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.root).has(name)

    def write(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        """Replace the contents of one table."""
        table = Table(self.spark, self.path(name), by, file_format)
        table.replace(df)
        return table

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, Table]:
        """Replace several tables concurrently. ``by`` maps the names of partitioned tables to their partition columns."""
        writes = [
            partial(self.write, name, df, (by or {}).get(name, ()))
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def findings(
        self, description: str, rows: Iterable[Sequence[Any]], schema: str
    ) -> DataFrame:
        """Log a small list of issues and return it as a DataFrame that can be written with the results."""
        rows = list(rows)
        if rows:
            logger.warning(
                "%s (%d): %s", description, len(rows), rows[:MAX_LOGGED_FINDINGS]
            )
        return create_local_df(self.spark, rows, schema)

    def logged(self, description: str, issues_df: DataFrame) -> DataFrame:
        """Like :meth:`findings`, but for a DataFrame of any size: log the first few issues and return it unchanged."""
        if preview_rows := issues_df.take(MAX_LOGGED_FINDINGS):
            logger.warning("%s: %s", description, list(map(tuple, preview_rows)))
        return issues_df


def to_path_segment(name: str) -> str:
    """Escape a name taken from the data so it is safe to use as a single path segment."""
    return quote(name, safe="").replace(".", "%2E") or "%"


def partition_dir_name(name: str) -> Column:
    """Return each row's partition directory name for a table partitioned by the column ``name``."""
    # Spark escapes these two characters a second time and uses the Hive default partition for nulls.
    escaped = F.replace(
        F.replace(_encode_partition_value(F.col(name)), F.lit("%"), F.lit("%25")),
        F.lit("*"),
        F.lit("%2A"),
    )
    return F.concat(
        F.lit(f"by_{name}="), F.coalesce(escaped, F.lit("__HIVE_DEFAULT_PARTITION__"))
    )


def _encode_partition_value(value: Column) -> Column:
    """URL-encode a partition value. Overlong values are truncated and suffixed with a hash of the full value."""
    encoded = F.nullif(F.url_encode(value.cast("string")), F.lit(""))
    truncated = F.concat_ws(
        "~",
        encoded.substr(1, MAX_PARTITION_VALUE_LENGTH - 33),
        F.sha2(encoded, 256).substr(1, 32),
    )
    return F.when(F.length(encoded) > MAX_PARTITION_VALUE_LENGTH, truncated).otherwise(
        encoded
    )


def _format_version_name(number: int) -> str:
    return f"v{number:0{VERSION_DIGITS}d}"
