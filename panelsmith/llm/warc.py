"""Read and write web pages as WARC archives, deduplicating repeated payloads as revisit records.

All I/O goes through Spark's built-in writer and reader, so any storage that Spark supports can be used and task
retries do not produce duplicate records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelsmith.llm.corpus import text_or_empty
from panelsmith.llm.joins import skew_aware_join
from panelsmith.llm.warc_records import GZIP_WBITS, parse_archive, render_record
from panelsmith.llm.words import BATCH_BYTES, iter_text_slices
from panelsmith.runtime import batch_by_size, materialize
from panelsmith.sources.filesystem import Folder, literal_glob

PLACEHOLDER_URL = "about:blank"

# Approximate size of a record's fields, excluding the payload.
_HEADER_OVERHEAD_BYTES = 500

_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to long, refers_to_record string, payload_bytes long, payload_digest string, intact boolean"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Payloads under ``min_revisit_bytes`` are not deduplicated. Archive files roll over at ``archive_bytes``."""

    min_revisit_bytes: int = 0
    archive_bytes: int = 64 << 20
    gzip_level: int = 3


def write_archives(
    pages: DataFrame, path: str, archiving: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``, ``captured_at``) to the new folder ``path``.

    Each record is a separate gzip member, and the folder is committed atomically. Among rows with identical
    payloads, the one with the smallest id becomes the response record and the others become revisit records.
    Payloads are compared by SHA-256, and the aggregation groups only by that digest.

    A null ``html`` is written as an empty payload, and long payloads are not truncated. A null or empty URL is
    written as ``about:blank``, and a null timestamp as the Unix epoch. Null ids sort last, and ties on id go to the
    earliest capture. Duplicate rows produce duplicate records. Extra columns are ignored, and empty input gives a
    folder with no archives.
    """
    captures_df = _prepare_captures(pages)
    payload_counts_df = captures_df.groupBy("payload_key").agg(
        F.min("capture").alias("first"), F.count("*").alias("n_rows")
    )
    joined_df = skew_aware_join(
        captures_df,
        materialize(payload_counts_df.where("n_rows > 1")),
        ["payload_key"],
        "n_rows",
        "left",
    )
    is_revisit = (F.col("first") != F.col("capture")) & (
        F.length("payload") >= archiving.min_revisit_bytes
    )
    records_df = joined_df.select(
        "capture",
        "url",
        "payload",
        F.when(is_revisit, F.col("first")).alias("original"),
    )
    members_df = records_df.mapInArrow(
        partial(_compress_batches, archiving), "volume long, member binary"
    )

    parent, separator, name = path.rstrip("/").rpartition("/")
    destination = Folder(pages.sparkSession, parent + separator or ".")
    with destination.staging() as staging:
        lines_df = members_df.select("volume", F.col("member").cast("string"))
        lines_df.write.partitionBy("volume").text(
            f"{staging.path}/archives", compression="none", lineSep="\0"
        )
        staging.change_suffix("archives/*/part-*", ".txt", ".warc.gz")
        destination.move_in(f"{staging.path}/archives", name)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per record from the ``*.warc`` and ``*.warc.gz`` files under ``path``, including third-party ones.

    Returns each record's location (``archive``, ``offset``, ``length``), its ``record_type``, ``record_id``, ``url``,
    ``captured_at`` and ``page_id``, the page and record that it ``refers_to``, and the ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) of its ``payload``. The size and digest are computed from the payload, and
    ``intact`` indicates whether the declared digest matches. A revisit record has a null payload and reports the
    declared size and digest of the original payload.

    Each task loads one compressed archive into memory at a time, which limits archives to 2 GB. A corrupt archive
    raises an error that includes its name.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * with_payloads)
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = reader.load(literal_glob(path), "binaryFile").select(
        Folder(spark, path).relative(F.col("path")), "content"
    )
    records_df = files_df.toDF("archive", "content").mapInArrow(
        partial(_parse_archive_batches, to_arrow_schema(schema)), schema
    )
    return records_df.withColumn(
        "date", F.col("date").try_cast("timestamp")
    ).withColumnRenamed("date", "captured_at")


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC, regardless of the session time zone. Null is treated as the Unix epoch."""
    epoch_micros = F.zeroifnull(F.unix_micros(timestamp.cast("timestamp")))
    return F.date_format(
        F.timestamp_add(
            "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast("timestamp_ntz")
        ),
        pattern,
    )


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Return ``url``, ``payload``, ``payload_key`` and a ``capture`` struct that sorts the response record first."""
    normalized_df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit(PLACEHOLDER_URL)).alias("url"),
        format_utc(F.col("captured_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(
            "date"
        ),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("payload_key", F.unhex(F.sha2("payload", 256)))
    record_id = F.unhex(
        F.sha1(F.to_json(F.struct("page_id", "url", "date", "payload_key")))
    ).substr(1, 16)
    capture = F.struct(
        F.isnull("page_id").alias("nameless"),
        "page_id",
        "date",
        record_id.alias("record_id"),
    )
    return normalized_df.select(
        capture.alias("capture"), "url", "payload", "payload_key"
    )


def _compress_batches(
    archiving: ArchiveConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["payload"]):
            members = [
                _gzip_without_last_byte(render_record(**row), archiving.gzip_level)
                for row in batch[row_slice].to_pylist()
            ]
            offsets = np.cumsum(
                [bytes_written, *(len(member) + 1 for member in members)]
            )
            bytes_written = offsets[-1]
            yield pa.record_batch(
                {"volume": offsets[:-1] // archiving.archive_bytes, "member": members}
            )


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. If it is non-zero, an empty gzip member is
    appended so that the output still ends in a zero.
    """
    member = zlib.compress(record, level, GZIP_WBITS)
    return (member + zlib.compress(b"", level, GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _parse_archive_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
            records = (
                record | {"archive": name}
                for record in parse_archive(memoryview(content.as_buffer()))
            )
            try:
                for chunk in batch_by_size(
                    records,
                    lambda record: _HEADER_OVERHEAD_BYTES
                    + len(record["payload"] or b""),
                    BATCH_BYTES,
                ):
                    yield pa.RecordBatch.from_pylist(chunk, schema)
            except (ValueError, zlib.error) as error:
                raise ValueError(f"The archive {name} is damaged. {error}") from error
