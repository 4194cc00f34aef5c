"""A CDXJ index of web archives: one line per capture, globally sorted by URL key and timestamp.

All captures of a URL are contiguous, oldest first, and form its history. Each line also includes its archive and
offset, so even a heavily skewed URL is spread across shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.expressions import bind, evaluate_once
from panelsmith.llm.run_merging import MAX_SHARDS, MergeConfig, merge_sort_lines
from panelsmith.llm.warc import format_utc
from panelsmith.runtime import collect_bounded, materialize

CAPTURE_TYPES = ("response", "resource", "revisit")

_TIMESTAMP_FORMAT = "yyyyMMddHHmmssSSSSSS"
_DETAIL_FIELD_TYPES = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_digest": "string",
    "payload_bytes": "long",
    "archive": "string",
    "offset": "long",
    "length": "long",
}
_NUMBERED_SCHEMA = "shard long, line string, url_key string, digest string, position long, capture_no long, changed boolean"


class _LastCapture(NamedTuple):
    """The last capture seen, carried across batches and shards to continue the numbering."""

    position: int = 0
    capture_no: int = 0
    url_key: str | None = None
    digest: str | None = None


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.org/A?z=1&b=2#top`` gives ``org,example)/a?b=2&z=1``.

    Scheme, user, a leading ``www``, default ports and the fragment are left out. An address keeps its order, a URL
    without a host stays as it is, and a null or empty one gives ``-``. Spaces and control characters become ``%20``.
    """

    def to_surt(normalized: Column) -> Column:
        pattern = r"(?s)\A[a-z][a-z0-9+.-]*://(?:[^/?]*@)?(\[[^\]/?]*\]|[^/?:]*)([^/?]*)([^?]*)\??(.*)"
        host, port, path, query = (
            F.regexp_extract(normalized, pattern, group) for group in range(1, 5)
        )
        labels = F.reverse(
            F.split(F.regexp_replace(host, r"\Awww[0-9]*\.|\.\z", ""), r"\.")
        )
        host_key = F.when(host.rlike(r"\A(\[|[0-9.]+\z)"), host).otherwise(
            F.array_join(labels, ",")
        )
        is_default_port = F.concat(F.substring_index(normalized, ":", 1), port).isin(
            "http:80", "https:443"
        ) | (port == ":")
        sorted_query = F.when(
            query != "", F.array_join(F.sort_array(F.split(query, "&")), "&")
        )
        resource = F.concat_ws(
            "?", F.when(path == "", "/").otherwise(path), sorted_query
        )
        key = F.concat_ws(
            "", host_key, F.when(~is_default_port, port), F.lit(")"), resource
        )
        return F.when(host != "", key).otherwise(normalized)

    normalized = F.regexp_replace(
        F.lower(F.substring_index(url, "#", 1)), r"[\x00-\x20]", "%20"
    )
    return F.coalesce(
        bind(normalized, lambda value: F.when(value != "", to_surt(value))), F.lit("-")
    )


def index_captures(
    records: DataFrame, merge_config: MergeConfig = MergeConfig()
) -> DataFrame:
    """Build and materialize the capture index for ``records`` from :func:`~panelsmith.llm.warc.read_archives`.

    Returns ``shard`` and ``line``, sorted. A line holds the URL key, the UTC timestamp in microsecond precision and a
    JSON object, so ``select("line").write.text(...)`` writes CDXJ files that are globally sorted in file name order.
    Ties on URL and timestamp are broken by the JSON text. A null timestamp is treated as the Unix epoch, and duplicate
    rows are kept. Other columns are ignored, and empty input gives empty output.
    """
    fields = (
        url_key(F.col("url")),
        format_utc(F.col("captured_at"), _TIMESTAMP_FORMAT),
        F.to_json(F.struct(*_DETAIL_FIELD_TYPES)),
    )
    lines_df = records.where(F.col("record_type").isin(*CAPTURE_TYPES)).select(
        F.concat_ws(" ", *fields).alias("line")
    )
    return materialize(merge_sort_lines(lines_df, merge_config))


def parse_capture_index(index_df: DataFrame) -> DataFrame:
    """Parse the lines of :func:`index_captures` into columns, preserving their order and without shuffling them.

    Returns each capture's ``position`` in the index, its ``url_key``, ``captured_at`` and ``capture_no`` within that
    URL (both numbers are 1-based), whether its payload has ``changed`` since the previous capture (null for the
    first), and the fields of the line's JSON object. Only the last capture of each shard is collected to the driver.
    """
    keyed_df = index_df.select(
        "shard",
        "line",
        F.substring_index("line", " ", 1).alias("url_key"),
        F.get_json_object(_line_field(2), "$.payload_digest").alias("digest"),
    )
    shard_numbered_df = keyed_df.withColumn("line", F.lit("")).mapInArrow(
        partial(_number_captures, {}), _NUMBERED_SCHEMA
    )
    shard_ends_df = shard_numbered_df.groupBy("shard").agg(
        F.max(F.struct(*_LastCapture._fields))
    )
    previous_by_shard, last = {}, _LastCapture()
    for shard, end in sorted(collect_bounded(shard_ends_df, MAX_SHARDS, "shards")):
        previous_by_shard[shard] = last
        is_same_url = end.url_key == last.url_key
        last = _LastCapture(
            last.position + end.position,
            is_same_url * last.capture_no + end.capture_no,
            *end[2:],
        )
    details = F.from_json(
        _line_field(2),
        ", ".join(
            f"{name} {data_type}" for name, data_type in _DETAIL_FIELD_TYPES.items()
        ),
    )
    captured_at = F.to_timestamp(
        F.concat(F.overlay(_line_field(1), F.lit("."), 15, 0), F.lit("Z")),
        "yyyyMMddHHmmss.SSSSSSX",
    )
    return (
        keyed_df.mapInArrow(
            partial(_number_captures, previous_by_shard), _NUMBERED_SCHEMA
        )
        .withColumn("details", evaluate_once(details))
        .select(
            "position",
            "url_key",
            captured_at.alias("captured_at"),
            "capture_no",
            "changed",
            "details.*",
        )
    )


def _line_field(index: int) -> Column:
    return F.split("line", " ", 3)[index]


def _number_captures(
    before: Mapping[int, _LastCapture], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``position``, ``capture_no`` and ``changed``, continuing from the last capture ``before`` each shard."""
    last_by_shard = dict(before)
    for batch in batches:
        positions = []
        capture_numbers = []
        changed_flags = []
        for shard, key, digest in zip(
            *(batch[name].to_pylist() for name in ("shard", "url_key", "digest"))
        ):
            last = last_by_shard.get(shard) or _LastCapture()
            is_same_url = key == last.url_key
            positions.append(last.position + 1)
            capture_numbers.append(is_same_url * last.capture_no + 1)
            changed_flags.append(digest != last.digest if is_same_url else None)
            last_by_shard[shard] = _LastCapture(
                positions[-1], capture_numbers[-1], key, digest
            )
        new_columns = {
            "position": positions,
            "capture_no": capture_numbers,
            "changed": pa.array(changed_flags, pa.bool_()),
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | new_columns
        )
