"""Read and write token ids as ORC files sorted by document id.

``tokens/`` has one file per shard and one row per document. ORC stores the ids with integer run-length encoding, in
stripes that tasks can read in parallel. Stripes and row groups have min/max statistics and a Bloom filter on the
document id, so lookups skip unrelated data. ``shards/`` records each shard's offset in the global token stream. It
is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.llm.corpus import text_or_empty, select_texts
from panelsmith.llm.joins import broadcast_if_small
from panelsmith.llm.tokens import Encoder
from panelsmith.llm.words import rebatch_by_text_size
from panelsmith.sources.filesystem import literal_glob

_TOKEN_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings.

    The stripe size controls read parallelism, the row index stride controls data skipping granularity, and the Bloom
    filter's false positive rate controls how often a row group is read unnecessarily.
    """

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.rows_per_index_entry, 10_000),
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    documents: DataFrame, path: str, encoder: Encoder, layout: OrcLayout = OrcLayout()
) -> None:
    """Tokenize every document and write the token ids, sorted by ``doc_id``, to the new directory ``path``.

    Null or empty texts encode to just the end token, and long texts are not truncated. No rows are dropped: null ids
    sort last, and duplicate ids are ordered by the CRC-32 of their text. Other columns are ignored. Empty input
    produces files with no rows.
    """
    sort_keys = [F.asc_nulls_last("doc_id"), "text_crc32"]
    texts = select_texts(documents, F.crc32(text_or_empty()).alias("text_crc32"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    sharded = sorted_texts.select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    )
    sharded.mapInArrow(partial(_encode_shard, encoder), _TOKEN_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    shards = _read(documents.sparkSession, f"{path}/tokens", _TOKEN_SCHEMA).groupBy(
        "shard"
    )
    shards = shards.agg(
        F.sum("n_tokens").alias("n_tokens"), F.min("doc_id").alias("first_doc_id")
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("shard_start", shard_start).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = broadcast_if_small(_read(spark, f"{path}/shards", _SHARD_SCHEMA))
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return (
        _read(spark, f"{path}/tokens", _TOKEN_SCHEMA)
        .join(shards, "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(literal_glob(path))


def _encode_shard(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in rebatch_by_text_size(batches):
        ids = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "start_in_shard": token_offset + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_lists().view(pa.list_(pa.int32())),
            }
        )
        token_offset += len(ids.values)
