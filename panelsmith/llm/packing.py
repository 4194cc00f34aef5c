"""Pack documents into fixed-length training sequences.

Documents are tokenized once and split into full-length pieces plus a remainder. The histogram of piece lengths is
solved as a cutting-stock problem, pieces are ranked within each length, and the rank determines a piece's slot in
the plan. The token ids stay in bucketed storage and the computed offsets are joined to them, so the ids are shuffled
only once, when they are grouped into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.corpus import select_texts
from panelsmith.llm.cutting_stock import Slot, plan_slots
from panelsmith.llm.tokens import ID_TYPE, Encoder
from panelsmith.llm.words import RaggedArray, rebatch_by_text_size
from panelsmith.operators.ranking import shuffle_within_groups
from panelsmith.runtime import create_local_df
from panelsmith.sources.buckets import materialize_bucketed

# Consecutive pieces from one task share a bucket key (``lot``), and each lot's offsets are shuffled as a single row.
LOT_PIECES = 4_096

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    sequence_length: int = 2048,
    max_padding: float = 0.02,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Assign every document token to exactly one position in a sequence of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, ``ids`` as ``id_type`` bytes, and ``ids_crc32``, the checksum of the ids as
    little-endian unsigned 32-bit integers. Sequences are numbered from 0 and have no gaps. The padding fraction of
    every sequence but the last is at most ``max_padding``; a piece that fits no pattern within that limit may be
    split once more instead.

    A null or empty text yields only the end-of-text token, and a very long text spans as many sequences as needed.
    Rows with a null or duplicate id are packed normally. Pieces of equal length are ranked by content hash, so the
    result is independent of row order. Other columns are ignored, and empty input produces empty output.
    """
    if not np.can_cast(encoder.narrowest_id_type(), id_type):
        raise ValueError(f"The tokenizer's ids do not fit into {id_type}.")
    pieces = select_texts(documents).mapInArrow(
        partial(_cut, encoder, sequence_length, id_type), _PIECE_SCHEMA
    )
    indexed = pieces.withColumn("piece", F.monotonically_increasing_id()).selectExpr(
        "*",
        f"piece DIV {LOT_PIECES} AS lot",
        "xxhash64(doc_id, start, doc_tokens, ids) AS piece_hash",
    )
    pieces = materialize_bucketed(
        indexed, "lot", compression="zstd", **{"parquet.block.size": str(32 << 20)}
    )
    offsets = _assign_global_offsets(
        pieces.drop("ids"), sequence_length, int(max_padding * sequence_length)
    )
    by_lot = offsets.groupBy("lot").agg(
        F.expr("sort_array(collect_list(struct(piece, place))).place AS places")
    )
    joined = pieces.join(by_lot.hint("shuffle_hash"), "lot").selectExpr(
        "*", f"places[piece % {LOT_PIECES}] AS place"
    )
    return _split_at_sequence_boundaries(joined, sequence_length, id_type).withColumn(
        "ids_crc32", _checksum()
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per sequence, with ``ids`` of ``id_bytes`` each.

    The ids are padded to ``sequence_length`` unless the token count is already a power of two. ``doc_ids``,
    ``offsets``, ``starts``, ``lengths`` and ``doc_tokens`` describe the pieces in order, which is enough to build an
    attention mask.
    """
    parts = F.sort_array(
        F.collect_list(
            F.struct("offset", "doc_id", "start", "length", "doc_tokens", "ids")
        )
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    id_bytes = F.expr("int(length(parts[0].ids) DIV parts[0].length)")
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    padding = F.when(
        pad_id < F.pow(256, id_bytes),
        F.substring(F.lit(pad_id.to_bytes(4, "little")), 1, id_bytes),
    )
    padding = padding.otherwise(
        F.raise_error(f"The padding id {pad_id} is too large for the type of the ids.")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(ids, id_bytes * padded_length, padding).alias("ids"),
        id_bytes.alias("id_bytes"),
        *(
            F.col("parts")[field].alias(f"{field}s")
            for field in ("doc_id", "offset", "start", "length")
        ),
        "parts.doc_tokens",
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode the output of :func:`assemble_sequences` back into :func:`pack_documents` rows, without a shuffle."""
    fields = "doc_ids[at] AS doc_id, starts[at] AS start, length, doc_tokens[at] AS doc_tokens, sequence_id"
    ids_expr = (
        "substring(ids, int(offsets[at] * id_bytes + 1), int(length * id_bytes)) AS ids"
    )
    pieces_expr = f"inline(transform(lengths, (length, at) -> struct({fields}, offsets[at] AS `offset`, {ids_expr})))"
    return sequences.selectExpr(pieces_expr).withColumn("ids_crc32", _checksum())


def _cut(
    encoder: Encoder,
    sequence_length: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        ids = encoder.encode(batch["text"])
        counts = -(-ids.lengths // sequence_length)
        doc_indices = np.repeat(np.arange(len(ids)), counts)
        starts = sequence_length * (
            np.arange(len(doc_indices)) - (np.cumsum(counts) - counts)[doc_indices]
        )
        pieces = RaggedArray(
            ids.values.astype(id_type),
            np.append(ids.offsets[doc_indices] + starts, len(ids.values)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": pieces.lengths,
                "doc_tokens": ids.lengths[doc_indices],
                "ids": pieces.to_binary(),
            }
        )


def _assign_global_offsets(
    pieces: DataFrame, sequence_length: int, max_padding: int
) -> DataFrame:
    """Add ``place``, each piece's offset in the concatenated sequences. Only the length histogram is collected."""
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_slots(histogram, max_padding)
    slots = create_local_df(
        pieces.sparkSession, plan, ", ".join(f"{name} long" for name in Slot._fields)
    )
    ranked = shuffle_within_groups(
        pieces, ["length"], "piece_hash", seed=0, purpose="packing"
    )
    assigned = ranked.join(F.broadcast(slots), "length").where(
        "first_rank <= position AND position < end_rank"
    )
    return assigned.withColumn(
        "nth", F.col("position") - F.col("first_rank")
    ).withColumn(
        "place", F.expr("origin + nth DIV copies * stride + nth % copies * length")
    )


def _checksum() -> Column:
    """Return the CRC-32 of each piece's ids as 32-bit integers, regardless of their storage width."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = (
            raw.view(f"<u{len(raw) // n}")
            for raw, n in zip(RaggedArray.from_strings(ids), lengths.to_pylist())
        )
        return pa.array((zlib.crc32(row.astype(ID_TYPE)) for row in rows), pa.int64())

    return checksum("ids", "length")


def _split_at_sequence_boundaries(
    pieces: DataFrame, sequence_length: int, id_type: np.dtype
) -> DataFrame:
    """Convert global offsets to sequence ids and offsets, splitting any piece that crosses a sequence boundary."""

    def make_part(start: Column, length: Column) -> Column:
        return F.struct(start.cast("long").alias("skipped"), length.alias("taken"))

    head = F.least("length", sequence_length - F.col("place") % sequence_length)
    parts = pieces.select(
        "*",
        F.inline(
            F.array(make_part(F.lit(0), head), make_part(head, F.col("length") - head))
        ),
    )
    ids_expr = f"substring(ids, int(skipped * {id_type.itemsize} + 1), int(taken * {id_type.itemsize}))"
    return parts.where("taken > 0").selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        f"(place + skipped) DIV {sequence_length} AS sequence_id",
        f"(place + skipped) % {sequence_length} AS `offset`",
        f"{ids_expr} AS ids",
    )
