"""Join a corpus to the seeds of an arbitrarily large benchmark without collecting or broadcasting either side.

A bounded-size bitmap filters out most n-grams before the shuffle. The remaining n-grams are joined to the seeds, and
only the passages around actual matches are extracted and joined to their items. Duplicate texts are processed once,
and skewed seeds and items are salted to spread them across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.corpus import text_hash, text_or_empty
from panelsmith.llm.joins import skew_aware_join
from panelsmith.llm.seeds import (
    SEED_SHAPES,
    hash_bucket,
    hash_words,
    locate_seed_rows,
    seed_hashes,
)
from panelsmith.llm.words import BATCH_BYTES, rebatch_by_text_size
from panelsmith.operators.joins import salted_join
from panelsmith.runtime import batch_by_size, materialize

# Caps the bitmap at 16 MB. Overfilling it shuffles more false positives but never causes false negatives.
MAX_SCREEN_BITS = 27

_PASSAGE_SCHEMA = (
    "text_hash long, n_rows long, item long, starts array<long>, passages array<binary>"
)


def find_candidate_passages(documents: DataFrame, seeded_items: DataFrame) -> DataFrame:
    """Return one row per distinct text and benchmark item that share a seed.

    ``seeded_items`` is the output of :func:`~panelsmith.llm.seeds.select_item_seeds`. Each row has the ``text_hash``
    and its approximate ``n_rows``, the ``item_id`` and the item's ``text``, and the ``starts`` and word hashes of the
    ``passages`` to align with the item. The corpus is scanned twice.
    """
    texts = documents.select(text_hash(), text_or_empty().alias("text"))
    item_seeds = seeded_items.select("item", "n_words", F.inline("seeds"))
    bitmap = documents.sparkSession.sparkContext.broadcast(_screen(item_seeds))
    ngrams = texts.mapInArrow(
        partial(_prefilter_ngrams, bitmap), "text_hash long, seed long, at long"
    )
    matches = salted_join(
        materialize(ngrams.groupBy(ngrams.columns).count()),
        item_seeds,
        ["seed"],
        "text_hash",
    )
    matches_by_item = matches.groupBy("text_hash", "item", "n_words").agg(
        F.expr("sort_array(collect_set(at - place)) AS origins"),
        F.min("count").alias("n_rows"),
    )
    matches_by_text = materialize(
        matches_by_item.groupBy("text_hash").agg(
            F.expr("collect_list(struct(item, n_words, origins)) AS wanted"),
            F.min("n_rows").alias("n_rows"),
        )
    )
    matched_texts = skew_aware_join(
        texts, matches_by_text.drop("wanted"), ["text_hash"], "n_rows", "left_semi"
    ).dropDuplicates(["text_hash"])
    passages = materialize(
        matched_texts.join(matches_by_text.hint("merge"), "text_hash").mapInArrow(
            _extract_passages, _PASSAGE_SCHEMA
        )
    )
    return salted_join(
        passages, seeded_items.select("item", "item_id", "text"), ["item"], "text_hash"
    ).drop("item")


def passage_spans(origins: list[int], item_length: int) -> list[list[int]]:
    """Return the word spans that could contain the item, padded to allow insertions. Overlapping spans are merged."""
    spans = []
    for origin in origins:
        start = max(origin - item_length // 2, 0)
        end = origin + item_length + item_length // 2
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return spans


def _screen(item_seeds: DataFrame) -> np.ndarray:
    """Build a bitmap, packed into 64-bit words, with a bit set for each hash bucket that contains a seed."""
    bits = min(item_seeds.count().bit_length() + 7, MAX_SCREEN_BITS)
    buckets = item_seeds.select(F.shiftrightunsigned("seed", 64 - bits).alias("bucket"))
    bitmap_words = buckets.groupBy(F.expr("bucket DIV 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bucket % 64)))")
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[indices] = values
    return bitmap


def _prefilter_ngrams(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bitmap = shared.value
    for batch in rebatch_by_text_size(batches):
        words = hash_words(batch["text"])
        for shape in SEED_SHAPES:
            hashes = seed_hashes(words, shape)
            buckets = hash_bucket(hashes, (64 * len(bitmap) - 1).bit_length())
            positions = np.flatnonzero((bitmap[buckets >> 6] >> (buckets & 63)) & 1)
            row_indices, in_bounds = locate_seed_rows(words, positions, shape)
            row_indices = row_indices[in_bounds]
            positions = positions[in_bounds]
            ngram_columns = {
                "seed": hashes[positions],
                "at": positions - words.offsets[row_indices],
            }
            yield pa.record_batch(
                {"text_hash": batch["text_hash"].take(row_indices), **ngram_columns}
            )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[dict]:
        for batch in rebatch_by_text_size(batches):
            text_rows = batch.select(["text_hash", "n_rows"]).to_pylist()
            for text_row, words, matches in zip(
                text_rows, hash_words(batch["text"]), batch["wanted"]
            ):
                for match in matches.as_py():
                    spans = passage_spans(match["origins"], match["n_words"])
                    passages = [words[start:end].tobytes() for start, end in spans]
                    yield {
                        **text_row,
                        "item": match["item"],
                        "starts": [start for start, _ in spans],
                        "passages": passages,
                    }

    row_batches = batch_by_size(
        generate_rows(), lambda row: sum(map(len, row["passages"])), BATCH_BYTES
    )
    return map(pa.RecordBatch.from_pylist, row_batches)
