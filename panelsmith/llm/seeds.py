"""Select seeds for benchmark items: n-grams that are unlikely to occur in a corpus by chance."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.llm.corpus import text_or_empty
from panelsmith.llm.joins import skew_aware_join
from panelsmith.llm.words import HASH_MULTIPLIER, RaggedArray, rebatch_by_text_size
from panelsmith.runtime import materialize

logger = logging.getLogger(__name__)

# Word offsets relative to the start of a seed. A bigram and a skip-gram of the same two words hash to the same seed,
# so pairs still match after edits that break every trigram.
SEED_SHAPES = ((0, 1, 2), (0, 1), (0, 2))

# Words are counted in 2**COUNT_BITS hash buckets, which bounds memory use regardless of vocabulary size.
COUNT_BITS = 18

# Punctuation and whitespace: a regex for Latin-1, general, CJK and full-width, and a translation table for ASCII.
_WIDE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
)

# Scripts written without spaces between words. Each character is treated as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

_CANDIDATE_SCHEMA = (
    "item long, n_words long, size long, place long, seed long, chance double"
)


@dataclass(frozen=True)
class SeedConfig:
    """Thresholds for selecting an item's word triples and pairs as seeds.

    An n-gram is selected if its expected frequency per corpus word, estimated from word frequencies and summed over
    all items that contain it, is at most ``max_chance``. This excludes benchmark boilerplate. For items with three or
    more words, the rarest ``triple_share`` of triples and ``pair_share`` of pairs are always selected.
    """

    max_chance: float = 1e-7
    triple_share: float = 0.5
    pair_share: float = 0.25


def select_item_seeds(
    benchmark: DataFrame, documents: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return the distinct items that have seeds: an ``item`` key, ``item_id``, ``text``, ``n_words`` and ``seeds``.

    An item's seeds depend on the whole benchmark and corpus, but not on row order. Items consisting of a single word
    or two common words are indistinguishable from chance matches. They are dropped, and a warning logs their count.
    """
    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items = materialize(
        distinct_items.withColumn("item", F.xxhash64("item_id", "text"))
    )
    candidates = materialize(
        items.mapInArrow(
            partial(_generate_seed_candidates, _word_frequencies(documents)),
            _CANDIDATE_SCHEMA,
        )
    )
    repeated_seeds = materialize(
        candidates.groupBy("seed").agg(F.count("*").alias("uses")).where("uses > 1")
    )
    expected_frequency = F.col("chance") * F.coalesce("uses", F.lit(1))
    rank = F.percent_rank().over(
        Window.partitionBy("item", "size").orderBy(expected_frequency)
    )
    rank_cutoff = F.when(F.col("size") == 3, config.triple_share).otherwise(
        config.pair_share
    )
    is_seed = (expected_frequency <= config.max_chance) | (F.col("n_words") >= 3) & (
        rank <= rank_cutoff
    )
    selected = (
        skew_aware_join(candidates, repeated_seeds, ["seed"], "uses", "left")
        .withColumn("is_seed", is_seed)
        .where("is_seed")
    )
    seeds = selected.groupBy("item", "n_words").agg(
        F.collect_list(F.struct("seed", "place")).alias("seeds")
    )
    seeded_items = materialize(items.join(seeds.hint("merge"), "item", "left"))
    if n_unseeded := seeded_items.where("seeds IS NULL").count():
        logger.warning(
            "%d benchmark items are too short and common to be searched for.",
            n_unseeded,
        )
    return seeded_items.where("seeds IS NOT NULL")


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split texts on whitespace and punctuation, and return a 64-bit hash of each lowercased word."""
    spaced = pc.replace_substring_regex(
        pc.replace_substring_regex(texts, _WIDE_SEPARATORS, " "), _UNSPACED, r" \0 "
    )
    lowered = RaggedArray.from_strings(
        pc.binary_join_element_wise(pc.utf8_lower(spaced), "", " ")
    )
    buffer = lowered.values.tobytes().translate(_ASCII_SEPARATORS) + bytes(8)
    starts, ends = (
        np.flatnonzero(np.diff(np.frombuffer(buffer, np.uint8) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    sizes = (ends - starts).astype(np.uint64)
    byte_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    # A word of up to 16 bytes is fully determined by its length and its first and last eight bytes.
    tails = byte_windows[np.maximum(ends - 8, 0)] * (sizes > 8)
    hashes = (
        _mix_hashes(byte_windows[starts] << (64 - 8 * np.minimum(sizes, 8)))
        + sizes
        + tails
    )
    long_words = np.flatnonzero(sizes > 16)
    hashes[long_words] = [
        xxhash.xxh3_64_intdigest(buffer[start:end])
        for start, end in zip(starts[long_words], ends[long_words])
    ]
    return RaggedArray(_mix_hashes(hashes), np.searchsorted(starts, lowered.offsets))


def seed_hashes(words: RaggedArray, shape: tuple[int, ...]) -> np.ndarray:
    """Hash the n-gram of the given shape at every position, including n-grams that cross a row boundary."""
    hashes = np.zeros(max(len(words.values) - shape[-1], 0), np.uint64)
    for offset in shape:
        hashes += words.values[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes.view(np.int64)


def locate_seed_rows(
    words: RaggedArray, positions: np.ndarray, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's row index and whether a seed of the given shape starting there fits in that row."""
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    return row_indices, positions + shape[-1] < words.offsets[row_indices + 1]


def hash_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - bits)).view(np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER


def _word_frequencies(documents: DataFrame) -> np.ndarray:
    """Return the relative word frequency of each hash bucket, with add-one smoothing to avoid zeros."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in rebatch_by_text_size(batches):
            counts += np.bincount(
                hash_bucket(hash_words(batch["text"]).values, COUNT_BITS),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partition_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_words, "bucket long, n long"
    )
    buckets, totals = (
        column.to_numpy()
        for column in partition_counts.groupBy("bucket").sum("n").toArrow().columns
    )
    return (np.bincount(buckets, totals, 1 << COUNT_BITS) + 1) / (
        totals.sum() + len(buckets) + 1
    )


def _generate_seed_candidates(
    frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = hash_words(batch["text"])
        word_frequencies = frequencies[hash_bucket(words.values, COUNT_BITS)]
        for shape in SEED_SHAPES:
            row_indices, in_bounds = locate_seed_rows(
                words, np.arange(len(words.values)), shape
            )
            positions = np.flatnonzero(in_bounds)
            row_indices = row_indices[in_bounds]
            yield pa.record_batch(
                {
                    "item": batch["item"].take(row_indices),
                    "n_words": words.lengths[row_indices],
                    "size": np.full(len(positions), len(shape)),
                    "place": positions - words.offsets[row_indices],
                    "seed": seed_hashes(words, shape)[positions],
                    "chance": word_frequencies[positions[:, None] + shape].prod(axis=1),
                }
            )
