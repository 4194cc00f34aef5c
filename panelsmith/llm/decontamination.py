"""Detect benchmark contamination in training texts, including edited or paraphrased items.

The first pass computes word counts over the whole corpus, which are used once to select the seeds of all items. The
second pass joins the corpus to the seeds and aligns the passage around each hit with its item, using word-level
Smith-Waterman. If the benchmark's measured size is small, the join is a map-side lookup and no text is shuffled.
Larger benchmarks use shuffle joins, with the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.corpus import (
    text_hash,
    text_or_empty,
    select_texts,
    unique_column_name,
)
from panelsmith.llm.joins import skew_aware_join
from panelsmith.llm.seed_join import find_candidate_passages, passage_spans
from panelsmith.llm.seeds import (
    SEED_SHAPES,
    SeedConfig,
    hash_bucket,
    hash_words,
    locate_seed_rows,
    seed_hashes,
    select_item_seeds,
)
from panelsmith.llm.words import RaggedArray, rebatch_by_text_size, iter_text_slices
from panelsmith.operators.joins import salted_join
from panelsmith.runtime import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Benchmarks of up to this many characters are broadcast to the tasks.
MAX_BROADCAST_CHARACTERS = 16_000_000

_MATCH_SCHEMA = "struct<similarity: double, item_id: long, score: long, start_word: long, end_word: long>"
_MATCH_ARRAY_SCHEMA = f"array<{_MATCH_SCHEMA}>"
_MATCH_ARROW_TYPE = pa.struct(
    [
        ("similarity", pa.float64()),
        *(
            (name, pa.int64())
            for name in ("item_id", "score", "start_word", "end_word")
        ),
    ]
)


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection settings and the score threshold for an alignment to count as a match.

    The threshold is the score of a verbatim copy of a ``min_similarity`` fraction of the item's words. That word
    count is at least ``min_words`` (or the whole item, if shorter) and is capped at ``enough_words``.
    """

    seeding: SeedConfig = SeedConfig()
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def required_score(self, n_item_words: int) -> float:
        return MATCH * min(
            n_item_words,
            self.enough_words,
            max(self.min_words, self.min_similarity * n_item_words),
        )


def find_benchmark_passages(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Find the items of ``benchmark_df`` (``item_id``, ``text``) in each document, ignoring case and punctuation.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``contaminated`` and ``matches``. ``matches`` holds the
    best alignment with each item found: ``similarity`` (1 for a verbatim copy), ``item_id``, ``score``, and the
    passage span ``[start_word, end_word)``.

    Matches are sorted by ``similarity``, then ``item_id``, both descending. Null and empty texts never match, nor do
    items without a seed; see :func:`~panelsmith.llm.seeds.select_item_seeds`. Long texts are not truncated. Rows with
    a null or duplicate id are evaluated independently; duplicate items count once. Other columns are ignored. An
    empty benchmark flags no documents, and an empty corpus gives empty output.
    """
    matches_df = with_benchmark_matches(
        select_texts(documents_df), benchmark_df, "matches", matching
    )
    return matches_df.select(
        "doc_id", text_hash(), (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def with_benchmark_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    name: str,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add the ``matches`` of :func:`find_benchmark_passages` to ``documents_df`` as column ``name``.

    All rows and columns are preserved. With a small benchmark, matching is map-side, so filtering on the new column
    needs no join. With a larger one, the corpus is scanned five times, regardless of the benchmark's size.
    """
    item_seeds_df = select_item_seeds(benchmark_df, documents_df, matching.seeding)
    (n_characters,) = item_seeds_df.agg(F.zeroifnull(F.sum(F.length("text")))).first()
    if n_characters > MAX_BROADCAST_CHARACTERS:
        return _with_joined_matches(documents_df, item_seeds_df, name, matching)
    matches = (
        _match_with_index(SeedIndex(item_seeds_df.toArrow(), matching))
        if n_characters
        else F.array().cast(_MATCH_ARRAY_SCHEMA)
    )
    return documents_df.withColumn(name, F.sort_array(matches, asc=False))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the score of the best local alignment and its exclusive end offset in the passage, in words."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # With a linear gap penalty, skipping passage words reduces to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


class SeedIndex:
    """In-memory inverted index from each seed to its positions in the items of a small benchmark."""

    def __init__(self, item_seeds: pa.Table, matching: MatchConfig):
        self.matching = matching
        self.item_ids = item_seeds["item_id"].to_pylist()
        self.items = hash_words(item_seeds["text"].combine_chunks())
        seeds = item_seeds["seeds"].combine_chunks()
        hashes, positions = (column.to_numpy() for column in seeds.flatten().flatten())
        self.seeds, seed_counts = np.unique(hashes, return_counts=True)
        postings = np.column_stack([seeds.value_parent_indices().to_numpy(), positions])
        self.uses = RaggedArray.from_lengths(postings[np.argsort(hashes)], seed_counts)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, a match tuple for its best alignment with every item it contains."""
        words = hash_words(texts)
        diagonals_by_pair = defaultdict(set)
        for shape in SEED_SHAPES:
            hashes = seed_hashes(words, shape)
            positions = np.flatnonzero(
                self._screen[hash_bucket(hashes, self._screen_bits)]
            )
            seed_indices = np.searchsorted(self.seeds, hashes[positions]) % len(
                self.seeds
            )
            text_indices, in_bounds = locate_seed_rows(words, positions, shape)
            hits = np.column_stack(
                [text_indices, positions - words.offsets[text_indices], seed_indices]
            )
            for text_idx, position, seed_idx in hits[
                in_bounds & (self.seeds[seed_indices] == hashes[positions])
            ].tolist():
                for item_idx, item_position in self.uses[seed_idx].tolist():
                    diagonals_by_pair[text_idx, item_idx].add(position - item_position)
        matches_by_text = [[] for _ in range(len(words))]
        for (text_idx, item_idx), diagonals in diagonals_by_pair.items():
            spans = passage_spans(sorted(diagonals), len(self.items[item_idx]))
            passages = ((start, words[text_idx][start:end]) for start, end in spans)
            matches_by_text[text_idx].extend(
                _best_alignment(
                    self.item_ids[item_idx],
                    self.items[item_idx],
                    passages,
                    self.matching,
                )
            )
        return matches_by_text

    @property
    def _screen_bits(self) -> int:
        return len(self.seeds).bit_length() + 4

    @cached_property
    def _screen(self) -> np.ndarray:
        """Bitmap of the hash buckets that contain a seed, used as a prefilter to skip most binary searches."""
        bitmap = np.zeros(1 << self._screen_bits, bool)
        bitmap[hash_bucket(self.seeds, self._screen_bits)] = True
        return bitmap


def _best_alignment(
    item_id: int | None,
    item: np.ndarray,
    passages: Iterable[tuple[int, np.ndarray]],
    matching: MatchConfig,
) -> Iterator[tuple]:
    """Yield the item's best match among ``(start, passage)`` pairs, if it meets the threshold. Ties go to the first."""
    min_score = matching.required_score(len(item))
    best_score = 0
    end = 0
    best_prefix = None
    for start, passage in passages:
        if MATCH * np.isin(item, passage).sum() >= max(min_score, best_score + 1):
            score, end_offset = smith_waterman(item, passage)
            if score > best_score:
                best_score = score
                end = start + end_offset
                best_prefix = passage[:end_offset]
    if best_score >= min_score:
        _, length = smith_waterman(item[::-1], best_prefix[::-1])
        yield best_score / (MATCH * len(item)), item_id, best_score, end - length, end


def _with_joined_matches(
    documents_df: DataFrame, item_seeds_df: DataFrame, name: str, matching: MatchConfig
) -> DataFrame:
    """Add the matches column using shuffle joins.

    A text may match any number of items, so only the hashes of contaminated texts are ever broadcast.
    """
    schema = f"text_hash long, n_rows long, match {_MATCH_SCHEMA}"
    alignments_df = find_candidate_passages(documents_df, item_seeds_df).mapInArrow(
        partial(_align_candidates, matching), schema
    )
    matches = F.sort_array(F.collect_list("match"), asc=False).alias("matches")
    matches_by_text_df = materialize(
        alignments_df.groupBy("text_hash").agg(matches, F.max("n_rows").alias("n_rows"))
    )
    keyed_df = documents_df.select(text_hash(), "doc_id", F.struct("*").alias("row"))
    flagged_hashes_df = matches_by_text_df.drop("matches")
    clean_df, flagged_df = (
        skew_aware_join(keyed_df, flagged_hashes_df, ["text_hash"], "n_rows", how)
        for how in ("left_anti", "left_semi")
    )
    matched_df = salted_join(
        materialize(flagged_df), matches_by_text_df, ["text_hash"], "doc_id"
    ).select("row", "matches")
    return matched_df.union(
        clean_df.select("row", F.array().cast(_MATCH_ARRAY_SCHEMA))
    ).select("row.*", F.col("matches").alias(name))


def _align_candidates(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        row_indices = []
        matches = []
        candidates = batch.select(["item_id", "starts", "passages"]).to_pylist()
        for row_idx, (candidate, item) in enumerate(
            zip(candidates, hash_words(batch["text"]))
        ):
            passages = zip(
                candidate["starts"],
                (
                    np.frombuffer(passage_bytes, np.uint64)
                    for passage_bytes in candidate["passages"]
                ),
            )
            for match in _best_alignment(
                candidate["item_id"], item, passages, matching
            ):
                row_indices.append(row_idx)
                matches.append(match)
        matched_rows = batch.select(["text_hash", "n_rows"]).take(
            pa.array(row_indices, pa.int64())
        )
        yield matched_rows.append_column("match", pa.array(matches, _MATCH_ARROW_TYPE))


def _match_with_index(index: SeedIndex) -> Column:
    @F.arrow_udf(_MATCH_ARRAY_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matches
                for row_slice in iter_text_slices(texts)
                for matches in index.matches(texts[row_slice])
            ],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    return search(text_or_empty())
