"""Detect and collapse periodic runs (tandem repeats) of words.

A run ends in a branching square: a phrase that occurs twice in a row, with a different word after each copy. The
suffixes starting at the two copies then fall in different children of the LCP interval whose depth is the phrase
length. It is therefore enough to check, for each suffix on the smaller side of a split between children, whether the
suffix that many words later or earlier is on the other side (Stoye and Gusfield 2002). Left-rotating a square as far
as possible gives its run. This finds all runs of any period in O(n log n) steps, without a suffix tree or hashing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.corpus import select_texts
from panelsmith.llm.suffix_array import SuffixArray, match_lengths
from panelsmith.llm.words import RaggedArray, split_words, rebatch_by_text_size

# Suffixes are checked in chunks of about this size, which keeps memory linear in the batch's word count.
SUFFIXES_PER_CHUNK = 1 << 18

_COLLAPSED_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run, which must span at least ``min_words`` words and ``min_periods`` full periods."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self) -> None:
        if self.min_periods < 2:
            raise ValueError("A run holds its period at least twice.")


def collapse_periodic_runs(
    documents: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Find the periodic runs in each document and remove the words of each run that follow its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of words, and its
    ``period`` is the smallest one. Runs may overlap or be nested.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period``, in words)
    sorted by start and then period, ``most_repeated`` (the first run with the highest length-to-period ratio), and
    ``text`` (the remaining words joined by single spaces).

    A text that is null or has no words yields no runs, a null ``most_repeated`` and an empty text. A very long text
    is searched in full, using memory proportional to its length. Rows with a null or duplicate id are processed
    normally. Other columns are ignored, empty input produces empty output, and no shuffle is needed.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    collapsed = select_texts(documents).mapInArrow(
        partial(_collapse_batches, repetition), _COLLAPSED_SCHEMA
    )
    most_repeated = F.aggregate("runs", F.get("runs", 0), pick_more_repeated).alias(
        "most_repeated"
    )
    return collapsed.select("doc_id", "n_words", "runs", most_repeated, "text")


def find_periodic_runs(words: RaggedArray, repetition: RepetitionConfig) -> RaggedArray:
    """Return the runs in each dictionary-encoded text as rows of start, length and period."""
    texts = RaggedArray.from_lengths(
        np.insert(words.values + 1, words.offsets[1:], 0), words.lengths + 1
    )
    symbols = texts.owners * (int(texts.values.max()) + 1) + texts.values
    starts, periods = _primitive_squares(
        *np.hstack(list(_branching_squares(SuffixArray.of(symbols))))
    )
    rotations = match_lengths(symbols, starts - 1, starts + periods - 1, step=-1)
    starts = starts - rotations
    lengths = 2 * periods + rotations
    runs = np.column_stack([starts, lengths, periods])
    runs = runs[
        lengths >= np.maximum(repetition.min_words, repetition.min_periods * periods)
    ]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs_by_text = RaggedArray(runs, np.searchsorted(runs[:, 0], texts.offsets))
    runs[:, 0] -= texts.offsets[runs_by_text.owners]
    return runs_by_text


def _branching_squares(index: SuffixArray) -> Iterator[np.ndarray]:
    """Yield the starts and periods of all branching squares in chunks."""
    begins, splits, ends = index.branchings()
    sizes = np.minimum(splits - begins, ends - splits)
    small_begins, large_begins, large_ends = np.where(
        sizes == splits - begins, (begins, splits, ends), (splits, begins, splits)
    )
    chunk_bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // SUFFIXES_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(splits)), chunk_bounds):
        split_ids = np.repeat(chunk, sizes[chunk])
        offsets = np.arange(len(split_ids)) - np.repeat(
            np.cumsum(sizes[chunk]) - sizes[chunk], sizes[chunk]
        )
        suffixes = index.order[small_begins[split_ids] + offsets]
        depths = index.lcp[splits[split_ids]]
        rank_begins = large_begins[split_ids]
        rank_ends = large_ends[split_ids]
        # A negative index wraps around to a suffix that is too short to be in the interval.
        for candidates in (suffixes + depths, suffixes - depths):
            ranks = index.ranks[candidates]
            matches = np.flatnonzero((rank_begins <= ranks) & (ranks < rank_ends))
            yield np.stack(
                [np.minimum(suffixes[matches], candidates[matches]), depths[matches]]
            )


def _primitive_squares(
    starts: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the squares of each run before rotation, keeping the shortest.

    Squares from the same run share an end position and have periods q, 2q, 3q and so on. By the Fine-Wilf theorem,
    no other square with that end falls between them, and no other period is a multiple of its difference from the
    next smaller period.
    """
    ends = starts + 2 * periods
    order = np.lexsort((periods, ends))
    ends, periods = ends[order], periods[order]
    same_end = np.flatnonzero(np.diff(ends) == 0) + 1
    multiples = same_end[
        periods[same_end] % (periods[same_end] - periods[same_end - 1]) == 0
    ]
    return np.delete(ends - 2 * periods, multiples), np.delete(periods, multiples)


def _collapse_batches(
    repetition: RepetitionConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        vocabulary, words = split_words(batch["text"])
        runs = find_periodic_runs(words, repetition)
        starts, lengths, periods = runs.values.T
        flat_starts = words.offsets[runs.owners] + starts
        size = len(words.values) + 1
        deltas = np.bincount(flat_starts + periods, minlength=size) - np.bincount(
            flat_starts + lengths, minlength=size
        )
        retained = words.where(np.cumsum(deltas[:-1]) == 0)
        run_structs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.lengths,
                "runs": pa.ListArray.from_arrays(runs.offsets, run_structs),
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(
                        retained.offsets, vocabulary.take(retained.values)
                    ),
                    " ",
                ),
            }
        )
