"""Merge locally sorted runs of lines into a global order (Knuth, Sorting and Searching, 5.4).

Each task sorts its partition into a run. Sampled splitters range-partition the runs, and each range is split into
blocks, which are the only data shuffled. A task receives the blocks of its runs in the order it will consume them and
merges them with a loser tree, so it holds one block per run in memory. When the number of runs exceeds the fan-in,
the merge takes several passes, each with fewer runs and finer ranges, so task sizes stay roughly equal across passes.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.words import BATCH_BYTES
from panelsmith.runtime import batch_by_size, materialize

# These limits bound the sample, the only data collected to the driver. Past them, shards grow but are still streamed.
MAX_SHARDS = 8_192
SAMPLES_PER_SHARD = 32

_BLOCK_SCHEMA = "run long, shard long, number long, after string, lines array<string>"


@dataclass(frozen=True)
class MergeConfig:
    """Lines per output shard, merge fan-in and block size. These settings do not affect the sort order."""

    shard_lines: int = 1_000_000
    fan_in: int = 256
    block_characters: int = 1 << 17

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("A merge takes at least two runs.")


def merge_sort_lines(
    lines: DataFrame, merging: MergeConfig = MergeConfig()
) -> DataFrame:
    """Sort the non-null ``line`` column by code point, with one partition per ``shard``. Duplicates are kept."""
    runs = materialize(
        lines.select("line")
        .sortWithinPartitions("line")
        .withColumn("run", F.spark_partition_id())
    )
    n_lines, n_runs = runs.agg(F.count("*"), F.zeroifnull(F.max("run")) + 1).first()
    splitters = _sample_splitters(runs, n_lines, merging)
    strides = [1]
    while strides[0] * merging.fan_in < n_runs:
        strides.insert(0, strides[0] * merging.fan_in)
    for stride in strides:
        cuts = splitters[stride - 1 :: stride]
        n_runs = math.ceil(n_runs / merging.fan_in)
        blocks = runs.mapInArrow(
            partial(_split_runs_into_blocks, cuts, merging), _BLOCK_SCHEMA
        )
        partition_id = F.expr(f"int(shard * {n_runs} + run DIV {merging.fan_in})")
        sorted_blocks = blocks.repartitionById(
            (len(cuts) + 1) * n_runs, partition_id
        ).sortWithinPartitions("after", "run", "number")
        runs = sorted_blocks.mapInArrow(
            partial(_merge_runs, merging), "run long, shard long, line string"
        )
    return runs.drop("run")


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge one or more sorted runs, breaking ties in favour of the earlier run.

    Each node stores the loser of its comparison, so replacing the winner takes one comparison per level.
    """

    def next_entry(run: int) -> tuple[bool, str, int]:
        line = next(runs[run], None)
        return line is None, line or "", run

    winners = [None] * len(runs) + [next_entry(run) for run in range(len(runs))]
    losers = [None] * len(runs)
    for node in range(len(runs) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run = winners[1]
    while not exhausted:
        yield line
        candidate, node = next_entry(run), len(runs) + run
        while node := node // 2:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
        exhausted, line, run = candidate


def _sample_splitters(runs: DataFrame, n_lines: int, merging: MergeConfig) -> list[str]:
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        max(parallelism, math.ceil(n_lines / merging.shard_lines)), MAX_SHARDS
    )
    sample_df = runs.select("line").sample(
        min(1.0, SAMPLES_PER_SHARD * n_shards / max(n_lines, 1)), seed=0
    )
    samples = sorted(line for (line,) in sample_df.collect())
    return (
        sorted(
            {samples[len(samples) * shard // n_shards] for shard in range(1, n_shards)}
        )
        if samples
        else []
    )


def _split_runs_into_blocks(
    cuts: list[str], merging: MergeConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split runs into blocks per shard, keyed by when the merge will need them.

    ``after`` is the last line of the previous block, or null for a first block, which is needed immediately.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["run"].to_pylist(), batch["line"].to_pylist())
    )
    for (run, shard), group in groupby(
        rows, lambda row: (row[0], bisect_right(cuts, row[1]))
    ):
        prev_line = None
        for index, lines in enumerate(
            batch_by_size(map(itemgetter(1), group), len, merging.block_characters)
        ):
            keys = {
                "run": [run],
                "shard": [shard],
                "number": [index],
                "after": pa.array([prev_line], pa.string()),
            }
            yield pa.record_batch({**keys, "lines": [lines]})
            prev_line = lines[-1]


def _merge_runs(
    merging: MergeConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    first = next_block = next(blocks, None)

    def pop_block() -> dict:
        nonlocal next_block
        block, next_block = next_block, next(blocks, None)
        return block

    def iter_run_lines(block: dict) -> Iterator[str]:
        yield from block["lines"]
        while next_block and next_block["run"] == block["run"]:
            yield from pop_block()["lines"]

    runs = []
    while next_block and next_block["number"] == 0:
        runs.append(iter_run_lines(pop_block()))
    for lines in (
        batch_by_size(loser_tree_merge(runs), len, BATCH_BYTES) if runs else ()
    ):
        run, shard = (
            pa.repeat(value, len(lines))
            for value in (first["run"] // merging.fan_in, first["shard"])
        )
        yield pa.record_batch({"run": run, "shard": shard, "line": lines})
