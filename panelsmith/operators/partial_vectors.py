"""Assemble the latest vector of each sample from raw cells in a single shuffle.

Each task pre-aggregates its input into partial vectors: a sample's latest cell per feature, along with that cell's
ordering keys. Merging keeps the newer cell, so it is order-independent and idempotent. This limits skew from a control
sample that appears in every batch: its cells stay distributed over the map tasks, each of which emits one vector for
it, and the reduce task buffers at most one vector in addition to its current batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.operators.matrix import Matrix, with_positions
from panelsmith.runtime import batch_by_size
from panelsmith.sources.buckets import (
    SAMPLE_KEY,
    get_bucket_count,
    materialize_by_sample,
)

# Number of cells that a task processes at a time.
CELLS_PER_CHUNK = 2**19


def materialize_vectors(
    cells: DataFrame,
    value_col: str,
    features: Sequence[str],
    latest_by: Sequence[str],
    extra_cols: Sequence[str] = (),
    cleaned_name: Column | None = None,
) -> Matrix:
    """Materialize the rows of :func:`~panelsmith.operators.matrix.assemble_matrix`, keyed and bucketed by ``sample_name``.

    Cells are deduplicated per sample and feature, keeping the latest by the ``latest_by`` columns, which must be
    non-null integers. NaN values are returned as null. ``cleaned_name``, an expression over ``sample_name``, replaces
    that column after the cells are packed.
    """
    arrays = ["vector", *extra_cols]
    # Cells of unlisted features share one extra position, which only records that their sample exists.
    key_cols = [F.coalesce("position", F.lit(len(features))), *map(F.col, latest_by)]
    indexed_df = with_positions(cells, features).select(
        SAMPLE_KEY,
        *(key_col.cast("bigint") for key_col in key_cols),
        *(F.col(name).cast("double") for name in (value_col, *extra_cols)),
    )
    partials = indexed_df.toDF(SAMPLE_KEY, "position", *latest_by, *arrays).mapInArrow(
        _pack_partials, f"{SAMPLE_KEY} string, cells binary"
    )
    if cleaned_name is not None:
        partials = partials.withColumn(SAMPLE_KEY, cleaned_name)
    partitioned_df = partials.repartition(
        get_bucket_count(cells.sparkSession), SAMPLE_KEY
    ).sortWithinPartitions(SAMPLE_KEY)
    schema = ", ".join(
        [f"{SAMPLE_KEY} string", *(f"{name} array<double>" for name in arrays)]
    )
    vectors = partitioned_df.mapInArrow(
        partial(_complete, len(features), len(key_cols), arrays), schema
    )
    return Matrix(materialize_by_sample(vectors, shuffled=True), tuple(features))


class _PartialVectors(NamedTuple):
    """Sparse vectors: sample ``names[i]`` has ``sizes[i]`` rows in ``cells`` (position, ordering keys, value bits)."""

    names: pa.Array
    sizes: np.ndarray
    cells: np.ndarray

    def where(self, mask: np.ndarray) -> _PartialVectors:
        return _PartialVectors(
            self.names.filter(mask),
            self.sizes[mask],
            self.cells.compress(np.repeat(mask, self.sizes), 0),
        )

    def packed(self) -> pa.RecordBatch:
        offsets = np.append(
            0, np.cumsum(self.sizes) * self.cells.shape[1] * self.cells.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.cells.ravel())]
        cells = pa.Array.from_buffers(pa.binary(), len(self.sizes), buffers)
        return pa.record_batch({SAMPLE_KEY: self.names, "cells": cells})


def _merge_partials(
    partials: Iterable[_PartialVectors],
) -> tuple[_PartialVectors, np.ndarray]:
    """Return one partial vector per sample, in first-seen order, and a mask of the samples that had duplicate cells."""
    names, sizes, cells = zip(*partials)
    encoded_names = pa.concat_arrays(names).dictionary_encode("encode")
    cells = np.concatenate(cells)
    sample_ids = np.repeat(
        encoded_names.indices.to_numpy().astype(np.int64), np.concatenate(sizes)
    )
    cell_keys = (sample_ids << 32) + cells[:, 0]
    order = np.argsort(cell_keys)
    superseded = np.diff(cell_keys[order], append=-1) == 0
    duplicate_indices = np.flatnonzero(superseded | np.roll(superseded, 1))
    duplicate_rows = order[duplicate_indices]
    order[duplicate_indices] = duplicate_rows[
        np.lexsort((*cells[duplicate_rows].T[:0:-1], cell_keys[duplicate_rows]))
    ]
    latest_rows = order[~superseded]
    stale_rows = order[superseded]
    sizes, stale_counts = (
        np.bincount(sample_ids[rows], minlength=len(encoded_names.dictionary))
        for rows in (latest_rows, stale_rows)
    )
    return (
        _PartialVectors(
            encoded_names.dictionary, sizes, cells.take(latest_rows, axis=0)
        ),
        stale_counts > 0,
    )


def _pack_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack cells into partial vectors. Samples with duplicates are buffered, as they are likely to recur in the next chunk."""

    def to_single_cell_partials(batch: pa.RecordBatch) -> _PartialVectors:
        columns = [
            column.to_numpy(zero_copy_only=False).view(np.int64)
            for column in batch.columns[1:]
        ]
        return _PartialVectors(
            batch[SAMPLE_KEY], np.ones(len(batch), np.int64), np.column_stack(columns)
        )

    buffered = []
    for chunk in batch_by_size(batches, len, CELLS_PER_CHUNK):
        merged, should_buffer = _merge_partials(
            [*buffered, *map(to_single_cell_partials, chunk)]
        )
        should_buffer &= np.cumsum(merged.sizes * should_buffer) <= CELLS_PER_CHUNK
        buffered = [merged.where(should_buffer)]
        yield merged.where(~should_buffer).packed()
    yield from (partials.packed() for partials in buffered)


def _complete(
    width: int, n_numbers: int, arrays: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial vectors, sorted by sample, into dense ones. Only a batch's last sample can continue in the next."""
    buffered = []
    for batch in batches:
        payloads = batch["cells"].to_pylist()
        cells = np.frombuffer(b"".join(payloads), np.int64).reshape(
            -1, n_numbers + len(arrays)
        )
        sizes = np.array([len(payload) for payload in payloads]) // cells[0].nbytes
        merged, _ = _merge_partials(
            [*buffered, _PartialVectors(batch[SAMPLE_KEY], sizes, cells)]
        )
        is_last = np.arange(len(merged.sizes)) == len(merged.sizes) - 1
        buffered = [merged.where(is_last)]
        yield from _to_dense_batches(merged.where(~is_last), width, arrays)
    for partials in buffered:
        yield from _to_dense_batches(partials, width, arrays)


def _to_dense_batches(
    partials: _PartialVectors, width: int, arrays: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    offsets = np.append(0, np.cumsum(partials.sizes))
    batch_size = 1 + CELLS_PER_CHUNK // (width + 1)
    for start in range(0, len(partials.sizes), batch_size):
        sizes = partials.sizes[start : start + batch_size]
        cells = partials.cells[offsets[start] : offsets[start + len(sizes)]]
        columns = {}
        for name, bits in zip(arrays, cells.T[-len(arrays) :]):
            values = np.full((len(sizes), width + 1), np.nan)
            values[np.repeat(np.arange(len(sizes)), sizes), cells[:, 0]] = bits.view(
                np.float64
            )
            flat_values = pa.array(values[:, :width].ravel(), from_pandas=True)
            columns[name] = pa.ListArray.from_arrays(
                np.arange(len(sizes) + 1) * width, flat_values
            )
        yield pa.record_batch(
            {SAMPLE_KEY: partials.names[start : start + batch_size], **columns}
        )
