"""Conversions between Arrow array columns and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
