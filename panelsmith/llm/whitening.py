"""PCA whitening: rotate and scale embeddings so that their components are uncorrelated and have unit variance.

The centred rows form a distributed ``BlockMatrix``. Multiplying its transpose by itself gives the scatter matrix,
which is eigendecomposed on the driver. A second multiplication, by the whitening matrix, projects the rows. Only
d x d matrices are collected, where d is the embedding dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.batches import matrix_to_column
from panelsmith.llm.row_blocks import BlockConfig, RowBlocks, store_row_blocks
from panelsmith.runtime import materialize, union_all

# The scatter matrix is collected to the driver and takes 128 MB at this dimension.
MAX_DIMENSIONS = 4_096


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on ``n_rows`` vectors: their ``sums``, and unit ``axes`` as columns in descending variance order."""

    n_rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite elements."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < math.inf),
        F.lit(False),
    )


def fit_whitening(
    embeddings: DataFrame,
    n_components: int | None = None,
    distinct: bool = False,
    blocking: BlockConfig = BlockConfig(),
) -> WhiteningModel:
    """Fit the top ``n_components`` principal axes (default: all) from the population covariance of ``embedding``.

    With ``distinct``, vectors are deduplicated first; otherwise duplicate rows are each counted. Each axis is signed
    so that its largest-magnitude element is positive, and axes of equal variance form an arbitrary basis of their
    eigenspace. Zero-variance directions cannot be whitened and are dropped, so empty input or a single vector gives
    no axes.

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ from the most
    common length (ties go to the longest). Extra columns are ignored.
    """
    vectors_df = _select_labelled_vectors(embeddings, ())
    modal_width_df = (
        vectors_df.groupBy(F.size("vector").alias("width"))
        .count()
        .agg(F.max(F.struct("count", "width")))
    )
    _, width = modal_width_df.first()[0] or (0, 0)
    if not width:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"Embeddings have {width} entries, and at most {MAX_DIMENSIONS} can be whitened."
        )
    vectors_df = vectors_df.where(F.size("vector") == width)
    block_groups = store_row_blocks(
        vectors_df.distinct() if distinct else vectors_df, width, blocking
    )
    partial_sums_df = union_all(blocks.rows for blocks in block_groups).select(
        "n_rows", F.posexplode("sums")
    )
    _, counts, sums = np.array(
        sorted(partial_sums_df.groupBy("pos").sum("n_rows", "col").collect())
    ).T
    n_rows = int(counts[0])

    covariance = (
        sum(_compute_scatter_matrix(blocks, sums / n_rows) for blocks in block_groups)
        / n_rows
    )
    variances, axes = (values[..., ::-1] for values in np.linalg.eigh(covariance))
    precision = width * np.finfo(float).eps
    tolerance = (
        precision * variances[0] + (precision * np.abs(sums / n_rows).max()) ** 2
    )
    component_indices = np.flatnonzero(variances > tolerance)[:n_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), range(width)])
    return WhiteningModel(
        n_rows,
        sums,
        (axes * signs)[:, component_indices],
        variances[component_indices],
        float(np.trace(covariance)),
    )


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    keep: Sequence[str] = ("vec_id",),
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Centre ``embedding``, project it onto the model's axes and divide by each axis's standard deviation.

    Returns the ``keep`` columns and the result as ``whitened``. Rows whose vector :func:`fit_whitening` would skip
    are dropped; all others are retained, including those with null or duplicate ids. If the model has no axes, the
    arrays are empty. Extra columns are ignored, and empty input gives empty output.
    """
    width = len(model.sums)
    vectors_df = _select_labelled_vectors(embeddings, keep).where(
        F.size("vector") == width
    )
    whitened_df = vectors_df.select(
        "label", F.array().cast("array<double>").alias("whitened")
    )
    if len(model.variances) and (
        block_groups := store_row_blocks(vectors_df, width, blocking)
    ):
        unpack = partial(_unpack_blocks, len(model.variances))
        whitened_df = union_all(
            materialize(_project_blocks(blocks, model)) for blocks in block_groups
        ).mapInArrow(unpack, whitened_df.schema)
    return whitened_df.select(
        *(F.col("label")[f"_{i}"].alias(name) for i, name in enumerate(keep)),
        "whitened",
    )


def identity_error(whitened_df: DataFrame) -> float | None:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or None if empty."""
    pairs_df = whitened_df.selectExpr(
        "whitened", "posexplode(whitened) AS (a, x)"
    ).selectExpr("a", "x", "posexplode(slice(whitened, 1, a + 1)) AS (b, y)")
    errors_df = pairs_df.groupBy("a", "b").agg(
        F.expr("abs(covar_pop(x, y) - int(a = b)) AS error")
    )
    return errors_df.agg(F.max("error")).first()[0]


def _select_labelled_vectors(embeddings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select valid embeddings as ``vector``, with the ``keep`` columns in a ``label`` struct.

    Parquet cannot store an empty struct, so a placeholder field is added when ``keep`` is empty.
    """
    fields = [embeddings[name].alias(f"_{i}") for i, name in enumerate(keep)] or [
        F.lit(True).alias("_0")
    ]
    valid_df = embeddings.where(is_finite_vector(F.col("embedding")))
    return valid_df.select(
        F.struct(*fields).alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )


def _compute_scatter_matrix(blocks: RowBlocks, mean: np.ndarray) -> np.ndarray:
    """Compute the scatter matrix as a sum of partial scatter matrices.

    The two operands use different block layouts, so each block of the product covers a subset of the rows.
    """
    partial_scatters = (
        blocks.centred(mean)
        .transpose()
        .multiply(blocks.centred(mean, blocks_per_turn=blocks.stripes))
    )
    return partial_scatters.blocks.map(
        lambda indexed_block: indexed_block[1].toArray()
    ).treeReduce(np.add)


def _project_blocks(blocks: RowBlocks, model: WhiteningModel) -> DataFrame:
    centred = blocks.centred(model.sums / model.n_rows)
    product = centred.multiply(
        blocks.on_diagonal(model.axes / np.sqrt(model.variances))
    )
    values_rdd = product.blocks.map(
        lambda indexed_block: (
            indexed_block[0][0],
            indexed_block[1].toArray().tobytes(),
        )
    )
    # Force a sort-merge join: Spark's size estimate counts an array as one element, so it might broadcast the labels.
    labels_df = blocks.rows.select("block", "labels").hint("merge")
    return labels_df.join(
        blocks.rows.sparkSession.createDataFrame(
            values_rdd, "block long, values binary"
        ),
        "block",
    )


def _unpack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for labels, values in zip(batch["labels"], batch["values"]):
            whitened = np.frombuffer(values.as_buffer()).reshape(-1, width)[
                : len(labels)
            ]
            yield pa.record_batch(
                {"label": labels.values, "whitened": matrix_to_column(whitened)}
            )
