"""Store vectors as row blocks of an MLlib ``BlockMatrix``, laid out so that multiplication uses the whole cluster.

MLlib partitions a matrix product by the blocks of its result. For a tall-and-skinny matrix, that would put all rows
in one or a few tasks. Row blocks are therefore distributed round-robin over several block columns, called stripes,
with the rest of each block row left empty. The result is then a grid of blocks, and each row block contributes to
exactly one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from panelsmith.batches import matrix_to_column, column_to_matrix
from panelsmith.functions.expressions import typed_literal
from panelsmith.runtime import make_scratch_path
from panelsmith.sources.filesystem import literal_glob

_MATRIX_BLOCK_SCHEMA = StructType().add("block", "long").add("matrix", MatrixUDT())


@dataclass(frozen=True)
class BlockConfig:
    """The target number of values per block and per multiplication task. These settings do not affect results.

    Multiplication collects block indices to the driver, so rows are processed in waves of ``wave_tasks`` input tasks.
    """

    block_values: int = 1 << 18
    task_values: int = 1 << 22
    wave_tasks: int = 1_024


@dataclass(frozen=True)
class RowBlocks:
    """One wave of stored blocks. ``rows`` holds each ``block`` with its ``values``, ``sums`` and row ``labels``."""

    rows: DataFrame
    n_blocks: int
    height: int
    width: int
    stripes: int

    def centred(self, mean: np.ndarray, blocks_per_turn: int = 1) -> BlockMatrix:
        """Return the rows minus ``mean``, with blocks assigned round-robin to stripes and short blocks zero-padded."""
        blocks = self.rows.select("block", "values")
        # A product runs about one task per partition of its larger operand, so pad with empty partitions.
        if (n_missing := self.stripes**2 - blocks.rdd.getNumPartitions()) > 0:
            empty = blocks.sparkSession.range(n_missing, numPartitions=n_missing).where(
                "id < 0"
            )
            blocks = blocks.union(empty.select("id", F.lit(b"")))
        matrices = blocks.mapInArrow(
            partial(_centre_blocks, mean, self.height), _MATRIX_BLOCK_SCHEMA
        )
        stripe = F.expr(f"block DIV {blocks_per_turn} % {self.stripes}")
        indexed = matrices.select(F.struct("block", stripe), "matrix")
        shape = (self.height, self.width)
        # The BlockMatrix constructor makes the same call, but first pickles every value in the RDD individually.
        matrix = callMLlibFunc(
            "createBlockMatrix",
            indexed,
            *shape,
            self.n_blocks * shape[0],
            self.stripes * shape[1],
        )
        return BlockMatrix(matrix, *shape)

    def on_diagonal(self, matrix: np.ndarray) -> BlockMatrix:
        """Build a block-diagonal right operand that applies a small matrix to every stripe."""
        block, (height, width) = (
            DenseMatrix(*matrix.shape, matrix.ravel(order="F")),
            matrix.shape,
        )
        stripes = self.rows.sparkSession.sparkContext.parallelize(
            range(self.stripes), self.stripes
        )
        blocks = stripes.map(lambda stripe: ((stripe, stripe), block))
        return BlockMatrix(
            blocks, height, width, self.stripes * height, self.stripes * width
        )


def store_row_blocks(
    df: DataFrame, width: int, block_config: BlockConfig
) -> list[RowBlocks]:
    """Pack ``label, vector`` rows into blocks within each partition and store them. Collects only per-task counts."""
    spark = df.sparkSession
    path = make_scratch_path(df.sparkSession, "row-blocks")
    schema = StructType.fromDDL(
        "nth long, n_rows long, values binary, sums array<double>"
    )
    schema.add("labels", ArrayType(df.schema["label"].dataType))
    packed = df.mapInArrow(
        partial(_pack_blocks, max(width, block_config.block_values // width)), schema
    ).withColumns(
        {
            "task": F.spark_partition_id(),
            "wave": F.expr(f"spark_partition_id() DIV {block_config.wave_tasks}"),
        }
    )
    packed.write.partitionBy("wave").parquet(path, compression="zstd")
    stored = spark.read.schema(packed.schema).parquet(literal_glob(path))
    task_stats = (
        stored.groupBy("wave", "task").agg(F.count("*"), F.max("n_rows")).collect()
    )
    waves = []
    for wave, wave_stats in groupby(sorted(task_stats), lambda row: row.wave):
        _, task_ids, counts, heights = zip(*wave_stats)
        block_offsets = typed_literal(
            dict(zip(task_ids, accumulate(counts, initial=0))), "map<string, long>"
        )
        block_index = block_offsets[F.col("task").cast("string")] + F.col("nth")
        target_tasks = max(
            spark.sparkContext.defaultParallelism,
            sum(counts) * max(heights) * width / block_config.task_values,
        )
        stripes = math.ceil(math.sqrt(min(target_tasks, sum(counts))))
        blocks = stored.where(F.col("wave") == wave).withColumn("block", block_index)
        waves.append(RowBlocks(blocks, sum(counts), max(heights), width, stripes))
    return waves


def _pack_blocks(
    height: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for index, batch in enumerate(_rebatch(batches, height)):
        values = column_to_matrix(batch["vector"])
        labels = pa.ListArray.from_arrays([0, len(batch)], batch["label"])
        block = {
            "nth": index,
            "n_rows": len(batch),
            "values": values.tobytes(),
            "sums": values.sum(axis=0),
        }
        yield pa.record_batch(
            {**{name: [value] for name, value in block.items()}, "labels": labels}
        )


def _centre_blocks(
    mean: np.ndarray, height: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block, centred and zero-padded, as a row-major MLlib dense matrix."""
    matrix_type = to_arrow_type(MatrixUDT())
    for batch in batches:
        for block, serialized in zip(batch["block"].to_pylist(), batch["values"]):
            values = np.frombuffer(serialized.as_buffer()).reshape(-1, len(mean)) - mean
            padded = matrix_to_column(
                np.pad(values, ((0, height - len(values)), (0, 0))).reshape(1, -1)
            )
            dense = {
                "type": [1],
                "numRows": [height],
                "numCols": [len(mean)],
                "values": padded,
                "isTransposed": [True],
            }
            columns = [
                pa.array(dense.get(field.name, [None]), field.type)
                for field in matrix_type
            ]
            yield pa.record_batch(
                {
                    "block": [block],
                    "matrix": pa.StructArray.from_arrays(columns, type=matrix_type),
                }
            )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        end = len(rows) - len(rows) % size
        yield from (rows.slice(start, size) for start in range(0, end, size))
        remainder = [rows.slice(end)]
    yield from filter(len, remainder)
