"""Score samples with a block-partitioned cross join when there are too many models to collect to the driver.

Models stay in a DataFrame and are hashed into blocks of bounded size, and samples are hashed into buckets. Each
(block, bucket) pair is a tile, processed by one task that streams the samples and scores each batch against all of
the block's models by matrix multiplication.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelsmith.batches import column_to_matrix
from panelsmith.operators.matrix import Matrix
from panelsmith.operators.models import (
    INTERCEPT,
    TERM_FIELDS,
    clean_terms,
    with_probability,
)
from panelsmith.runtime import (
    MAX_FEATURES,
    collect_bounded,
    create_local_df,
    materialize,
)

# Target block size: roughly this many terms, or this many models if the models are small.
TERMS_PER_BLOCK = 2**18
MODELS_PER_BLOCK = 256

SCORES_PER_BATCH = 2**16

_SCORES_SCHEMA = "target_name string, score double, n_missing bigint"


@dataclass(frozen=True)
class ModelBlocks:
    """Models materialized as one ``models`` array per ``block``, along with the union of their ``features``.

    Has the same interface as :class:`~panelsmith.operators.models.ModelList`, but scales to any number of models.
    """

    blocks: DataFrame
    n_blocks: int
    features: tuple[str, ...]

    @classmethod
    def from_terms(cls, terms: DataFrame) -> ModelBlocks:
        """Build blocks from a table of terms. Feature names are collected to the driver, but the models are not."""
        term_sql = "struct(term_name AS feature, coefficient, scaler_mean AS mean, IF(scaler_var > 0, sqrt(scaler_var), 1))"
        feature_terms_sql = f"sort_array(collect_set({term_sql}) FILTER (WHERE term_name <> '{INTERCEPT}'))"
        by_model = clean_terms(terms).groupBy(F.col("target_name").alias("name"))
        models = materialize(
            by_model.agg(
                F.expr(
                    f"zeroifnull(max(coefficient) FILTER (WHERE term_name = '{INTERCEPT}')) AS intercept"
                ),
                F.expr(feature_terms_sql)
                .cast(f"array<struct<feature: string, {TERM_FIELDS}>>")
                .alias("terms"),
            )
        )
        (total_size,) = models.selectExpr(
            f"zeroifnull(sum(greatest(size(terms), {TERMS_PER_BLOCK / MODELS_PER_BLOCK}d)))"
        ).first()
        n_blocks = max(1, math.ceil(total_size / TERMS_PER_BLOCK))
        by_block = models.groupBy(
            F.expr(f"int(pmod(xxhash64(name), {n_blocks})) AS block")
        )
        blocks = materialize(
            by_block.agg(
                F.expr(
                    "sort_array(collect_list(struct(name, intercept, terms))) AS models"
                )
            )
        )
        feature_rows = collect_bounded(
            models.selectExpr("explode(terms.feature)").distinct(),
            MAX_FEATURES,
            "features",
        )
        return cls(
            blocks, n_blocks, tuple(sorted(feature for (feature,) in feature_rows))
        )

    def fingerprint(self) -> str:
        """Return a string that changes when any model changes, independent of block assignment."""
        models = self.blocks.selectExpr("explode(models) AS model")
        return json.dumps(
            models.selectExpr("count(*) AS n", "bit_xor(xxhash64(model)) AS checksum")
            .first()
            .asDict()
        )

    def absent(self, available: Sequence[str]) -> DataFrame:
        """Return the ``target_name`` and ``feature`` of each term whose feature is not in ``available``."""
        models = self.blocks.selectExpr("inline(models)")
        available_df = create_local_df(
            models.sparkSession,
            zip(set(available).intersection(self.features)),
            "feature string",
        )
        required_df = models.selectExpr(
            "name AS target_name", "explode(terms.feature) AS feature"
        )
        return required_df.join(
            F.broadcast(available_df), "feature", "left_anti"
        ).select(required_df.columns)

    def served_by(self, available: Sequence[str]) -> ModelBlocks:
        """Keep only the models whose features are all available."""
        absent_features = sorted(set(self.features).difference(available))
        supported = F.filter(
            "models",
            lambda model: ~F.exists(
                model["terms"], lambda term: term["feature"].isin(absent_features)
            ),
        )
        return replace(
            self,
            blocks=self.blocks.withColumn("models", supported).where(
                "size(models) > 0"
            ),
        )

    def beside(self, rows: DataFrame) -> DataFrame:
        """Cross-join ``rows`` with the blocks, adding each block's ``models`` array."""
        rows, blocks, _ = self._tiled(rows, F.xxhash64(*rows.columns))
        return rows.join(blocks.hint("shuffle_hash"), "_tile").drop("_tile")

    def score(self, matrix: Matrix) -> DataFrame:
        """Return the same rows as :func:`~panelsmith.operators.models.score_samples`. Absent features contribute 0."""
        metadata = matrix.rows.drop("vector")
        rows, blocks, n_tiles = self._tiled(matrix.rows, F.xxhash64(*metadata.columns))
        tiles = rows.unionByName(blocks, allowMissingColumns=True).repartitionById(
            n_tiles, "_tile"
        )
        schema = StructType(
            [*metadata.schema.toNullable(), *StructType.fromDDL(_SCORES_SCHEMA)]
        )
        score_fn = partial(_score_tile, matrix.features, metadata.columns)
        return with_probability(
            tiles.sortWithinPartitions(F.isnull("models")).mapInArrow(score_fn, schema)
        )

    def ranking(self, matrix: Matrix, k: int) -> DataFrame:
        """Return each sample's top ``k`` ``scores`` (ties broken by model name) and its count of positive scores."""
        rank_sql = "row_number() OVER (PARTITION BY sample_name ORDER BY score DESC, target_name) AS place"
        ranked = self.score(matrix).selectExpr(
            "sample_name", "target_name", "score", rank_sql
        )
        return ranked.groupBy("sample_name").agg(
            F.expr(
                f"sort_array(collect_list(IF(place <= {k}, struct(place, target_name, score), NULL))) AS scores"
            ),
            F.expr("count_if(score > 0) AS n_positive_models"),
        )

    def _tiled(
        self, rows: DataFrame, row_hash: Column
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the rows and the blocks, each replicated to every ``_tile`` it belongs to, and the tile count."""
        n_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tiles = n_buckets * self.n_blocks
        bucket = F.pmod(row_hash, F.lit(n_buckets)).cast("int")
        block_tiles = f"explode(sequence(block * {n_buckets}, (block + 1) * {n_buckets} - 1)) AS _tile"
        row_tiles = F.explode(F.sequence(bucket, F.lit(n_tiles - 1), F.lit(n_buckets)))
        return (
            rows.withColumn("_tile", row_tiles),
            self.blocks.selectExpr("models", block_tiles),
            n_tiles,
        )


def _score_tile(
    features: Sequence[str], details: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score one tile, whose block must be the first row. An empty block has no row, so its tile yields no scores."""
    scorer = None
    for batch in batches:
        if batch["models"][0].is_valid:
            scorer, batch = _BlockScorer(
                batch["models"][0].values, features
            ), batch.slice(1)
        if scorer:
            chunk_size = 1 + SCORES_PER_BATCH // len(scorer.names)
            yield from (
                scorer.score(batch.slice(start, chunk_size), details)
                for start in range(0, len(batch), chunk_size)
            )


class _BlockScorer:
    """Score batches against a block, stored as matrices with one column per model and one row per available feature."""

    def __init__(self, models: pa.StructArray, features: Sequence[str]):
        self.names, intercepts, terms = models.flatten()
        self._intercepts = intercepts.to_numpy()
        self._sizes = terms.value_lengths().to_numpy()
        term_features, *numeric_fields = terms.flatten().flatten()
        positions = (
            pc.index_in(term_features, pa.array(features, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        coefficients, means, scales = (
            column.to_numpy()[positions >= 0] for column in numeric_fields
        )
        self._positions, row_indices = np.unique(
            positions[positions >= 0], return_inverse=True
        )
        indices = (
            row_indices,
            np.repeat(np.arange(len(models)), self._sizes)[positions >= 0],
        )
        self._slopes, self._shifts, self._uses = np.zeros(
            (3, len(self._positions), len(models))
        )
        self._slopes[indices], self._shifts[indices] = (
            coefficients / scales,
            coefficients * means / scales,
        )
        self._uses[indices] = 1

    def score(self, batch: pa.RecordBatch, details: Sequence[str]) -> pa.RecordBatch:
        values = column_to_matrix(batch["vector"])[:, self._positions]
        present = ~np.isnan(values)
        scores = (
            self._intercepts
            + np.where(present, values, 0) @ self._slopes
            - present @ self._shifts
        )
        n_missing = (self._sizes - present @ self._uses).astype(np.int64)
        sample_idx, model_idx = np.divmod(np.arange(scores.size), len(self.names))
        score_cols = {
            "target_name": self.names.take(model_idx),
            "score": scores.ravel(),
            "n_missing": n_missing.ravel(),
        }
        return pa.record_batch(
            {**{name: batch[name].take(sample_idx) for name in details}, **score_cols}
        )
