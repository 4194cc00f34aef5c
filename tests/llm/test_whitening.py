"""Compare distributed whitening with a NumPy reference computed on the full matrix."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelsmith.llm import jobs
from panelsmith.llm.row_blocks import BlockConfig, store_row_blocks
from panelsmith.llm.whitening import fit_whitening, identity_error, whiten
from panelsmith.runtime import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import read_table, collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [1.0, 1.0, -math.inf],
    [1.0, 2.0],
]


def make_embeddings_df(spark, rows, num_partitions=3):
    df = create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(num_partitions)
    return with_conflicting_columns(df).withColumns(
        dict.fromkeys(("vector", "whitened", "block"), F.lit("clash"))
    )


def reference_whitening(train_vectors, vectors):
    """Return the whitened vectors and explained variance ratios, making each component's dominant entry positive."""
    _, singular_values, components = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )
    components *= np.sign(
        components[range(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    return (
        vectors - train_vectors.mean(axis=0)
    ) @ components.T / singular_values * len(
        train_vectors
    ) ** 0.5, singular_values**2 / (
        singular_values**2
    ).sum()


@pytest.mark.parametrize(
    "blocking",
    [BlockConfig(), BlockConfig(60, 200, 2)],
    ids=["one_wave", "small_blocks_and_waves"],
)
def test_whitens_correlated_vectors_with_large_mean(spark, blocking):
    rng = np.random.default_rng(0)
    vectors = 1e6 + rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(
        spark,
        [*enumerate(vectors.tolist()), *((-1, vector) for vector in INVALID_VECTORS)],
    )
    model = fit_whitening(embeddings_df, blocking=blocking)
    whitened_df, (expected, variance_ratios) = whiten(
        embeddings_df, model, blocking=blocking
    ), reference_whitening(vectors, vectors)
    ids, actual = zip(*collect_sorted_rows(whitened_df))
    assert (
        ids == tuple(range(300))
        and model.n_rows == 300
        and identity_error(whitened_df) < 1e-9
    )
    np.testing.assert_allclose(actual, expected, atol=1e-7)
    np.testing.assert_allclose(model.explained, variance_ratios)


def test_job_matches_numpy_with_duplicate_and_invalid_rows(spark, tiny_study, tmp_path):
    vectors = read_table(tiny_study, "embeddings")["embedding"].to_pylist()
    valid_rows = [
        (None, vectors[0]),
        *enumerate(vectors),
        *((1000 + n // 2, vectors[1]) for n in range(250)),
    ]
    invalid_rows = [
        (-1, None),
        *((-1, [entry, *vectors[2][1:]]) for entry in (None, math.nan, math.inf)),
    ]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    pq.write_table(
        pa.table(list(zip(*valid_rows, *invalid_rows)), schema=schema),
        tmp_path / "embeddings.parquet",
    )
    quantized = np.floor(256 * np.array([vector for _, vector in valid_rows])).astype(
        np.int64
    )
    distinct_vectors = np.unique(quantized, axis=0)
    whitened, variance_ratios = reference_whitening(distinct_vectors, quantized)
    deviations = (
        (len(distinct_vectors) * quantized - distinct_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)

    actual_df = jobs.whitened_embeddings(spark, str(tmp_path))
    assert [data_type for _, data_type in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    assert collect_sorted_rows(
        actual_df, "component", *actual_df.drop("component").columns
    ) == [
        (
            i + 1,
            vec_id,
            len(distinct_vectors),
            deviation,
            *map(pytest.approx, (values[i], variance_ratios[i], 0)),
        )
        for i in range(4)
        for (vec_id, _), deviation, values in zip(valid_rows, deviations, whitened)
    ]


def test_whitens_equal_variance_components_and_drops_zero_variance_components(spark):
    vectors = [[x, y, 0.1, x + y, x - y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    model = fit_whitening(embeddings_df, 4)
    actual = np.array(
        [
            values
            for _, _, values in whiten(
                embeddings_df, model, keep=["vec_id", "label"]
            ).collect()
        ]
    )
    np.testing.assert_allclose(model.variances, [3, 3])
    np.testing.assert_allclose(actual.T @ actual / 4, np.eye(2), atol=1e-12)
    assert whiten(make_embeddings_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[0.1, 0.7]] * 3],
    ids=["no_rows", "no_vectors", "one_vector"],
)
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    assert collect_sorted_rows(whiten(embeddings_df, fit_whitening(embeddings_df))) == [
        (n, []) for n, vector in enumerate(vectors) if vector
    ]
    embeddings_df.select("vec_id", "embedding").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_identity_error_detects_unwhitened_vectors(spark):
    df = create_local_df(
        spark, zip([[1.0, 6.0], [-1.0, 4.0]]), "whitened array<double>"
    )
    assert identity_error(df) == pytest.approx(1)


def test_gram_and_projection_products_are_balanced_across_partitions(spark):
    vectors_df = spark.range(0, 640, numPartitions=2).selectExpr(
        "id AS label", "array(double(id), 1d) AS vector"
    )
    (blocks,) = store_row_blocks(
        vectors_df, 2, BlockConfig(block_values=20, task_values=80)
    )
    left, right = (
        blocks.centred(np.zeros(2), blocks_per_turn)
        for blocks_per_turn in (1, blocks.stripes)
    )
    partial_sums = (
        left.transpose()
        .multiply(right)
        .blocks.map(lambda block: block[1][1, 1])
        .glom()
        .collect()
    )
    blocks_per_partition = (
        left.multiply(blocks.on_diagonal(np.eye(2))).blocks.glom().map(len).collect()
    )
    assert (
        sum(map(sum, partial_sums)) == 640
        and max(map(sum, partial_sums)) <= 40
        and max(blocks_per_partition) <= 4
    )
