"""Test nearest neighbors, PCA and UMAP against brute-force references."""

import numpy as np
import pytest
from panelsmith.plans import maps
from panelsmith.plans.model_inputs_sql import PANEL_FRAMES
from panelsmith.plans.study_sql import SPLIT_CTE
from panelsmith.runtime import create_local_df
from tests.support import run_duckdb_query


def make_points_df(spark, **points_by_target):
    rows = [
        (target, f"s{i:05}", point)
        for target, points in points_by_target.items()
        for i, point in enumerate(points.tolist())
    ]
    return create_local_df(
        spark, rows, "target_name string, sample_name string, vector array<double>"
    )


def compute_pairwise_distances(points):
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))
    np.fill_diagonal(distances, np.inf)
    return distances


def iter_standardized_panels(data_dir):
    for target, rows in (
        run_duckdb_query(data_dir, PANEL_FRAMES)
        .to_pandas()
        .sort_values("sample_name")
        .groupby("target_name")
    ):
        values = np.stack(rows.feature_values)
        yield target, (values - values.mean(axis=0)) / np.where(
            np.ptp(values, axis=0) > 0, values.std(axis=0), 1
        )


@pytest.mark.parametrize("study", ["tiny_study", "awkward_study"])
def test_approximate_neighbors_have_high_recall_for_every_panel(spark, request, study):
    data_dir = request.getfixturevalue(study)
    neighbors = (
        maps.approx_sample_neighbors(spark, data_dir)
        .toPandas()
        .sort_values(["sample_name", "neighbor_rank"])
    )
    for target, points in iter_standardized_panels(data_dir):
        neighbor_distances = (
            neighbors[neighbors.target_name == target]
            .distance.to_numpy()
            .reshape(len(points), 5)
        )
        assert (
            neighbor_distances
            <= np.sort(compute_pairwise_distances(points))[:, [4]] + 1e-9
        ).mean() >= 0.9


def project_onto_principal_axes(points):
    axes = np.linalg.svd(points - points.mean(axis=0), full_matrices=False).Vh[:3]
    return (
        points
        @ (axes * np.sign(axes[range(3), np.abs(axes).argmax(axis=1)])[:, None]).T
    )


def test_proteome_projection_matches_reference_pca(spark, tiny_study):
    rows = run_duckdb_query(
        tiny_study,
        f"WITH {SPLIT_CTE} SELECT intensities FROM split_rows ORDER BY sample_name",
    )
    values = np.array(rows["intensities"].to_pylist())
    points = (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )
    actual = (
        maps.proteome_projection(spark, tiny_study)
        .toPandas()
        .sort_values("sample_name")
    )
    np.testing.assert_allclose(
        actual[["pc1", "pc2", "pc3"]], project_onto_principal_axes(points), atol=1e-8
    )


@pytest.mark.parametrize("job", [maps.sample_umap_embedding, maps.sample_neighbors])
def test_target_without_panel_returns_no_rows(spark, awkward_study, job):
    assert job(spark, awkward_study, "AA_BB").collect() == []
    with pytest.raises(ValueError, match="no row for mistyped"):
        job(spark, awkward_study, "mistyped")
