"""Test the single-target workflow, from raw measurements to selected markers and the cohort embedding."""

import numpy as np
import pyarrow as pa
import pytest

from panelsmith.plans import older_workflow, samples
from tests.support import read_table, collect_sorted_rows, write_study

COORDINATE_COLUMNS = ["umap_1", "umap_2", "umap_3"]


@pytest.fixture(scope="module")
def quick_study(sample_study, tmp_path_factory):
    settings = read_table(sample_study, "target_settings")
    quick_settings = pa.Table.from_pylist(
        [row | {"elnet_repeats": 4} for row in settings.to_pylist()], settings.schema
    )
    return write_study(
        tmp_path_factory.mktemp("quick"),
        like=sample_study,
        target_settings=quick_settings,
    )


def test_older_workflow_runs_only_requested_targets(spark, quick_study, tmp_path):
    summary = older_workflow.train_older_workflow(
        spark, quick_study, str(tmp_path), targets=["VELM"]
    )
    assert collect_sorted_rows(summary, "target_name", "status", "n_fits") == [
        ("VELM", "ok", 20)
    ]
    assert [path.name for path in tmp_path.glob("*.txt")] == [
        "VELM_selected_features.txt"
    ]
    with pytest.raises(ValueError, match="no row for mistyped"):
        older_workflow.train_older_workflow(spark, quick_study, targets=["mistyped"])
