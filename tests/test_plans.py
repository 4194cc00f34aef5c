"""Physical plan tests: pushdown, column pruning, shuffles and avoidance of Python UDFs."""

import re

import pytest

from panelsmith.learning.fitting import TrainingSet
from panelsmith.operators.external import build_external_matrix
from panelsmith.operators.joins import salted_join
from panelsmith.operators.ranking import shuffle_within_groups
from panelsmith.plans import (
    maps,
    model_inputs,
    predictions,
    profiles,
    runs,
    samples,
    scoring,
    selection,
)
from panelsmith.plans.study import Study
from panelsmith.sources.outputs import Merge, Table, UpsertTable
from panelsmith.streaming.increments import filter_to_matching_batches


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        samples.join_cohort,
        samples.high_confidence_features,
        profiles.missing_value_profile,
        scoring.call_tumour_type,
        scoring.external_feature_coverage,
        selection.wald_fdr_significance,
        predictions.recall_by_content,
        runs.ridge_c_votes,
        maps.feature_pair_histogram,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tiny_study, plan_of, job):
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|InArrow",
        plan_of(job(spark, tiny_study)),
    )


def test_intensity_cells_use_partial_aggregation_single_shuffle_and_column_pruning(
    spark, tiny_study, plan_of
):
    plan = plan_of(Study(spark, tiny_study).intensity_cells())
    assert "partial_max" in plan and len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "identification" not in plan and "measured_at" not in plan


def test_external_cohort_lines_are_shuffled_without_sample_ids(
    spark, tiny_study, plan_of
):
    plan = plan_of(
        build_external_matrix(Study(spark, tiny_study).external_cohorts(), ["P"]).rows
    )
    (partial_agg,) = re.findall(r"partial_max\(.*", plan)
    assert "line#" in partial_agg and "ids#" not in partial_agg


def test_filters_and_limits_are_pushed_below_shuffle(spark, tiny_study, plan_of):
    assert "EqualTo(term_name,MCC_score)" in plan_of(
        selection.grade_selection_runs(spark, tiny_study)
    )
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(selection.top_abs_coefficients(spark, tiny_study)),
    )


def test_shuffle_within_groups_partitions_window_by_class_and_range(
    spark, tiny_study, plan_of
):
    shuffled_df = shuffle_within_groups(
        Study(spark, tiny_study).samples(), ["class_code"], "sample_name", 1, "test"
    )
    assert re.search(
        r"windowspecdefinition\(class_code#\d+, _range#\d+L, _draw",
        plan_of(shuffled_df),
    )


def test_micro_batch_pushes_batch_id_filter_down_to_stored_table(
    spark, tmp_path, plan_of
):
    table = UpsertTable(spark, str(tmp_path), Merge(["batch_id"], ["seen"]))
    for version in (1, 2):
        table.upsert(spark.range(9).selectExpr("id AS batch_id", f"{version} AS seen"))
    micro_batch_df = spark.range(7, 8).selectExpr("id AS batch_id")
    assert "EqualTo(batch_id,7)" in plan_of(
        filter_to_matching_batches(table.read(), micro_batch_df)
    )


@pytest.mark.parametrize(
    "job", [model_inputs.balanced_label_weights, scoring.score_mean_coefficients]
)
def test_target_name_is_not_used_as_join_key(
    spark, tiny_study, plan_of, monkeypatch, job
):
    original_replace, output_dfs = Table.replace, []
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: output_dfs.append(df) or original_replace(table, df),
    )
    output_dfs.append(job(spark, tiny_study))
    assert not any(
        re.search(r"Left keys \[\d+\]: \[[^\]]*target_name", plan_of(df))
        for df in output_dfs
    )


def test_training_rows_without_folds_are_labelled_without_shuffle(
    spark, tiny_study, plan_of
):
    training_set = TrainingSet.by_class(
        Study(spark, tiny_study).panel_split().materialize(), ["VELM"]
    )
    assert "Exchange" not in plan_of(training_set.matrix.rows)


def test_salted_join_salts_skewed_key(spark, plan_of):
    skewed_df = spark.range(900).selectExpr(
        "id AS name", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(450).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "name",
    )
    assert re.search(r"Left keys \[2\]: \[key#\d+L, _share", plan_of(joined_df))
    assert sorted(joined_df.collect()) == sorted(
        (key, name, -key) for name, key in skewed_df.collect() if key < 450
    )


def test_missing_value_profile_does_not_shuffle_value_columns(
    spark, tiny_study, plan_of
):
    partial_aggs = re.findall(
        r"partial_max\(.*", plan_of(profiles.missing_value_profile(spark, tiny_study))
    )
    assert len(partial_aggs) == 2 and not re.search(
        "intensity|zscore", " ".join(partial_aggs)
    )
