"""Tests that long-format tables are aggregated in bounded partitions and match the reference SQL."""

import pytest
from pyspark.sql import functions as F

from panelsmith.operators import spreading
from panelsmith.plans import (
    intake,
    intake_sql,
    model_inputs,
    model_inputs_sql,
    profiles,
    profiles_sql,
    selection,
    selection_sql,
)
from panelsmith.streaming import upkeep, upkeep_sql
from tests.support import assert_same_rows, run_duckdb_query


def test_repartition_scales_with_row_count_and_splits_skewed_sample(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    name_expr = "CASE id % 4 WHEN 0 THEN 'control' WHEN 1 THEN NULL ELSE string(id DIV 50) END AS name"
    df, keys = spreading.repartition_by_keys(
        spark.range(40_000).selectExpr(name_expr, "id % 499 AS gene"), ["name", "gene"]
    )
    partitioned_pdf = df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(partitioned_pdf) == 40_000
        and partitioned_pdf.task.value_counts().max() < 2000
    )
    assert (
        partitioned_pdf.groupby(["name", "gene"], dropna=False).task.nunique().max()
        == 1
    )
    assert df.select(*keys).distinct().count() == len(
        partitioned_pdf.drop_duplicates(["name", "gene"])
    )


def test_oversized_key_skips_repartition_to_allow_partial_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    skewed_df = spark.range(40_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS name", "0 AS gene"
    )
    assert spreading.repartition_by_keys(skewed_df, ["name", "gene"]).rows is skewed_df


@pytest.fixture
def run_in_bulk(spark, sample_study, monkeypatch):
    """Return a job runner that lowers ROWS_PER_TASK, checks for repartitioning and compares the output with SQL."""
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10_000)
    spread_cls, captured_plans = spreading.Spread, []
    monkeypatch.setattr(
        spreading,
        "Spread",
        lambda rows, keys: captured_plans.append(get_executed_plan(rows))
        or spread_cls(rows, keys),
    )

    def run(job, sql):
        result_df = job(spark, sample_study)
        plan = get_executed_plan(result_df)
        assert_same_rows(result_df.toArrow(), run_duckdb_query(sample_study, sql))
        assert captured_plans and all(
            "REPARTITION_BY_NUM" in captured_plan for captured_plan in captured_plans
        )
        return plan

    return run


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivered_batches_are_merged_in_bounded_partitions(run_in_bulk):
    run_in_bulk(intake.merge_delivered_batches, intake_sql.MERGED_MEASUREMENTS)


def test_sample_coverage_uses_one_row_per_sample_and_batch(run_in_bulk):
    assert "intensities" in run_in_bulk(
        profiles.sample_coverage, profiles_sql.SAMPLE_COVERAGE
    )


def test_micro_batches_are_upserted_in_bounded_partitions(run_in_bulk):
    run_in_bulk(upkeep.stream_measurement_upsert, upkeep_sql.LATEST_MEASUREMENTS)


def test_current_measurements_uses_bounded_partitions(run_in_bulk):
    run_in_bulk(intake.current_measurements, intake_sql.CURRENT_MEASUREMENTS)


def test_zscores_are_joined_to_split_without_extra_shuffle(run_in_bulk):
    plan = run_in_bulk(
        model_inputs.align_zscores_to_split, model_inputs_sql.SPLIT_ZSCORES
    )
    assert plan.count("Exchange") == 2


def test_missing_value_profile_uses_bounded_partitions(run_in_bulk):
    run_in_bulk(profiles.missing_value_profile, profiles_sql.MISSING_VALUE_PROFILE)


def test_terms_are_deduplicated_only_after_shuffle(run_in_bulk):
    _, map_side_plan = run_in_bulk(
        selection.coefficient_stability, selection_sql.COEFFICIENT_STABILITY
    ).split("_BY_NUM")
    assert "Aggregate" not in map_side_plan


def test_stability_panel_uses_bounded_partitions(run_in_bulk):
    run_in_bulk(selection.stability_panel, selection_sql.STABLE_PANELS)


def test_wald_fdr_significance_uses_bounded_partitions(run_in_bulk):
    run_in_bulk(selection.wald_fdr_significance, selection_sql.TERM_SIGNIFICANCE)


@pytest.mark.parametrize("every", [1, 4], ids=["even", "frequent_control"])
def test_packing_preserves_rows_and_partition_assignment(spark, monkeypatch, every):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    name_expr = (
        f"IF(id % {every} = 1, 'control', nullif(string(id DIV 50), '7')) AS name"
    )
    value_exprs = (
        "IF(id % 7 = 0, NULL, id / 3) AS value",
        "timestamp_micros(id) AS seen",
    )
    df = spark.range(10_000).selectExpr(
        name_expr, "string(nullif(id % 499, 3)) AS gene", *value_exprs
    )
    rows_without_packing, rows_with_packing = (
        spreading.repartition_by_keys(df, ["name", "gene"], pack_rows)
        .rows.withColumn("task", F.spark_partition_id())
        .collect()
        for pack_rows in (False, True)
    )
    assert len(rows_with_packing) == 10_000 and set(rows_with_packing) == set(
        rows_without_packing
    )


def test_zscores_are_packed_before_shuffle_and_exploded_after(run_in_bulk):
    plan = run_in_bulk(
        model_inputs.align_zscores_to_split, model_inputs_sql.SPLIT_ZSCORES
    )
    reduce_side_plan, map_side_plan = plan.split("_BY_NUM")
    assert "MapInArrow" in map_side_plan and "Generate inline" in reduce_side_plan
