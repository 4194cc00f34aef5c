"""Test that term statistics and significance tests over many selection runs need little memory per task."""

import pytest

from panelsmith.operators import spreading, stability
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("run_rows", [50, 5000], ids=["small_runs", "large_runs"])
def test_deduplicate_terms_uses_single_sort_on_large_table(
    spark, monkeypatch, capsys, run_rows
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    unique_df = spark.range(10_000).selectExpr(
        f"id DIV {run_rows} AS run_id",
        "id DIV 10 AS fit_no",
        "string(id % 10) AS term_name",
        "id % 3 / 2 AS term_value",
    )
    duplicates_df = unique_df.selectExpr(
        "* EXCEPT (term_value)",
        "IF(term_value = 0, -term_value, term_value) AS term_value",
    )
    deduplicated_df = stability.deduplicate_terms(duplicates_df.union(unique_df))
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert (
        "HashAggregate" not in plan
        and plan.count(" Sort [") == plan.count("Exchange") == 1
    )
    assert repr(collect_sorted_rows(deduplicated_df)) == repr(
        collect_sorted_rows(unique_df)
    )


def test_fdr_adjustment_uses_single_sort(spark, capsys):
    p_values_df = spark.createDataFrame(
        [(1, 0.01), (1, 0.03), (1, 0.03), (1, 0.5), (2, 0.2)],
        "run_id int, p_value double",
    )
    adjusted_df = stability.adjust_p_values(p_values_df, ["run_id"])
    adjusted_df.explain()
    assert capsys.readouterr().out.count(" Sort [") == 1
    assert [row[2] for row in collect_sorted_rows(adjusted_df)] == pytest.approx(
        [0.04, 0.04, 0.04, 0.5, 0.2]
    )
