"""Test operators on small examples, and their large-group code paths against brute-force references."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelsmith.operators import evaluation, stability
from panelsmith.operators.cohort import split_by_exclusion, screen_samples
from panelsmith.operators.deliveries import melt_quant_lines
from panelsmith.operators.matrix import Matrix, assemble_matrix, to_wide_frame
from panelsmith.operators.models import Model, Term, score_samples
from panelsmith.operators.quantiles import exact_quantiles
from panelsmith.operators.ranking import running_total, shuffle_within_groups
from panelsmith.operators.run_files import LogField, parse_log_summaries
from panelsmith.runtime import collect_bounded, create_local_df
from panelsmith.settings import ExclusionCriteria, MethodConfig
from tests.support import collect_sorted_rows


def test_running_total_spans_range_partitions_of_skewed_key(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 10 < 8, 0, id % 7) AS key", "id", "id % 5 AS weight"
    )
    actual = (
        running_total(df, ["key"], [F.desc("id")], F.col("weight"))
        .toPandas()
        .sort_values("id", ascending=False)
    )
    weights = actual.groupby("key").weight
    assert (actual.preceding == weights.cumsum() - actual.weight).all()
    assert (actual.total == weights.transform("sum")).all()


def test_shuffle_within_groups_assigns_contiguous_positions_regardless_of_partitioning(
    spark,
):
    df = spark.range(2000).selectExpr(
        "int(id % 100 = 0) AS label", "string(id) AS name"
    )
    shuffled_dfs = (
        shuffle_within_groups(df.repartition(n), ["label"], "name", 1, "test")
        for n in (1, 13)
    )
    first, second = (
        collect_sorted_rows(shuffled_df, "label", "name", "position", "group_size")
        for shuffled_df in shuffled_dfs
    )
    assert first == second
    assert sorted(position for label, _, position, _ in first if label == 0) == list(
        range(1980)
    )
    assert (
        abs(
            np.corrcoef(
                [(int(name), position) for _, name, position, _ in first], rowvar=False
            )[0, 1]
        )
        < 0.1
    )


@pytest.mark.parametrize("in_memory_values", [0, 50])
def test_quantiles_of_large_groups_are_exact(spark, in_memory_values):
    rng = np.random.default_rng(0)
    groups = {
        "ties": rng.integers(0, 9, 1001) / 4,
        "spread": np.append(rng.normal(size=999), 1e300),
        "two": [1.0, 2.0],
        "one": [7.0],
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("one", None), ("no", None)]
    probabilities = {"least": 0.0, "q1": 0.25, "q2": 0.5, "most": 1.0}
    actual = exact_quantiles(
        create_local_df(spark, rows, "name string, x double"),
        "name",
        "x",
        probabilities,
        in_memory_values,
    )
    assert {name: quantiles for name, *quantiles in actual.collect()} == {
        name: pytest.approx(np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    }


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_matrix_vectors_follow_feature_order_and_keep_every_sample(spark):
    cells = [
        ("s1", "B", 2.0),
        ("s1", "A", 1.0),
        ("s2", "B", None),
        ("s3", "other", 9.0),
    ]
    matrix = assemble_matrix(
        create_local_df(spark, cells, "name string, feature string, x double"),
        ["name"],
        "x",
        ["B", "C", "A"],
    )
    assert dict(matrix.rows.collect()) == {
        "s1": [2.0, None, 1.0],
        "s2": [None] * 3,
        "s3": [None] * 3,
    }
    restricted = matrix.restrict(["A", "unknown", "B", "A"])
    assert (restricted.features, dict(restricted.rows.collect())["s1"]) == (
        ("A", "B"),
        [1.0, 2.0],
    )


def test_wide_frame_handles_special_characters_and_column_name_collisions(spark):
    df = create_local_df(
        spark, [(1, [1.0, 2.0, 3.0, 4.0])], "label int, vector array<double>"
    )
    wide_df = to_wide_frame(Matrix(df, ("P.1, `β`", "Pa", "PA", "LABEL")))
    assert wide_df.first().asDict() == {
        "label": 1,
        "P.1, `β`": 1.0,
        "Pa": 2.0,
        "PA_": 3.0,
        "LABEL_": 4.0,
    }


def test_split_by_exclusion_keeps_nulls(spark):
    included_df, excluded_df = split_by_exclusion(
        create_local_df(spark, [("a",), ("b",), (None,)], "x string"), "x", ["a"]
    )
    assert (collect_sorted_rows(included_df), collect_sorted_rows(excluded_df)) == (
        [(None,), ("b",)],
        [("a",)],
    )


def test_additional_classes_can_be_excluded(spark):
    samples = create_local_df(
        spark,
        [("s1", "AA", None), ("s2", "BB", None)],
        "sample_name string, class_code string, tcc_group string",
    )
    screened = screen_samples(
        samples, samples.select("sample_name"), ExclusionCriteria(other_classes=("BB",))
    )
    assert collect_sorted_rows(screened, "sample_name", "reason") == [
        ("s1", None),
        ("s2", "unspecified_class"),
    ]


def test_missing_model_feature_raises_unless_skipped(spark):
    matrix = Matrix(create_local_df(spark, [([3.0],)], "vector array<double>"), ("A",))
    models = [Model("T", -1.0, (Term("A", 2.0, 1.0, 4.0), Term("B", 5.0)))]
    with pytest.raises(ValueError, match="lacks"):
        score_samples(matrix, models)
    assert collect_sorted_rows(
        score_samples(matrix, models, absent="skip"), "score", "n_missing"
    ) == [(1.0, 1)]


def test_evaluation_metrics_match_worked_example(spark):
    rows = zip("TTTOOOOO", [0.9, 0.8, 0.5, 0.6, 0.4, 0.2, 0.1, 0.1])
    df = create_local_df(
        spark, rows, "class_code string, probability double"
    ).withColumn("target_name", F.lit("T"))
    predictions = evaluation.with_outcome(df)
    metrics = evaluation.evaluate(predictions, []).first()
    assert tuple(metrics) == pytest.approx(
        (4, 1, 1, 2, 0.466667, 0.666667, 0.8, 0.733333, 0.75, 0.75), abs=1e-6
    )
    assert evaluation.compute_log_likelihood(
        predictions, []
    ).first().log_likelihood == pytest.approx(-2.882632)


def test_stability_selection_matches_worked_example(spark):
    values_by_term = {
        "PA": [1, 1.2, 0.8, 1],
        "PB": [0, 0.4, 0, 0],
        "PC": [0, 0, 0, 0],
        "PD": [-0.5, -0.7, -0.3, -0.5],
        "PE": [0.25] * 4,
        "cancels": [0.1, 0.2, -0.3, 0],
        "Intercept": [-2, -2.2, -1.8, -2],
        "F1_1": [0.8, 0.9, 0.7, 0.8],
        "F1_0": [0.98, 0.99, 0.97, 0.98],
        "F1_weighted": [0.96, 0.98, 0.94, 0.96],
        "MCC_score": [0.75, 0.85, 0.65, 0.75],
    }
    rows = [
        (1, name, value) for name, values in values_by_term.items() for value in values
    ]
    summary = stability.compute_term_statistics(
        create_local_df(spark, rows, "run int, term_name string, term_value double"),
        ["run"],
    )
    panel = stability.rank_panel_features(
        stability.compute_significance(summary, ["run"], MethodConfig()), ["run"]
    )
    assert collect_sorted_rows(
        panel, "panel_rank", "feature", "wald", "p_adjusted"
    ) == [
        (1, "PA", pytest.approx(37.5), pytest.approx(1.17531e-9, rel=1e-5, abs=0)),
        (2, "PE", math.inf, 0.0),
        (3, "PD", pytest.approx(9.375), pytest.approx(0.0024746, rel=1e-5)),
    ]
    features_only_df = stability.compute_significance(
        summary, ["run"], MethodConfig(test_features_only=True)
    )
    assert dict(collect_sorted_rows(features_only_df, "term_name", "p_adjusted"))[
        "PD"
    ] == pytest.approx(math.erfc((9.375 / 2) ** 0.5) * 4 / 3)


def test_parse_log_summaries_extracts_custom_fields(spark):
    # The log lines are synthetic.
    logs = [
        ("a.txt", "read 12 of 40", None),
        ("b.txt", "read 1 of many", None),
        ("c.txt", "", None),
    ]
    files = create_local_df(
        spark, logs, "file_path string, file_text string, modified_at timestamp"
    )
    summary = parse_log_summaries(
        files, [LogField("total", r"read (\d+) of (\w+)", "bigint", group=2)]
    )
    assert collect_sorted_rows(summary, "source_file", "total") == [
        ("a.txt", 40),
        ("b.txt", None),
        ("c.txt", None),
    ]


def test_melt_pairs_columns_of_wide_file_by_sample_id(spark):
    ids = range(2000)
    header = [
        "Gene names",
        *(f"pat_S{n}" for n in ids),
        *(f"Identification metadata S{n}" for n in reversed(ids)),
    ]
    line = ["PA", *map(str, ids), *(f"num_peptides={n};" for n in reversed(ids))]
    rows = [
        ("quant/wide.csv", line_no, ",".join(fields))
        for line_no, fields in enumerate([header, line])
    ]
    melted = melt_quant_lines(
        create_local_df(spark, rows, "file_path string, line_no int, line_text string")
    )
    assert collect_sorted_rows(
        melted, "col_no", "sample_name", "intensity", "peptides"
    ) == [(n + 1, f"S{n}", n, n) for n in ids]
