"""Test jobs against hand-computed results on small studies. All rows are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest

from panelsmith.plans import (
    maps,
    predictions,
    profiles,
    runs,
    samples,
    scoring,
    selection,
)
from tests.support import collect_sorted_rows, sigmoid, write_study


def make_timestamp(day):
    return datetime(2025, 1, day, tzinfo=UTC)


def make_settings_row(name, features):
    return name, 0.3, [0.5], [1.0], 1, 1, date(2026, 1, 5), features, None


def make_sheet_rows(*entries):
    return [
        (row, name, code, None, None, group)
        for row, (name, code, group) in enumerate(entries)
    ]


def make_run_log(target, mcc=None, ridge_c=None, votes=()):
    lines = [
        f"Target Class: [{target}]" if target else "",
        f"MCC test: {mcc}",
        f"Selected hyperparameter C: {ridge_c}",
    ]
    lines += [
        f"best parameter={{'C': {c}}}, Score=0.5, Outer Validation MCC Score: {score}"
        for c, score in votes
    ]
    return "\n".join(lines)


@pytest.fixture
def assert_result(spark, tmp_path):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
        )

    def check(job, expected, **tables):
        assert collect_sorted_rows(job(spark, write_study(tmp_path, **tables))) == [
            tuple(map(approx_if_float, row)) for row in expected
        ]

    return check


def test_roc_auc_counts_ties_as_half_and_uses_latest_valid_held_out_row(assert_result):
    scored = [
        ("p", "A", 0.1),
        ("p", "A", 0.9),
        ("p", "A", 7.0),
        ("q", "A", 0.4),
        ("m", "B", 0.4),
        ("n", None, 0.6),
    ]
    rows = [(row, 1, "A", "held_out", *entry) for row, entry in enumerate(scored)]
    rows += [
        (10, 1, "A", "train", "t", "A", 0.0),
        (11, 2, "A", "held_out", "n1", "B", 0.5),
    ]
    assert_result(
        predictions.held_out_roc_auc,
        [(1, "A", 2, 2, 2.5 / 4), (2, "A", 0, 1, None)],
        run_predictions=rows,
    )


def test_recall_is_grouped_by_tumor_content_from_sample_sheet(assert_result):
    scored = [
        (1, "a", "A", 0.9),
        (2, "a", "A", 0.5),
        (1, "b", "A", 0.6),
        (1, "nowhere", "A", 0.8),
        (1, "c", "B", 0.9),
    ]
    assert_result(
        predictions.recall_by_content,
        [("A", "high", 2, 1, 0.5, 0.7), ("A", "unknown", 2, 2, 1.0, 0.7)],
        run_predictions=[
            (row, run, "A", "held_out", *entry)
            for row, (run, *entry) in enumerate(scored)
        ],
        sample_metadata=make_sheet_rows(
            ("a", "A", "low"), ("a", "B", "high"), ("b", "A", "NA"), ("c", "A", "high")
        ),
    )


def test_best_run_is_chosen_by_highest_score_then_latest_time_then_first_path(
    assert_result,
):
    files = [
        ("a.txt", make_run_log("'A'", 0.8, 1), make_timestamp(1)),
        ("b.txt", make_run_log("'A'", 0.8, 10), make_timestamp(2)),
        ("c.txt", make_run_log("'A'", 0.8, 0.1), make_timestamp(2)),
        ("d.txt", make_run_log("'A'", -0.4, 1), make_timestamp(3)),
        ("e.txt", make_run_log("'A'"), make_timestamp(4)),
        ("deeper/f.txt", make_run_log("'A'", 1.0), make_timestamp(4)),
        ("g.txt", make_run_log("'B'", -0.2), make_timestamp(1)),
    ]
    expected = [
        ("'A'", 4, 0.5, "b.txt", 0.8, 10.0, None),
        ("'B'", 1, -0.2, "g.txt", -0.2, None, None),
    ]
    assert_result(runs.best_run_per_target, expected, run_files=files)


def test_ridge_c_votes_apply_each_tie_break_rule(assert_result):
    votes = {
        "apart": [(1, 0.5), (1, 0.7), (10, 0.9)],
        "equal counts": [(0.1, 0.5), (10, 0.6)],
        "equal means": [(0.1, 0.2), (10, 0.1), (10, 0.3)],
        "equal twice": [(10, 0.5), (1, 0.5)],
        None: [(1, 1.0)],
    }
    expected = [
        *[("apart", 1.0, 2, 0.6, True, False), ("apart", 10.0, 1, 0.9, False, True)],
        *[
            ("equal counts", 0.1, 1, 0.5, False, False),
            ("equal counts", 10.0, 1, 0.6, True, True),
        ],
        *[
            ("equal means", 0.1, 1, 0.2, False, False),
            ("equal means", 10.0, 2, 0.2, True, True),
        ],
        *[
            ("equal twice", 1.0, 1, 0.5, True, True),
            ("equal twice", 10.0, 1, 0.5, False, False),
        ],
    ]
    files = [
        (f"{target}.txt", make_run_log(target, votes=target_votes), make_timestamp(1))
        for target, target_votes in votes.items()
    ]
    assert_result(runs.ridge_c_votes, expected, run_files=files)


FINAL_FEATURE_LISTS = [
    ("x_final/A1_selected_features.txt", "P\n P \nQ\n", make_timestamp(1)),
    ("y_final/A2_selected_features.txt", "P\np", make_timestamp(1)),
    ("z_final/A_selected_features.txt", "", make_timestamp(1)),
    ("z_final/B_selected_features.txt", "P", make_timestamp(1)),
    ("drafts/A_selected_features.txt", "Q", make_timestamp(1)),
]


def test_marker_recurrence_counts_each_list_once_including_empty_lists(assert_result):
    expected = [
        ("A", "P", 2, 2 / 3, 2),
        ("A", "Q", 1, 1 / 3, 1),
        ("A", "p", 1, 1 / 3, 1),
        ("B", "P", 1, 1.0, 2),
    ]
    assert_result(runs.marker_recurrence, expected, run_files=FINAL_FEATURE_LISTS)


def test_panel_overlap_compares_with_current_feature_list(assert_result):
    counts = [(2, 0, 1, "P|Q"), (1, 1, 2, "P"), (0, 0, 3, "")]
    expected = [
        (file[0], "A", *overlap) for file, overlap in zip(FINAL_FEATURE_LISTS, counts)
    ]
    assert_result(
        runs.panel_overlap,
        expected,
        run_files=FINAL_FEATURE_LISTS,
        target_settings=[make_settings_row("A", "R\nQ\n\nP")],
    )


def test_attrition_counts_sample_at_first_step_that_excludes_it(assert_result):
    entries = [
        ("XNOS", "very low"),
        *[("A", "notdefined")] * 2,
        (None, None),
        ("A", "low"),
        ("A", "high"),
    ]
    steps = list(
        enumerate(["unspecified_class", "low_content", "no_class", "unmeasured"], 1)
    )
    attrition = {
        "current": [(1, 5), (2, 3), (1, 2), (1, 1)],
        "older": [(1, 5), (1, 4), (0, 4), (2, 2)],
    }
    assert_result(
        samples.cohort_attrition,
        [
            (rules, *step, *counts)
            for rules, step_counts in attrition.items()
            for step, counts in zip(steps, step_counts)
        ],
        sample_metadata=make_sheet_rows(
            *((f"S{i}", *entry) for i, entry in enumerate(entries))
        ),
        quant_cells=[
            (1, 1, i, "P", f"pat_S{i}", None, None, make_timestamp(1)) for i in (1, 5)
        ],
    )


def test_chart_wedges_are_derived_from_class_sizes(assert_result):
    entries = make_sheet_rows(
        *((f"S{i}", code, None) for i, code in enumerate([*"CCCBAADD", None]))
    )
    pi = math.pi
    wedges = [
        ("A", 2, 2, pi / 2, 0.65),
        ("B", 1, 4, 1.5 * pi, 0.3),
        ("C", 3, 1, 0, 1),
        ("D", 2, 3, pi, 0.65),
    ]
    assert_result(samples.class_size_profile, wedges, sample_metadata=entries)


def test_coverage_includes_superseded_rows_and_counts_duplicates_once(assert_result):
    cells = [
        (1, 1, "P", 1.0, "num_peptides=2;"),
        (1, 2, "Q", math.nan, "num_peptides=1;"),
    ] * 2
    cells += [
        (2, 1, "P", 2.0, "num_peptides=3;"),
        (2, 2, "Q", 10.0, None),
        (2, 3, "R", 4.0, "detected in batch"),
    ]
    rows = [
        (batch, line, 1, feature, "pat_S1", *rest, make_timestamp(1))
        for batch, line, feature, *rest in cells
    ]
    rows.append((1, 1, 2, "P", "S2", None, None, make_timestamp(1)))
    assert_result(
        profiles.sample_coverage,
        [("S1", 2, 5, 1, 1, 3.0), ("S2", 1, 1, 1, 0, None)],
        quant_cells=rows,
    )


EXTERNAL_TABLES = {
    "external_files": [
        (
            "c.csv",
            1,
            3,
            "Gene names,pat_S1,pat_S2,other\nP,0,0,0\nQ,junk,4,9\nP,7,3,9\nZ,1,1,1",
        )
    ],
    "saved_models": [
        ("A", "Intercept", -1.0, None, None),
        ("A", "P", 3.0, 4.0, 4.0),
        ("A", "Q", 1.0, 2.0, 0.0),
    ]
    + [("A", "R", 5.0, 1.0, 1.0)],
}


def test_external_samples_are_scored_with_saved_scaler(assert_result):
    expected = [
        ("c.csv", 1, "A", "S1", 2, sigmoid(3.5), 1),
        ("c.csv", 2, "A", "S2", 1, sigmoid(-0.5), 0),
    ]
    assert_result(scoring.score_external_cohort, expected, **EXTERNAL_TABLES)


def test_external_cohort_shift_is_computed_per_feature(assert_result):
    shifts = [
        ("P", 2, 5.0, 2.0, 0.5, 1.0, 1.5),
        ("Q", 1, 4.0, 0.0, 2.0, 0.0, 2.0),
        ("R", 0, *[None] * 5),
    ]
    assert_result(
        scoring.external_cohort_shift,
        [("c.csv", "A", *row) for row in shifts],
        **EXTERNAL_TABLES,
    )


def test_mean_coefficients_use_latest_run_and_exclude_metrics(assert_result):
    terms = {
        "P": [1.0, 3.0],
        "Q": [1.0, -1.0],
        "R": [0.5, None],
        "Intercept": [-1.0, 0.0],
        "MCC_score": [1.0, 1.0],
    }
    rows = [
        (2, "A", fit, term, value)
        for term, values in terms.items()
        for fit, value in enumerate(values)
    ]
    assert_result(
        scoring.score_mean_coefficients,
        [("A", "S1", 2, 1, sigmoid(2.5)), ("A", "S2", 2, 2, sigmoid(-0.5))]
        + [("B", "S1", 3, 0, 0.5), ("B", "S2", 3, 0, 0.5)],
        fold_coefficients=[
            *rows,
            rows[0],
            (1, "A", 0, "P", 100.0),
            (3, "B", 0, "P", None),
        ],
        zscore_cells=[
            (1, 1, 1, "P", "zscore_S1", 1.5),
            (1, 2, 1, "Q", "zscore_S1", 9.0),
            (1, 1, 2, "P", "S2", None),
        ],
    )


def test_stability_keeps_near_zero_means_and_drops_zero_means(assert_result):
    terms = {
        "near": [1.0, 3e-16, -1.0],
        "none": [0.1, 0.2, -0.3],
        "tiny": [1e-40, 0.0, 0.0],
        "large": [1e9, 1.0, -1e9],
    }
    rows = [
        (1, "A", fit, term, value)
        for term, values in terms.items()
        for fit, value in enumerate(values)
    ]

    def compute_means(spark, data_dir):
        return selection.coefficient_stability(spark, data_dir).select(
            "term_name", "mean_value"
        )

    assert_result(
        compute_means,
        [("large", 1 / 3), ("near", 1e-16), ("tiny", 1e-40 / 3)],
        fold_coefficients=rows,
    )


PAIR_TABLES = {
    "target_settings": [make_settings_row("A", "Q\nP")],
    "split_columns": [("P", 1), ("Q", 2)],
    "saved_split": [
        (row, f"S{row}", "train", code, None, None, values)
        for row, (code, values) in enumerate(
            zip("AAAB", [[0.0, 0.0], [0.1, 0.5], [0.2, 0.25], [-0.1, 1.0]])
        )
    ],
}


def test_feature_pair_correlation_follows_panel_order(assert_result):
    expected = [
        ("A", 0, "Q", "P", 1, 1.0, -0.1, None),
        ("A", 1, "Q", "P", 3, 0.25, 0.1, 0.5),
    ]
    assert_result(maps.feature_pair_correlation, expected, **PAIR_TABLES)


def test_histogram_assigns_boundary_value_to_upper_bin(assert_result):
    bins = [
        (0, "P", "P", -1, -1, 1),
        (0, "Q", "P", 4, -1, 1),
        (0, "Q", "Q", 4, 4, 1),
        (1, "P", "P", 0, 0, 3),
    ]
    bins += [(1, "Q", "P", bin_no, 0, 1) for bin_no in range(3)] + [
        (1, "Q", "Q", bin_no, bin_no, 1) for bin_no in range(3)
    ]
    assert_result(
        maps.feature_pair_histogram, [("A", *row) for row in bins], **PAIR_TABLES
    )
