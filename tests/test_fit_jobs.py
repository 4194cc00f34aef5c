"""Test model-fitting jobs on the saved split against optimality conditions and brute-force cross-validation."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from panelsmith.operators.splitting import assign_folds
from panelsmith.plans import fits, model_inputs
from panelsmith.runtime import create_local_df
from panelsmith.settings import MethodConfig, SolverConfig
from panelsmith.sources.artifacts import ModelStore
from tests.support import (
    balanced,
    confusion,
    f1_scores,
    mcc,
    optimality_gap,
    ridge_scores,
    collect_sorted_rows,
    sigmoid,
    read_job_output,
    write_study,
)

FEATURES = ["P0", "P1", "P2", "P3", "FLAT", "P5"]
PANELS = {"AA": ["P1", "P0", "FLAT"], "AA_BB": ["P0", "P2", "P5"], "PAIR": ["P3"]}
LEGACY_PANELS = {"AA": ["P5", "P0"]}
METRICS = ["F1_1", "F1_0", "F1_weighted", "MCC_score"]


def make_split():
    rng = np.random.default_rng(1)
    classes = ["PAIR"] * 2 + rng.choice(
        ["AA", "BB", "CC"], 148, p=[0.25, 0.15, 0.6]
    ).tolist()
    split = pd.DataFrame(
        rng.normal(7, 0.4, (150, 6)), [f"s{n:03}" for n in range(150)], FEATURES
    )
    split = split.assign(
        FLAT=6.1, code=classes, part=["train"] * 110 + ["held_out"] * 40
    )
    for code, markers in {"AA": ["P0", "P1"], "BB": ["P2"], "PAIR": ["P3"]}.items():
        split.loc[split.code == code, markers] += 0.6
    return split


SPLIT = make_split()
TRAIN = SPLIT[SPLIT.part == "train"]
SCALED = (
    (SPLIT[FEATURES] - TRAIN[FEATURES].mean()) / TRAIN[FEATURES].std(ddof=0)
).assign(FLAT=0.0)


def get_binary_labels(target, rows=TRAIN):
    return rows.code.isin(target.split("_")).to_numpy().astype(int)


def compute_model_optimality_gap(terms, values, labels, **penalty):
    return optimality_gap(
        values.to_numpy(), labels, terms["Intercept"], terms[values.columns], **penalty
    )


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    split_rows = [
        (i, name, row.part, row.code, 50.0, "high", row[FEATURES].tolist())
        for i, (name, row) in enumerate(SPLIT.iterrows())
    ]
    ignored_rows = [
        (-1, "s005", "held_out", "AA", None, None, [0.0] * 6),
        (900, "s006", "train", "AA", None, None, [math.nan] * 6),
        (901, None, "train", "AA", None, None, [0.0] * 6),
    ]
    configured_panels = {**PANELS, "NOBODY": ["P0"], "CC": ["unknown"]}
    targets = [
        (
            name,
            0.3,
            [0.5, 0.3, 0.5],
            [5.0, 0.05],
            2,
            2,
            date(2026, 1, 5),
            "\n".join(panel),
            "\n".join(LEGACY_PANELS.get(name, [])),
        )
        for name, panel in configured_panels.items()
    ]
    header = [(feature, i) for i, feature in enumerate(FEATURES)]
    return write_study(
        tmp_path_factory.mktemp("split"),
        saved_split=split_rows + ignored_rows,
        split_columns=header,
        target_settings=targets,
    )


def hands(spark, target, repeats, n_folds, purpose, samples=TRAIN):
    """Return the fold number of each training sample as an array with one row per repeat."""
    rows = [
        (target, name, int(label))
        for name, label in zip(samples.index, get_binary_labels(target, samples))
    ]
    labeled_df = create_local_df(
        spark, rows, "target_name string, sample_name string, label int"
    )
    folds = assign_folds(
        labeled_df, {target: repeats}, n_folds, MethodConfig().fold_seed, purpose
    ).toPandas()
    return folds.pivot(
        index="repeat_no", columns="sample_name", values="fold_no"
    ).to_numpy()


def compute_fold_mcc(target, c, train_mask, test_mask):
    values = TRAIN[PANELS[target]].to_numpy()
    labels = get_binary_labels(target)
    return mcc(
        labels[test_mask],
        ridge_scores(values[train_mask], labels[train_mask], c, values[test_mask]) > 0,
    )


def test_ridge_models_are_optimal_and_saved(spark, study, tmp_path):
    result = fits.fit_ridge_models(spark, study, str(tmp_path))
    actual = result.toPandas()
    assert set(actual.target_name) == set(PANELS) and actual.converged.all()
    for target, rows in actual.groupby("target_name"):
        assert (
            compute_model_optimality_gap(
                rows.set_index("term_name").coefficient,
                TRAIN[PANELS[target]],
                get_binary_labels(target),
            )
            < 1e-5
        )
        assert set(zip(rows.n_train, rows.n_positives)) == {
            (110, get_binary_labels(target).sum())
        }
    term_columns = ["target_name", "term_name", "coefficient"]
    assert collect_sorted_rows(
        ModelStore(spark, f"{tmp_path}/models").load(), *term_columns
    ) == collect_sorted_rows(result, *term_columns)
    skipped = collect_sorted_rows(
        read_job_output(spark, tmp_path, "skipped_targets"), "target_name", "reason"
    )
    assert skipped == [("CC", "empty_panel"), ("NOBODY", "too_few_samples")]


def test_ridge_probabilities_match_brute_force_fit(spark, study):
    actual = (
        fits.ridge_probabilities(spark, study).toPandas().sort_values("sample_name")
    )
    for target, panel in PANELS.items():
        expected = ridge_scores(
            SCALED.loc[TRAIN.index, panel].to_numpy(),
            get_binary_labels(target),
            1,
            SCALED[panel].to_numpy(),
        )
        np.testing.assert_allclose(
            actual[actual.target_name == target].probability,
            sigmoid(expected),
            rtol=1e-6,
        )


def test_elastic_nets_are_optimal_and_report_their_objective(spark, study):
    actual = fits.fit_elastic_net(spark, study).toPandas()
    assert set(actual.target_name) == {*PANELS, "CC"}
    for target, rows in actual.groupby("target_name"):
        terms = rows.set_index("term_name").coefficient
        values = SCALED.loc[TRAIN.index]
        labels = get_binary_labels(target)
        assert (
            compute_model_optimality_gap(terms, values, labels, l1_ratio=0.5) < 1e-5
            and terms["FLAT"] == 0
        )
        losses = np.logaddexp(
            0, (1 - 2 * labels) * (values @ terms[FEATURES] + terms["Intercept"])
        )
        penalty = terms[FEATURES].abs().sum() / 2 + (terms[FEATURES] ** 2).sum() / 4
        np.testing.assert_allclose(rows.objective, balanced(labels) @ losses + penalty)


def test_repeated_elastic_nets_are_optimal_on_published_folds(spark, study):
    fits_by_fold = (
        fits.elastic_net_repeats(spark, study)
        .toPandas()
        .groupby(["target_name", "repeat_no", "fold_no"])
    )
    folds = (
        model_inputs.stratified_folds(spark, study)
        .toPandas()
        .sort_values("sample_name")
    )
    assert fits_by_fold.ngroups == 3 * 2 * 3
    for (target, repeat, fold), rows in fits_by_fold:
        terms = rows.set_index("term_name").term_value
        values = SCALED.loc[TRAIN.index]
        labels = get_binary_labels(target)
        test_mask = (
            folds[(folds.target_name == target) & (folds.repeat_no == repeat)]
            .fold_no.eq(fold)
            .to_numpy()
        )
        assert sorted(terms.index) == sorted([*FEATURES, "Intercept", *METRICS])
        assert (
            compute_model_optimality_gap(
                terms, values[~test_mask], labels[~test_mask], l1_ratio=0.5
            )
            < 1e-5
        )
        labels_and_predictions = (
            labels[test_mask],
            values[test_mask] @ terms[FEATURES] > -terms["Intercept"],
        )
        assert terms[METRICS].tolist() == pytest.approx(
            [*f1_scores(*labels_and_predictions), mcc(*labels_and_predictions)]
        )


def test_repeated_elastic_nets_reject_empty_input_and_zero_repeats(
    spark, study, tmp_path
):
    with pytest.raises(ValueError, match="nothing to fit"):
        fits.elastic_net_repeats(
            spark, write_study(tmp_path / "empty", study, saved_split=[])
        )
    zero_repeat_settings = [
        ("AA", 0.3, [0.5], [1.0], 0, 1, date(2026, 1, 5), None, None)
    ]
    with pytest.raises(ValueError, match="elnet_repeats"):
        fits.elastic_net_repeats(
            spark,
            write_study(
                tmp_path / "never", study, target_settings=zero_repeat_settings
            ),
        )


def test_nested_cv_is_invariant_to_sharding_and_can_select_c_by_mean(spark, study):
    sharded = fits.nested_cv_ridge(
        spark,
        study,
        method=MethodConfig(ridge_c_by_mean=True, solver=SolverConfig(pilot_rows=20)),
    )
    unsharded = collect_sorted_rows(fits.nested_cv_ridge(spark, study).drop("ridge_c"))
    assert collect_sorted_rows(sharded.drop("ridge_c")) == [
        pytest.approx(row) for row in unsharded
    ]
    for _, rows in sharded.toPandas().groupby("target_name"):
        assert set(rows.ridge_c) == {rows.groupby("best_c").outer_mcc.mean().idxmax()}


def test_fold_count_is_configurable_per_stage_and_unconverged_fits_are_reported(
    spark, study, tmp_path
):
    method = MethodConfig(
        stability_folds=2,
        score_folds=4,
        score_repeats=1,
        solver=SolverConfig(max_iterations=1),
    )
    assert collect_sorted_rows(
        fits.repeated_cv_score(spark, study, str(tmp_path), method), "n_fits"
    ) == [(4,), (4,)]
    assert read_job_output(spark, tmp_path, "unconverged_fits").count() == 8
    assert collect_sorted_rows(
        fits.elastic_net_repeats(spark, study, method=method)
        .select("fold_no")
        .distinct()
    ) == [(0,), (1,)]
