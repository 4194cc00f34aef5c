"""Jobs that refit models from a saved split and saved panels, without rerunning feature selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.learning import tuning
from panelsmith.learning.fitting import FitSpec, FitResults, run_fits
from panelsmith.operators.evaluation import (
    get_misclassified_rows,
    evaluate,
    mcc_interval,
)
from panelsmith.operators.matrix import Matrix, filter_known_features
from panelsmith.operators.models import INTERCEPT, Model, models_to_frame
from panelsmith.operators.moments import (
    Moments,
    matrix_moments,
    scaler_to_frame,
    standardize,
)
from panelsmith.operators.saved_split import left_out_rows
from panelsmith.operators.splitting import IS_HELD_OUT, IS_TRAIN
from panelsmith.operators.stability import metric_terms, term_kind
from panelsmith.plans.fit_support import (
    build_fit_diagnostics,
    predict_split,
    save_models,
    screen_designs,
    training_set,
)
from panelsmith.plans.study import Study, union_panel_features
from panelsmith.runtime import run_concurrently, create_local_df, materialize, union_all
from panelsmith.settings import MethodConfig, validate_targets
from panelsmith.sources.artifacts import load_complete_features
from panelsmith.sources.outputs import JobOutputs

_TARGET_FEATURE_SCHEMA = "target_name string, feature string"


def refit_standardized(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
    lists_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Refit each target's panel on standardized values so that the model can be applied to other cohorts.

    Returns each model's coefficients, scaling parameters and held-out scores. To override the study's saved split
    and feature lists, set ``split_dir`` to a split from ``export_cohort_split`` and ``lists_dir`` to the output of
    a selection or training job.

    Saves the ``models`` and the ``scaler`` for all features. Writes ``probabilities``, per-split ``scores`` with
    the confusion matrix, the ``cross_validation`` MCC, the ``votes`` for C, ``misclassified_samples``,
    ``unknown_features`` in the feature lists, ``left_out_rows``, ``skipped_targets`` and ``unconverged_fits``.
    """
    study = Study(spark, data_dir)
    split, input_reports = _load_split(study, split_dir)
    validate_targets(study.targets, only=["nested_repeats"])
    feature_lists = study.feature_lists(lists_dir)
    panels = {
        name: filter_known_features(feature_lists.get(name, ()), split.features)
        for name in study.target_names
    }
    unknown_features = sorted(
        {
            (name, feature)
            for name in feature_lists
            for feature in feature_lists[name]
            if feature not in split.index
        }
    )

    scaler = matrix_moments(split.where(IS_TRAIN))
    train_data = training_set(
        standardize(split.restrict(union_panel_features(panels)), scaler),
        list(panels),
        method,
    )
    screened = screen_designs(
        train_data,
        [FitSpec(name, panel) for name, panel in panels.items()],
        rows_per_label=1,
    )
    tuning_result = tuning.choose_ridge_strength(
        train_data, screened.designs, study.targets, method
    )
    fit_results = tuning.fit_and_cross_validate(
        train_data, tuning_result.designs, method
    )
    models = fit_results.whole().models(scaler)

    outputs = JobOutputs(spark, output_dir, "refit_standardized")
    predictions_df = materialize(predict_split(split, models))
    tables = {
        "probabilities": predictions_df,
        "scores": evaluate(predictions_df, ["target_name", "split_name"]),
        "misclassified_samples": get_misclassified_rows(
            predictions_df.where(IS_HELD_OUT)
        ),
        "scaler": scaler_to_frame(spark, scaler),
        "cross_validation": mcc_interval(
            fit_results.folds().scores(), ["target_name"], "mcc"
        ),
        "votes": tuning_result.votes,
        "unknown_features": outputs.findings(
            "Listed names that the split lacks",
            unknown_features,
            _TARGET_FEATURE_SCHEMA,
        ),
        **input_reports,
        **build_fit_diagnostics(outputs, screened, tuning_result.fitted, fit_results),
    }
    written_tables, _ = run_concurrently(
        spark,
        partial(outputs.write_all, tables, by={"probabilities": ["split_name"]}),
        partial(save_models, outputs, models),
    )
    return _build_model_report(
        models,
        tuning_result.designs,
        written_tables["scores"].read().where(IS_HELD_OUT),
    )


def compare_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Compare each target's old panel, new panel and standardized new panel on the same folds.

    Writes each variant's ``coefficients`` and ``probabilities``, the ``shared_features`` of the two panels,
    ``skipped_targets`` and ``unconverged_fits``.
    """
    study = Study(spark, data_dir)
    new_panels = study.panels
    old_panels = {
        target.name: filter_known_features(
            target.old_feature_list, study.split_features
        )
        for target in study.targets
    }
    shared_features = {
        name: filter_known_features(new_panels[name], old_panels[name])
        for name in new_panels
    }
    split = study.saved_split(
        union_panel_features(new_panels) + union_panel_features(old_panels)
    ).by_sample()
    scaler, train_data = run_concurrently(
        spark,
        partial(matrix_moments, split.where(IS_TRAIN)),
        partial(training_set, split, list(new_panels), method),
    )
    variants = [
        _Variant("old_raw", old_panels),
        _Variant("new_raw", new_panels),
        _Variant("new_scaled", new_panels, scaler),
    ]
    candidate_specs = [
        FitSpec(name, panel, variant=v.name)
        for v in variants
        for name, panel in v.panels.items()
    ]
    screened = screen_designs(train_data, candidate_specs, rows_per_label=1)

    def fit_variant(
        variant: _Variant,
    ) -> tuple[FitResults, FitResults, DataFrame, DataFrame]:
        variant_data = (
            replace(train_data, matrix=standardize(train_data.matrix, variant.scaler))
            if variant.scaler
            else train_data
        )
        specs = [spec for spec in screened.designs if spec.variant == variant.name]
        tuning_result = tuning.choose_ridge_strength(
            variant_data, specs, study.targets, method
        )
        fit_results = run_fits(variant_data, tuning_result.designs)
        models = fit_results.models(variant.scaler)
        output_dfs = models_to_frame(spark, models), predict_split(split, models)
        return (
            tuning_result.fitted,
            fit_results,
            *(df.withColumn("variant", F.lit(variant.name)) for df in output_dfs),
        )

    nested_cv_fits, final_fits, coefficient_dfs, prediction_dfs = zip(
        *run_concurrently(spark, *(partial(fit_variant, v) for v in variants))
    )
    outputs = JobOutputs(spark, output_dir, "compare_panels")
    tables = {
        "probabilities": union_all(prediction_dfs),
        "coefficients": union_all(coefficient_dfs),
        "shared_features": create_local_df(
            spark,
            [(name, f) for name in shared_features for f in shared_features[name]],
            _TARGET_FEATURE_SCHEMA,
        ),
        **build_fit_diagnostics(outputs, screened, *nested_cv_fits, *final_fits),
    }
    predictions_df = outputs.write_all(tables, by={"probabilities": ["variant"]})[
        "probabilities"
    ].read()
    return _compare_designs(
        [spec for fits in final_fits for spec, _ in fits.results],
        shared_features,
        predictions_df,
    )


class _Variant(NamedTuple):
    name: str
    panels: Mapping[str, tuple[str, ...]]
    scaler: Mapping[str, Moments] | None = None


def _load_split(
    study: Study, split_dir: str | None
) -> tuple[Matrix, dict[str, DataFrame]]:
    """Load the split to refit on, along with any reports of rejected rows."""
    if split_dir:
        study.check("target_settings")
        return load_complete_features(study.spark, split_dir), {}
    study.check("target_settings", "split_columns", "saved_split")
    rejected_df = left_out_rows(study.table("saved_split"), study.split_features)
    return study.saved_split().by_sample(), {"left_out_rows": rejected_df}


def _build_model_report(
    models: Sequence[Model], specs: Sequence[FitSpec], held_out_scores_df: DataFrame
) -> DataFrame:
    spark = held_out_scores_df.sparkSession
    c_by_target = {spec.target: spec.c for spec in specs}
    terms = [
        (m.name, t.feature, t.coefficient, c_by_target[m.name], t.mean, t.scale)
        for m in models
        for t in m.terms
    ]
    terms += [
        (model.name, INTERCEPT, model.intercept, c_by_target[model.name], None, None)
        for model in models
    ]
    coefficients_df = create_local_df(
        spark,
        terms,
        "target_name string, term_name string, term_value double, ridge_c double, scaler_mean double, "
        "scaler_scale double",
    )
    scores_df = (
        create_local_df(
            spark, c_by_target.items(), "target_name string, ridge_c double"
        )
        .join(held_out_scores_df, "target_name", "left")
        .select("target_name", "ridge_c", F.inline(metric_terms()))
    )
    report_df = coefficients_df.unionByName(scores_df, allowMissingColumns=True)
    return report_df.select(
        "target_name", term_kind().alias("kind"), *report_df.columns[1:]
    )


def _compare_designs(
    specs: Sequence[FitSpec],
    shared_features: Mapping[str, Sequence[str]],
    predictions_df: DataFrame,
) -> DataFrame:
    specs_df = create_local_df(
        predictions_df.sparkSession,
        [
            (
                spec.target,
                spec.variant,
                len(spec.features),
                len(shared_features[spec.target]),
                spec.c,
            )
            for spec in specs
        ],
        "target_name string, variant string, n_features bigint, n_shared bigint, ridge_c double",
    )
    scores_df = (
        evaluate(predictions_df, [*tuning.DESIGN, "split_name"])
        .groupBy(*tuning.DESIGN)
        .agg(
            F.expr(f"max(mcc) FILTER (WHERE {IS_TRAIN}) AS train_mcc"),
            F.expr(
                f"zeroifnull(max(mcc) FILTER (WHERE {IS_HELD_OUT})) AS held_out_mcc"
            ),
            F.expr(
                f"zeroifnull(max(f1_positive) FILTER (WHERE {IS_HELD_OUT})) AS held_out_f1"
            ),
        )
    )
    return specs_df.join(scores_df, list(tuning.DESIGN))
