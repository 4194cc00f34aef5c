"""Jobs that each run one model training stage on the saved split, for all targets at once.

Jobs that take ``output_dir`` also write the ``skipped_targets`` and ``unconverged_fits`` diagnostics.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.learning import tuning
from panelsmith.learning.fitting import (
    FOLD_TERM_COLUMNS,
    FitSpec,
    TrainingSet,
    run_fits,
)
from panelsmith.operators.cohort import label_samples
from panelsmith.operators.evaluation import evaluate, mcc_interval
from panelsmith.operators.models import score_samples, models_to_frame
from panelsmith.operators.splitting import IS_HELD_OUT, IS_TRAIN, count_labels
from panelsmith.plans.fit_support import (
    HOLDOUT_FOLDS,
    PREDICTION_COLUMNS,
    build_fit_diagnostics,
    split_holdout,
    predict_split,
    save_models,
    screen_designs,
    standardize_on_training,
    training_set,
)
from panelsmith.plans.study import Study
from panelsmith.runtime import run_concurrently, materialize
from panelsmith.settings import MethodConfig, validate_targets
from panelsmith.sources.outputs import JobOutputs


def fit_ridge_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Fit a class-balanced ridge model per target on its panel's unscaled intensities and save it to ``models``."""
    study = Study(spark, data_dir)
    data = training_set(
        study.panel_split().by_sample(), study.target_names, method, with_folds=False
    )
    screened = screen_designs(
        data, _build_ridge_designs(study, method), rows_per_label=1
    )
    fit_results = run_fits(data, screened.designs)
    outputs = JobOutputs(spark, output_dir, "fit_ridge_models")
    diagnostics = build_fit_diagnostics(outputs, screened, fit_results)
    run_concurrently(
        spark,
        partial(save_models, outputs, fit_results.models()),
        partial(outputs.write_all, diagnostics),
    )
    return fit_results.coefficients().select(
        "target_name",
        "term_name",
        "coefficient",
        "n_train",
        "n_positives",
        "n_iterations",
        "converged",
    )


def ridge_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Fit each target's ridge model on standardised training rows, then score the training and held-out sets.

    Writes ``probabilities`` partitioned by split, ``coefficients`` and per-split ``scores``.
    """
    study = Study(spark, data_dir)
    split = study.panel_split().by_sample()
    scaled, scaler = standardize_on_training(split)
    data = training_set(scaled, study.target_names, method, with_folds=False)
    screened = screen_designs(
        data, _build_ridge_designs(study, method), rows_per_label=1
    )
    fit_results = run_fits(data, screened.designs)
    models = fit_results.models(scaler)
    predictions = predict_split(split, models)
    outputs = JobOutputs(spark, output_dir, "ridge_probabilities")
    tables = {
        "probabilities": predictions.drop("predicted"),
        "coefficients": models_to_frame(spark, models),
        "scores": evaluate(predictions, ["target_name", "split_name"]),
        **build_fit_diagnostics(outputs, screened, fit_results),
    }
    return outputs.write_all(tables, by={"probabilities": ["split_name"]})[
        "probabilities"
    ].read()


def fit_elastic_net(
    spark: SparkSession, data_dir: str, method: MethodConfig = MethodConfig()
) -> DataFrame:
    """Fit a sparse, class-balanced elastic net per target on all standardised proteins.

    Unselected proteins have a coefficient of exactly 0.
    """
    study = Study(spark, data_dir)
    scaled, _ = standardize_on_training(study.saved_split().by_sample())
    data = training_set(scaled, study.target_names, method, with_folds=False)
    fit_results = run_fits(
        data,
        screen_designs(
            data, _build_elastic_net_designs(study, method), rows_per_label=1
        ).designs,
    )
    return fit_results.coefficients().select(
        "target_name",
        "term_name",
        "coefficient",
        "objective",
        "n_iterations",
        "converged",
    )


def elastic_net_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Cross-validate each target's grid of C and L1 ratio, then refit the best model and save it to ``models``."""
    study = Study(spark, data_dir)
    validate_targets(study.targets, only=["l1_ratios", "c_values"])
    scaled, scaler = standardize_on_training(study.saved_split().by_sample())
    data = training_set(scaled, study.target_names, method)
    screened = screen_designs(
        data,
        _build_elastic_net_designs(study, method),
        method.folds_in(tuning.GRID_FOLDS),
    )
    grid_results = tuning.fit_grid(data, screened.designs, study.targets, method)
    best_fits = run_fits(data, tuning.best_designs(grid_results))
    outputs = JobOutputs(spark, output_dir, "elastic_net_grid_search")
    diagnostics = build_fit_diagnostics(outputs, screened, grid_results, best_fits)
    run_concurrently(
        spark,
        partial(save_models, outputs, best_fits.models(scaler)),
        partial(outputs.write_all, diagnostics),
    )
    return tuning.grid_scores(grid_results)


def elastic_net_repeats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Fit class-balanced elastic nets on repeated folds and return coefficients and scores for stability selection.

    Writes ``fold_coefficients`` partitioned by target.
    """
    study = Study(spark, data_dir)
    validate_targets(study.targets, only=["elnet_repeats"])
    scaled, _ = standardize_on_training(study.saved_split().by_sample())
    data = training_set(scaled, study.target_names, method)
    if not data.counts:
        raise ValueError(
            "There is nothing to fit: no targets, or no usable training rows in the saved split."
        )
    n_folds = method.folds_in(tuning.STABILITY_FOLDS)
    screened = screen_designs(data, _build_elastic_net_designs(study, method), n_folds)
    repeats_by_target = {target.name: target.elnet_repeats for target in study.targets}
    fit_results = tuning.fit_repeatedly(
        data, screened.designs, repeats_by_target, n_folds
    )
    outputs = JobOutputs(spark, output_dir, "elastic_net_repeats")
    tables = {
        "fold_coefficients": fit_results.terms().select(*FOLD_TERM_COLUMNS),
        **build_fit_diagnostics(outputs, screened, fit_results),
    }
    return outputs.write_all(tables, by={"fold_coefficients": ["target_name"]})[
        "fold_coefficients"
    ].read()


def nested_cv_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Run nested cross-validation and return each outer fold's best C and the C selected by vote. Writes ``votes``."""
    study = Study(spark, data_dir)
    data = training_set(study.panel_split().by_sample(), study.target_names, method)
    screened = screen_designs(
        data, _build_ridge_designs(study, method), method.folds_in(tuning.NESTED_FOLDS)
    )
    cv_result = tuning.choose_ridge_strength(
        data, screened.designs, study.targets, method
    )
    outputs = JobOutputs(spark, output_dir, "nested_cv_ridge")
    outputs.write_all(
        {
            "votes": cv_result.votes,
            **build_fit_diagnostics(outputs, screened, cv_result.fitted),
        }
    )
    return cv_result.outer_folds.select(
        "target_name",
        "repeat_no",
        "outer_fold",
        "n_train",
        "n_test",
        "best_c",
        "inner_mcc",
        "outer_mcc",
        "ridge_c",
    )


def repeated_cv_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Estimate the MCC of each target's ridge model, and its spread, with repeated cross-validation."""
    study = Study(spark, data_dir)
    data = training_set(study.panel_split().by_sample(), study.target_names, method)
    screened = screen_designs(
        data, _build_ridge_designs(study, method), method.folds_in(tuning.SCORE_FOLDS)
    )
    fit_results = tuning.fit_and_cross_validate(data, screened.designs, method).folds()
    outputs = JobOutputs(spark, output_dir, "repeated_cv_score")
    outputs.write_all(build_fit_diagnostics(outputs, screened, fit_results))
    return mcc_interval(
        fit_results.scores(), ["target_name", "n_train", "n_positives"], "mcc"
    )


def holdout_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
    repeats: int = 1,
) -> DataFrame:
    """Run legacy feature selection: a stratified 80/20 split of all rows, then five-fold unscaled elastic nets on the 80%.

    Each of the ``repeats`` draws new folds, and ``fold_no`` is numbered consecutively across repeats.
    Writes ``fold_coefficients`` partitioned by target.
    """
    study = Study(spark, data_dir)
    all_samples = study.saved_split().by_sample()
    assignments = split_holdout(
        label_samples(all_samples.rows, study.target_names), method
    )
    data = TrainingSet.build(
        all_samples, assignments.where(IS_TRAIN), method.fold_seed, method.solver
    )
    screened = screen_designs(
        data, _build_elastic_net_designs(study, method), HOLDOUT_FOLDS
    )
    fit_results = tuning.fit_repeatedly(
        data,
        screened.designs,
        dict.fromkeys(study.target_names, repeats),
        HOLDOUT_FOLDS,
    )
    fold_no_expr = f"repeat_no * {HOLDOUT_FOLDS} + fold_no AS fold_no"
    terms = fit_results.terms().selectExpr(
        "target_name",
        fold_no_expr,
        "term_name",
        "kind",
        "n_train",
        "n_positives AS train_positives",
        "term_value",
    )
    outputs = JobOutputs(spark, output_dir, "holdout_elastic_net")
    tables = {
        "fold_coefficients": terms,
        **build_fit_diagnostics(outputs, screened, fit_results),
    }
    return outputs.write_all(tables, by={"fold_coefficients": ["target_name"]})[
        "fold_coefficients"
    ].read()


def holdout_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Run the legacy final-model workflow: split all rows 80/20 by label, fit a ridge model and score all samples.

    Writes ``probabilities`` partitioned by split, ``coefficients`` and per-split ``scores``.
    """
    study = Study(spark, data_dir)
    all_samples = study.panel_split().by_sample()
    label_counts = count_labels(label_samples(all_samples.rows, study.target_names))
    splittable_targets = [
        name for name, counts in label_counts.items() if min(counts) >= 2
    ]
    assignments = split_holdout(
        label_samples(all_samples.rows, splittable_targets), method
    )
    data = TrainingSet.build(
        all_samples, assignments.where(IS_TRAIN), solver=method.solver
    )
    screened = screen_designs(
        data, _build_ridge_designs(study, method), rows_per_label=1
    )
    fit_results = run_fits(data, screened.designs)
    scored = score_samples(all_samples, fit_results.models()).select(
        "target_name", "sample_name", "probability", "predicted"
    )
    outputs = JobOutputs(spark, output_dir, "holdout_ridge")
    joined = assignments.join(scored, ["target_name", "sample_name"]).select(
        *PREDICTION_COLUMNS
    )
    predictions = outputs.write("probabilities", joined, by=["split_name"]).read()
    outputs.write_all(
        {
            "coefficients": models_to_frame(spark, fit_results.models()),
            "scores": evaluate(predictions, ["target_name", "split_name"]),
            **build_fit_diagnostics(outputs, screened, fit_results),
        }
    )
    return predictions.selectExpr(
        "target_name",
        "sample_name",
        "class_code",
        "label",
        f"NOT {IS_TRAIN} AS held_out",
        "probability",
    )


def holdout_scores(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
) -> DataFrame:
    """Evaluate existing models on the legacy 20% holdout and return their confusion counts, MCC and F1 scores.

    Supports any number of models. Features missing from the split do not contribute to the predictions.
    """
    study = Study(spark, data_dir)
    models = study.scoring_models(models_dir)
    predictions = models.score(study.saved_split(models.features)).withColumn(
        "label", one_vs_rest_label()
    )
    predictions = materialize(
        predictions.select(
            "target_name", "sample_name", "class_code", "label", "predicted"
        )
    )
    return evaluate(
        split_holdout(predictions, method, "predicted").where(IS_HELD_OUT),
        ["target_name"],
    )


def _build_ridge_designs(study: Study, method: MethodConfig) -> list[FitSpec]:
    return [
        FitSpec(name, panel, method.default_c) for name, panel in study.panels.items()
    ]


def _build_elastic_net_designs(study: Study, method: MethodConfig) -> list[FitSpec]:
    return [
        FitSpec(name, study.split_features, method.default_c, method.default_l1_ratio)
        for name in study.target_names
    ]
