"""Legacy workflow that trains a classifier from raw intensities, without exclusions, z-scores or tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.metrics import CONFUSION_CELLS
from panelsmith.learning import tuning
from panelsmith.learning.fitting import (
    FOLD_TERM_COLUMNS,
    FitSpec,
    TrainingSet,
    run_fits,
)
from panelsmith.operators import stability
from panelsmith.operators.cohort import label_samples
from panelsmith.operators.evaluation import (
    get_misclassified_rows,
    evaluate,
    mcc_interval,
)
from panelsmith.operators.models import (
    models_from_terms,
    score_samples,
    models_to_frame,
)
from panelsmith.operators.moments import empty_features
from panelsmith.operators.splitting import IS_HELD_OUT, IS_TRAIN
from panelsmith.plans.fit_support import (
    HOLDOUT_FOLDS,
    PREDICTION_COLUMNS,
    build_fit_diagnostics,
    split_holdout,
    screen_designs,
)
from panelsmith.plans.preparation import MEMBER_KEY, Measurements
from panelsmith.plans.study import Study
from panelsmith.plans.training_stages import BY_TARGET, set_sizes, stable_panels
from panelsmith.runtime import create_local_df, materialize
from panelsmith.settings import MethodConfig, validate_targets
from panelsmith.sources.filesystem import Folder
from panelsmith.sources.outputs import JobOutputs
from panelsmith.sources.run_folders import write_feature_list


def train_older_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: MethodConfig = MethodConfig(),
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Select features and fit a ridge model on 80% of all measured samples, then evaluate it on the other 20%.

    Returns one summary row per target in ``targets`` (all targets by default). Writes ``dropped_features``,
    ``fold_coefficients`` partitioned by target, their ``coefficient_statistics``, a feature list per target and
    ``mean_coefficient_probabilities`` for all samples. For the ridge model, also writes ``coefficients``,
    ``probabilities`` partitioned by split, per-split ``scores`` and ``held_out_errors``.
    """
    study = Study(spark, data_dir)
    study.check("sample_metadata", "quant_cells", "target_settings")
    target_settings = study.select_targets(targets)
    validate_targets(target_settings, only=["name", "elnet_repeats"])
    target_names = [target.name for target in target_settings]
    intensities = Measurements.load(study.quant_rows(), "intensity", method)
    features = intensities.usable(intensities.matrix.features)
    classes_df = study.samples().select("sample_name", "class_code")
    matrix = intensities.imputed(features).drop("observed").join(classes_df).by_sample()
    split_df = split_holdout(label_samples(matrix.rows, target_names), method)

    train_data = TrainingSet.build(
        matrix, split_df.where(IS_TRAIN), method.fold_seed, method.solver
    )
    specs = [
        FitSpec(name, features, method.default_c, method.default_l1_ratio)
        for name in target_names
    ]
    screened = screen_designs(train_data, specs, HOLDOUT_FOLDS)
    repeats = {target.name: target.elnet_repeats for target in target_settings}
    repeated_fits = tuning.fit_repeatedly(
        train_data, screened.designs, repeats, HOLDOUT_FOLDS
    )
    term_stats_df = materialize(
        stability.compute_term_statistics(repeated_fits.terms(), BY_TARGET)
    )
    significance_df, panels = stable_panels(term_stats_df, method)

    ridge_fits = run_fits(
        train_data,
        [FitSpec(name, panel, method.default_c) for name, panel in panels.items()],
    )
    scored_df = score_samples(matrix, ridge_fits.models()).drop("class_code")
    predictions_df = materialize(
        split_df.join(scored_df, MEMBER_KEY).select(*PREDICTION_COLUMNS)
    )
    mean_coef_scored_df = score_samples(
        matrix, models_from_terms(stability.get_mean_terms(term_stats_df))
    )

    outputs = JobOutputs(spark, output_dir, "train_older_workflow")
    dropped_features = zip(empty_features(intensities.moments))
    tables = {
        "fold_coefficients": repeated_fits.terms().select(*FOLD_TERM_COLUMNS),
        "dropped_features": outputs.findings(
            "Features without any value", dropped_features, "feature string"
        ),
        "coefficient_statistics": significance_df,
        "mean_coefficient_probabilities": mean_coef_scored_df.select(
            *MEMBER_KEY, "class_code", "probability"
        ),
        "coefficients": models_to_frame(spark, ridge_fits.models()),
        "probabilities": predictions_df,
        "scores": evaluate(predictions_df, ["target_name", "split_name"]),
        "held_out_errors": get_misclassified_rows(predictions_df.where(IS_HELD_OUT)),
        **build_fit_diagnostics(outputs, screened, repeated_fits, ridge_fits),
    }
    written_tables = outputs.write_all(
        tables, by={"fold_coefficients": BY_TARGET, "probabilities": ["split_name"]}
    )
    for name in target_names:
        write_feature_list(Folder(spark, outputs.root), name, panels.get(name, ()))

    def get_outcome(name: str) -> tuple:
        if not train_data.has_each_label(name, HOLDOUT_FOLDS):
            return "too_few_samples", 0, None
        n_fits = HOLDOUT_FOLDS * repeats[name]
        return (
            ("ok", n_fits, len(panels[name]))
            if name in panels
            else ("empty_panel", n_fits, None)
        )

    outcomes = [(name, len(features), *get_outcome(name)) for name in target_names]
    return _build_summary(
        outcomes,
        set_sizes(split_df),
        repeated_fits.scores(),
        written_tables["scores"].read(),
    )


def _build_summary(
    outcomes: list[tuple],
    sizes_df: DataFrame,
    fold_scores_df: DataFrame,
    ridge_scores_df: DataFrame,
) -> DataFrame:
    schema = "target_name string, n_features bigint, status string, n_fits bigint, panel_size bigint"
    summary_df = create_local_df(sizes_df.sparkSession, outcomes, schema)
    cv_df = mcc_interval(fold_scores_df, BY_TARGET, "mcc").selectExpr(
        "target_name", "mean_mcc AS cv_mcc"
    )
    held_out_df = ridge_scores_df.where(IS_HELD_OUT).selectExpr(
        "target_name", *CONFUSION_CELLS, "mcc AS held_out_mcc"
    )
    for metrics_df in (sizes_df, cv_df, held_out_df):
        summary_df = summary_df.join(metrics_df, "target_name", "left")
    is_trained = F.col("status") == "ok"
    return summary_df.select(
        "target_name",
        "n_features",
        *(F.zeroifnull(name).alias(name) for name in sizes_df.columns[1:]),
        "status",
        "n_fits",
        "panel_size",
        *(
            F.when(is_trained, F.zeroifnull(name)).alias(name)
            for name in ("cv_mcc", *held_out_df.columns[1:])
        ),
    )
