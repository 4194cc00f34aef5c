"""Shared helpers for the model fitting jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.learning.fitting import FIT_KEY_SCHEMA, FitSpec, FitResults, TrainingSet
from panelsmith.operators.cohort import label_samples
from panelsmith.operators.matrix import Matrix
from panelsmith.operators.models import Model, score_samples, models_to_frame
from panelsmith.operators.moments import Moments, matrix_moments, standardize
from panelsmith.operators.splitting import IS_TRAIN, split_stratified
from panelsmith.runtime import materialize
from panelsmith.settings import MethodConfig
from panelsmith.sources.artifacts import ModelStore
from panelsmith.sources.outputs import JobOutputs

PREDICTION_COLUMNS = (
    "target_name",
    "sample_name",
    "split_name",
    "class_code",
    "label",
    "probability",
    "predicted",
)

# Legacy workflow: the fraction of rows to hold out, and the number of cross-validation folds for the rest.
HOLDOUT_FRACTION = 0.2
HOLDOUT_FOLDS = 5


class ScreenedDesigns(NamedTuple):
    """Fit specs that passed screening, and a (target, variant, reason) tuple for each skipped spec."""

    designs: list[FitSpec]
    skipped: list[tuple[str, str, str]]


def screen_designs(
    training_data: TrainingSet, specs: Iterable[FitSpec], rows_per_label: int
) -> ScreenedDesigns:
    """Skip fit specs with no features or too few rows per label, so the remaining specs can still be fitted."""
    screened = ScreenedDesigns([], [])
    for spec in specs:
        if not training_data.has_each_label(spec.target, rows_per_label):
            screened.skipped.append((spec.target, spec.variant, "too_few_samples"))
        elif not spec.features:
            screened.skipped.append((spec.target, spec.variant, "empty_panel"))
        else:
            screened.designs.append(spec)
    return screened


def training_set(
    split: Matrix, targets: Sequence[str], method: MethodConfig, with_folds: bool = True
) -> TrainingSet:
    """Build a training set from the training rows of a saved split, labelled for all targets."""
    training = split.where(IS_TRAIN)
    if not with_folds:
        return TrainingSet.by_class(training, targets, method.solver)
    return TrainingSet.build(
        training, label_samples(training.rows, targets), method.fold_seed, method.solver
    )


def split_holdout(
    labelled_df: DataFrame, method: MethodConfig, *extra_columns: str
) -> DataFrame:
    """Apply the legacy holdout split to each target's rows, stratified by label and retaining ``extra_columns``."""
    split_size = F.lit(HOLDOUT_FRACTION).alias("split_size")
    rows = labelled_df.select(
        "target_name", "sample_name", "class_code", "label", *extra_columns, split_size
    )
    return materialize(
        split_stratified(
            rows, "label", method.fold_seed, by=["target_name"], train_singletons=False
        )
    )


def standardize_on_training(split: Matrix) -> tuple[Matrix, dict[str, Moments]]:
    """Standardise a split using the moments of its training rows, and return the scaled split and the moments."""
    scaler = matrix_moments(split.where(IS_TRAIN))
    return standardize(split, scaler), scaler


def predict_split(split: Matrix, models: Sequence[Model]) -> DataFrame:
    """Score every row of a split with every model and return :data:`PREDICTION_COLUMNS`."""
    return (
        score_samples(split, models)
        .withColumn("label", one_vs_rest_label())
        .select(*PREDICTION_COLUMNS)
    )


def build_fit_diagnostics(
    outputs: JobOutputs, screened: ScreenedDesigns, *fit_results: FitResults
) -> dict[str, DataFrame]:
    """Build the ``skipped_targets`` and ``unconverged_fits`` tables."""
    unconverged = [key for result in fit_results for key in result.unconverged()]
    return {
        "skipped_targets": outputs.findings(
            "Skipped targets",
            screened.skipped,
            "target_name string, variant string, reason string",
        ),
        "unconverged_fits": outputs.findings(
            "Fits that did not converge", unconverged, FIT_KEY_SCHEMA
        ),
    }


def save_models(outputs: JobOutputs, models: Sequence[Model]) -> None:
    """Save models to the job's ``models`` store."""
    ModelStore(outputs.spark, outputs.path("models")).save(
        models_to_frame(outputs.spark, models)
    )
