"""Jobs that score the study's samples and external cohorts with saved models.

Models come from the ``saved_models`` table or, if ``models_dir`` is set, from the models a training job saved there.
Any number of models is supported. External cohorts come from the ``external_files`` table or, if ``cohorts_dir`` and
``ranges_file`` are set, from CSV files of any size; see :func:`~panelsmith.sources.files.read_cohort_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.functions import aggregates
from panelsmith.functions.expressions import typed_literal
from panelsmith.functions.metrics import CONFUSION_CELLS
from panelsmith.functions.numeric import sigmoid
from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.operators import cells, external, stability
from panelsmith.operators.evaluation import RUN_KEY, evaluate
from panelsmith.operators.model_blocks import ModelBlocks
from panelsmith.operators.models import INTERCEPT, Model, clean_terms, models_to_frame
from panelsmith.plans.study import Study, load_scoring_models
from panelsmith.runtime import (
    MAX_TARGETS,
    collect_bounded,
    run_concurrently,
    materialize,
)
from panelsmith.sources.artifacts import ModelStore
from panelsmith.sources.outputs import JobOutputs


def save_and_load_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the models to ``models``, reload them, and return each model's features with their scaler parameters."""
    store = ModelStore(
        spark, JobOutputs(spark, output_dir, "save_and_load_models").path("models")
    )
    store.save(Study(spark, data_dir).table("saved_models"))
    model_window = Window.partitionBy("target_name")
    is_feature = F.col("term_name") != INTERCEPT
    terms = clean_terms(store.load()).select(
        "target_name",
        F.col("term_name").alias("feature"),
        "coefficient",
        F.zeroifnull(
            F.max(F.when(~is_feature, F.col("coefficient"))).over(model_window)
        ).alias("intercept"),
        "scaler_mean",
        "scaler_var",
        F.expr("IF(scaler_var > 0, sqrt(scaler_var), 1) AS scaler_scale"),
        F.count_if(is_feature).over(model_window).alias("n_features"),
    )
    return terms.where(F.col("feature") != INTERCEPT)


def score_saved_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score the saved split with every model whose features are all present in it.

    Writes ``probabilities``, partitioned by target and split, and ``rejected_models`` with their absent features.
    """
    study = Study(spark, data_dir)
    models, features = run_concurrently(
        spark, lambda: study.scoring_models(models_dir), lambda: study.split_features
    )
    compatible_models = models.served_by(features)
    scored = compatible_models.score(study.saved_split(compatible_models.features))
    outputs = JobOutputs(spark, output_dir, "score_saved_split")
    tables = {
        "probabilities": scored.withColumn("label", one_vs_rest_label()).select(
            "target_name",
            "sample_name",
            "split_name",
            "class_code",
            "label",
            "probability",
            "predicted",
        ),
        "rejected_models": outputs.logged(
            "Models rejected for absent features", models.absent(features)
        ),
    }
    return outputs.write_all(
        tables, by={"probabilities": ["target_name", "split_name"]}
    )["probabilities"].read()


def saved_model_report(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Evaluate every model on the saved train and held-out sets. Absent features contribute zero to the score."""
    study = Study(spark, data_dir)
    models = study.scoring_models(models_dir)
    scored = models.score(study.saved_split(models.features))
    labelled = scored.withColumn("label", one_vs_rest_label()).withColumnRenamed(
        "n_missing", "n_absent"
    )
    group_cols = ["target_name", "split_name", "n_absent"]
    return evaluate(labelled, group_cols).select(
        *group_cols,
        *CONFUSION_CELLS,
        "mcc",
        "f1_positive",
        "f1_negative",
        "f1_weighted",
    )


def score_mean_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the z-score matrix with the fold-averaged coefficients of each target's latest selection run.

    Writes ``probabilities`` and ``absent_features``, the features for which no sample has a cell.
    """
    study = Study(spark, data_dir)
    latest_run_ids, run_id, fold_terms = _get_latest_runs(study)
    mean_terms = stability.get_mean_terms(
        stability.compute_term_statistics(fold_terms, RUN_KEY)
    )
    zscores = study.zscore_rows()
    terms, measured_features = run_concurrently(
        spark,
        lambda: materialize(mean_terms),
        lambda: cells.collect_feature_names(zscores),
    )
    empty_models = models_to_frame(
        spark, [Model(name, 0.0, ()) for name in latest_run_ids]
    )
    models_without_terms = empty_models.join(
        terms.select("target_name").distinct(), "target_name", "left_anti"
    )
    models = load_scoring_models(terms.unionByName(models_without_terms))
    scored = models.score(cells.materialize_matrix(zscores, "zscore", models.features))
    outputs = JobOutputs(spark, output_dir, "score_mean_coefficients")
    tables = {
        "probabilities": scored.withColumn("run_id", run_id).selectExpr(
            "target_name",
            "sample_name",
            "run_id",
            "n_missing AS n_skipped",
            "probability",
        ),
        "absent_features": outputs.logged(
            "Features that the cohort lacks", models.absent(measured_features)
        ),
    }
    return outputs.write_all(tables)["probabilities"].read()


def fold_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the z-score matrix with every fit of each target's latest selection run and summarize their agreement.

    Disagreement means that a sample's prediction depends on the fold assignment. Missing values contribute zero. The
    fits are never collected to the driver, so a run may have hundreds of them over thousands of proteins.
    """
    study = Study(spark, data_dir)
    _, run_id, fold_terms = _get_latest_runs(study)
    # Map metrics and zero-valued terms to a null intercept so that a fit with only such terms is not dropped.
    affects_score = (stability.term_kind() != "metric") & (F.col("term_value") != 0)
    terms = fold_terms.groupBy(
        F.concat_ws(" ", "fit_no", "target_name").alias("target_name"),
        F.when(affects_score, F.col("term_name"))
        .otherwise(INTERCEPT)
        .alias("term_name"),
    ).agg(F.max(F.when(affects_score, F.col("term_value"))).alias("coefficient"))
    fold_models = ModelBlocks.from_terms(
        terms.selectExpr("*", "0d AS scaler_mean", "1d AS scaler_var")
    )
    scored = fold_models.score(
        cells.materialize_matrix(study.zscore_rows(), "zscore", fold_models.features)
    )
    target = F.split("target_name", " ", 2)[1].alias("target_name")
    agreement = scored.groupBy(target, "sample_name").agg(
        F.count("*").alias("n_fits"),
        F.sum("predicted").alias("n_positive"),
        aggregates.mean("probability").alias("mean_probability"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    return agreement.select(
        *agreement.columns[:2], run_id.alias("run_id"), *agreement.columns[2:]
    )


def call_tumour_type(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Predict the top two tumour types per measured sample and flag whether the first matches the sample sheet."""
    study = Study(spark, data_dir)
    models = study.scoring_models(models_dir)
    return (
        models.ranking(
            cells.materialize_matrix(study.quant_rows(), "intensity", models.features),
            2,
        )
        .selectExpr(
            "sample_name",
            "get(scores, 0) AS best",
            "get(scores, 1) AS second",
            "n_positive_models",
        )
        .join(
            study.samples().select("sample_name", "class_code"), "sample_name", "left"
        )
        .select(
            "sample_name",
            "class_code",
            F.col("best.target_name").alias("best_target"),
            sigmoid(F.col("best.score")).alias("best_probability"),
            F.col("second.target_name").alias("second_target"),
            sigmoid(F.col("second.score")).alias("second_probability"),
            "n_positive_models",
            F.when(
                F.isnotnull("class_code"),
                one_vs_rest_label(target="best.target_name") == 1,
            ).alias("agrees"),
        )
    )


def slice_external_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts_dir: str | None = None,
    ranges_file: str | None = None,
) -> DataFrame:
    """Return the intensity columns of every external cohort in long format. Writes ``unusable_files``."""
    cohorts = Study(spark, data_dir).external_cohorts(cohorts_dir, ranges_file)
    JobOutputs(spark, output_dir, "slice_external_matrix").write(
        "unusable_files", external.unusable_files(cohorts)
    )
    return external.parse_external_cells(cohorts)


def external_feature_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    cohorts_dir: str | None = None,
    ranges_file: str | None = None,
) -> DataFrame:
    """Report each external cohort's coverage of each model's features. Writes ``unusable_files``."""
    study = Study(spark, data_dir)
    cohorts = study.external_cohorts(cohorts_dir, ranges_file)
    JobOutputs(spark, output_dir, "external_feature_coverage").write(
        "unusable_files", external.unusable_files(cohorts)
    )
    return external.compute_feature_coverage(cohorts, study.scoring_models(models_dir))


def external_cohort_shift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    cohorts_dir: str | None = None,
    ranges_file: str | None = None,
) -> DataFrame:
    """Measure each external cohort's per-protein distribution shift from the data a model's scaler was fitted on.

    ``score_shift`` is the protein's contribution to the cohort's mean score. Writes ``unusable_files``.
    """
    study = Study(spark, data_dir)
    cohorts = study.external_cohorts(cohorts_dir, ranges_file)
    JobOutputs(spark, output_dir, "external_cohort_shift").write(
        "unusable_files", external.unusable_files(cohorts)
    )
    return external.compute_feature_shifts(cohorts, study.scoring_models(models_dir))


def score_external_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    cohorts_dir: str | None = None,
    ranges_file: str | None = None,
) -> DataFrame:
    """Score the external cohorts with every model, using its saved scaler without refitting.

    Missing values are imputed with the training mean. Writes ``probabilities``, partitioned by target, each cohort's
    ``absent_features``, and ``unusable_files``.
    """
    study = Study(spark, data_dir)
    models = study.scoring_models(models_dir)
    cohorts = external.materialize_feature_subset(
        study.external_cohorts(cohorts_dir, ranges_file), models.features
    )
    scored = models.score(external.build_external_matrix(cohorts, models.features))
    tables = {
        "probabilities": scored.select(
            "file_path",
            "col_no",
            "target_name",
            "sample_name",
            "n_missing",
            "probability",
            "predicted",
        ),
        "absent_features": external.compute_feature_coverage(cohorts, models).where(
            "n_absent > 0"
        ),
        "unusable_files": external.unusable_files(cohorts),
    }
    outputs = JobOutputs(spark, output_dir, "score_external_cohort")
    return outputs.write_all(tables, by={"probabilities": ["target_name"]})[
        "probabilities"
    ].read()


def _get_latest_runs(study: Study) -> tuple[dict[str, int], Column, DataFrame]:
    """Return the latest selection run ID per target, a column that looks it up, and those runs' deduplicated terms."""
    fold_coefficients = study.table("fold_coefficients")
    latest_run_ids = dict(
        collect_bounded(
            fold_coefficients.groupBy("target_name").agg(F.max("run_id")),
            MAX_TARGETS,
            "targets",
        )
    )
    run_id = typed_literal(latest_run_ids, "map<string, bigint>")[F.col("target_name")]
    latest_terms = fold_coefficients.where(
        F.col("run_id").isin(list(latest_run_ids.values()))
        & (F.col("run_id") == run_id)
    )
    return latest_run_ids, run_id, stability.deduplicate_terms(latest_terms)
