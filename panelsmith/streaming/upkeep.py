"""Streaming jobs that incrementally update tables as measurements, sample sheet entries and run logs arrive.

Batches can arrive months late and no row may be dropped, so there is no watermark. State is therefore kept in
the output tables rather than in the state store, where it would grow without bound. Every update is
idempotent. To resume, rerun a job with the same ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.proteomics import is_detected
from panelsmith.operators.cells import CELL_KEY, SOURCE_ORDER_COLUMNS, quant_rows
from panelsmith.operators.matrix import assemble_matrix
from panelsmith.operators.run_files import parse_log_summaries
from panelsmith.operators.sheet import parse_entries
from panelsmith.plans.study import Study
from panelsmith.sources.filesystem import Folder
from panelsmith.sources.outputs import Merge, JobOutputs, UpsertTable
from panelsmith.streaming.increments import (
    TriggerConfig,
    read_table_stream,
    run_foreach_batch,
    filter_to_matching_batches,
    run_stream,
)

_BATCH_SAMPLE_KEYS = ["batch_id", "sample_name"]
_WEEK_FEATURE_KEYS = ["week_start", "feature"]
_WEEKLY_TOTALS_SCHEMA = (
    "week_start date, feature string, n_rows bigint, n_detected bigint, n_missing bigint, intensity_sum double, "
    "increment_no bigint"
)


def stream_measurement_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest value per sample and protein into ``measurements``. Late data never overwrites newer values."""
    outputs = JobOutputs(spark, output_dir, "stream_measurement_upsert")
    quant_df = quant_rows(read_table_stream(spark, data_dir, "quant_cells", pace)).drop(
        "sample_header"
    )
    flagged_df = quant_df.withColumn(
        "detected", is_detected(F.col("peptides")).cast("int")
    ).drop("peptides")
    table = UpsertTable(
        spark,
        outputs.path("measurements"),
        Merge(CELL_KEY, SOURCE_ORDER_COLUMNS, bulk=True),
    )
    run_foreach_batch(
        flagged_df,
        lambda micro_batch_df, _: table.upsert(micro_batch_df),
        outputs,
        pace,
    )
    return table.read(if_absent=flagged_df.schema).select(
        *CELL_KEY, "batch_id", "measured_at", "intensity", "detected"
    )


def stream_metadata_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each sample's latest sheet entry into ``samples`` and flag diagnoses that differ from the first entry."""
    outputs = JobOutputs(spark, output_dir, "stream_metadata_upsert")
    entries_df = parse_entries(
        read_table_stream(spark, data_dir, "sample_metadata", pace)
    )
    entries_df = entries_df.withColumn(
        "first_entry", F.struct("sheet_row", "class_code")
    )
    merge_rule = Merge(
        ["sample_name"], ["sheet_row"], {"first_entry": "min(first_entry)"}
    )
    table = UpsertTable(spark, outputs.path("samples"), merge_rule)
    run_foreach_batch(
        entries_df,
        lambda micro_batch_df, _: table.upsert(micro_batch_df),
        outputs,
        pace,
    )
    return table.read(if_absent=entries_df.schema).selectExpr(
        "* EXCEPT (first_entry)",
        "first_entry.class_code AS first_class",
        "first_entry.class_code IS DISTINCT FROM class_code AS reclassified",
    )


def stream_run_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a row to ``summary`` for each new run log. Spark's file sink guarantees exactly-once writes."""
    outputs = JobOutputs(spark, output_dir, "stream_run_results")
    summaries_df = parse_log_summaries(
        read_table_stream(spark, data_dir, "run_files", pace)
    ).drop("modified_at")
    run_stream(
        summaries_df.writeStream.format("parquet").option(
            "path", outputs.path("summary")
        ),
        outputs,
        pace,
    )
    return spark.read.schema(summaries_df.schema).parquet(outputs.path("summary"))


def stream_score_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score every sample of every batch with each saved model and upsert the results into ``probabilities``.

    A batch may span several micro-batches, so the model features are persisted in ``model_inputs`` and every
    batch that appears in a micro-batch is rescored. Resuming with different models is therefore an error: they need
    a separate ``output_dir``.
    """
    outputs = JobOutputs(spark, output_dir, "stream_score_batches")
    models = Study(spark, data_dir).scoring_models(models_dir)
    _pin_models(Folder(spark, outputs.root), models.fingerprint())
    features = models.features
    inputs_table = UpsertTable(
        spark,
        outputs.path("model_inputs"),
        Merge([*_BATCH_SAMPLE_KEYS, "feature"], ["line_no", "col_no"]),
    )
    scores_table = UpsertTable(
        spark,
        outputs.path("probabilities"),
        Merge([*_BATCH_SAMPLE_KEYS, "target_name"], ["increment_no"]),
    )

    def rescore_batches(micro_batch_df: DataFrame, increment_no: int) -> None:
        # Features that no model uses collapse into one null-feature row, which only records the sample's presence.
        model_feature = F.when(
            F.col("feature").isin(list(features)), F.col("feature")
        ).alias("feature")
        inputs_table.upsert(
            quant_rows(micro_batch_df).select(
                "sample_name", model_feature, *SOURCE_ORDER_COLUMNS, "intensity"
            )
        )
        inputs_df = filter_to_matching_batches(inputs_table.read(), micro_batch_df)
        matrix = assemble_matrix(inputs_df, _BATCH_SAMPLE_KEYS, "intensity", features)
        scores_table.upsert(
            _with_increment_no(
                models.score(matrix).drop("score", "predicted"), increment_no
            )
        )

    run_foreach_batch(
        read_table_stream(spark, data_dir, "quant_cells", pace),
        rescore_batches,
        outputs,
        pace,
    )
    schema = "batch_id bigint, sample_name string, target_name string, n_missing bigint, probability double"
    return scores_table.read(if_absent=schema).drop("increment_no")


def stream_weekly_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate detections, missing values and mean intensity per protein and UTC week to monitor instrument drift.

    ``seen_rows`` records the micro-batch in which each row first appeared, so duplicates count once however late they
    arrive. ``weekly_totals`` records the last micro-batch added to each total, so replays are not double-counted.
    """
    outputs = JobOutputs(spark, output_dir, "stream_weekly_detection")
    seen_table = UpsertTable(
        spark,
        outputs.path("seen_rows"),
        Merge(SOURCE_ORDER_COLUMNS, [], {"increment_no": "min(increment_no)"}),
    )
    totals_table = UpsertTable(
        spark,
        outputs.path("weekly_totals"),
        Merge(_WEEK_FEATURE_KEYS, ["increment_no"]),
    )

    def update_totals(micro_batch_df: DataFrame, increment_no: int) -> None:
        is_current = F.col("increment_no") == increment_no
        previous_df = totals_table.read(if_absent=_WEEKLY_TOTALS_SCHEMA)
        if previous_df.where(is_current).isEmpty():
            seen_table.upsert(
                _with_increment_no(
                    _compute_weekly_contributions(micro_batch_df), increment_no
                )
            )
            new_df = (
                filter_to_matching_batches(seen_table.read(), micro_batch_df)
                .where(is_current)
                .drop(*SOURCE_ORDER_COLUMNS)
            )
            sums = [
                F.sum(name).alias(name)
                for name in ("n_rows", "n_detected", "n_missing", "intensity_sum")
            ]
            max_increment_no = F.max("increment_no").alias("increment_no")
            totals_table.upsert(
                new_df.unionByName(previous_df)
                .groupBy(*_WEEK_FEATURE_KEYS)
                .agg(*sums, max_increment_no)
                .where(is_current)
            )

    run_foreach_batch(
        read_table_stream(spark, data_dir, "quant_cells", pace),
        update_totals,
        outputs,
        pace,
    )
    mean_expr = "try_divide(intensity_sum, n_rows - n_missing) AS mean_intensity"
    return totals_table.read(if_absent=_WEEKLY_TOTALS_SCHEMA).selectExpr(
        *_WEEK_FEATURE_KEYS, "n_rows", "n_detected", "n_missing", mean_expr
    )


def _pin_models(folder: Folder, fingerprint: str) -> None:
    file_name = "scored_with.json"
    if not folder.has(file_name):
        folder.publish_text(file_name, fingerprint)
    elif folder.read_text(file_name) != fingerprint:
        raise ValueError(
            f"{folder.path} was scored with other models. Give these an output folder of their own."
        )


def _compute_weekly_contributions(raw_df: DataFrame) -> DataFrame:
    return quant_rows(raw_df).select(
        *SOURCE_ORDER_COLUMNS,
        F.expr(
            "trunc(date_from_unix_date(int(floor(unix_seconds(measured_at) / 86400))), 'week') AS week_start"
        ),
        "feature",
        F.expr("1L AS n_rows"),
        is_detected(F.col("peptides")).cast("bigint").alias("n_detected"),
        F.expr("bigint(intensity IS NULL) AS n_missing"),
        F.col("intensity").alias("intensity_sum"),
    )


def _with_increment_no(df: DataFrame, increment_no: int) -> DataFrame:
    return df.withColumn("increment_no", F.lit(increment_no).cast("bigint"))
