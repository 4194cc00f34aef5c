"""Helpers for streaming a study table and processing new files in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelsmith.sources.outputs import JobOutputs
from panelsmith.sources.tables import stream_study_table

# Up to this many batch_id values of a micro-batch are pushed down as an IN filter. Above that, a range filter is used.
MAX_BATCH_FILTER_IDS = 1_000


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled runs. With an
    ``interval`` such as ``"10 minutes"`` it keeps running. Either way it resumes from its checkpoint.
    """

    files_per_increment: int = 1_000
    interval: str | None = None


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a study table as a streaming DataFrame."""
    return stream_study_table(
        spark, str(data_dir), table_name, trigger_config.files_per_increment
    )


def run_stream(
    writer: DataStreamWriter, outputs: JobOutputs, trigger_config: TriggerConfig
) -> None:
    """Run a streaming query until it terminates, checkpointing to the job's output directory."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", outputs.path("_progress"))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    outputs: JobOutputs,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID. The last micro-batch may be replayed after a restart."""
    run_stream(stream_df.writeStream.foreachBatch(batch_fn), outputs, trigger_config)


def filter_to_matching_batches(
    stored_df: DataFrame, micro_batch_df: DataFrame
) -> DataFrame:
    """Return the stored rows whose ``batch_id`` appears in the micro-batch, using predicate pushdown."""
    batch_ids_df = micro_batch_df.select("batch_id").distinct()
    batch_ids = [row.batch_id for row in batch_ids_df.take(MAX_BATCH_FILTER_IDS + 1)]
    if len(batch_ids) <= MAX_BATCH_FILTER_IDS:
        return stored_df.where(
            f"batch_id IN ({', '.join(map(str, batch_ids)) or 'NULL'})"
        )
    in_range_df = stored_df.where(
        F.col("batch_id").between(
            *batch_ids_df.agg(F.min("batch_id"), F.max("batch_id")).first()
        )
    )
    return in_range_df.join(batch_ids_df, "batch_id", "left_semi")
