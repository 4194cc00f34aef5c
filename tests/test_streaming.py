"""Tests that streaming jobs produce the same table regardless of arrival order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelsmith.plans.runs_sql import RUN_SUMMARY
from panelsmith.sources.outputs import UpsertTable
from panelsmith.streaming import upkeep, upkeep_sql
from panelsmith.streaming.increments import TriggerConfig
from tests.awkward import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_study_table,
    write_study,
)

STREAMS = {
    upkeep.stream_measurement_upsert: ("quant_cells", upkeep_sql.LATEST_MEASUREMENTS),
    upkeep.stream_metadata_upsert: ("sample_metadata", upkeep_sql.SAMPLE_HISTORY),
    upkeep.stream_run_results: ("run_files", RUN_SUMMARY),
    upkeep.stream_score_batches: ("quant_cells", upkeep_sql.BATCH_PROBABILITIES),
    upkeep.stream_weekly_detection: ("quant_cells", upkeep_sql.WEEKLY_DETECTION),
}


def write_input_file(study_dir, table_name, file_stem, rows):
    (study_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_study_table(table_name, rows),
        study_dir / f"{table_name}.parquet" / f"{file_stem}.parquet",
    )


def fail_after_upserts(patch, num_upserts):
    """Fail the stream after the given number of upserts, before Spark commits the micro-batch."""
    original_upsert, calls = UpsertTable.upsert, []

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        calls.append(table)
        if len(calls) == num_upserts:
            raise RuntimeError("stopped on purpose")

    patch.setattr(UpsertTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize(
    ("job", "upserts_before_stop"),
    [
        (upkeep.stream_measurement_upsert, 2),
        (upkeep.stream_metadata_upsert, 2),
        (upkeep.stream_run_results, None),
        (upkeep.stream_score_batches, 3),
        (upkeep.stream_weekly_detection, 3),
        (upkeep.stream_weekly_detection, 4),
    ],
)
def test_output_is_unaffected_by_late_data_duplicates_and_restart(
    spark, awkward_study, tmp_path, job, upserts_before_stop
):
    table_name, sql = STREAMS[job]
    rows = random.Random(3).sample(
        EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
    )
    duplicate_rows = rows[:9] if table_name == "quant_cells" else []
    study_dir = tmp_path / "study"
    write_input_file(study_dir, "saved_models", "all", EDGE_CASE_TABLES["saved_models"])

    def run_stream():
        return job(
            spark,
            str(study_dir),
            f"{tmp_path}/out",
            pace=TriggerConfig(files_per_increment=1),
        )

    write_input_file(study_dir, table_name, "first", rows[0::3])
    write_input_file(study_dir, table_name, "second", rows[1::3])
    if upserts_before_stop:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            fail_after_upserts(patch, upserts_before_stop)
            run_stream()
    else:
        run_stream()
    write_input_file(study_dir, table_name, "late", rows[2::3] + duplicate_rows)
    assert_same_rows(run_stream().toArrow(), run_duckdb_query(awkward_study, sql))


def test_resumed_scoring_stream_rejects_changed_models(spark, awkward_study, tmp_path):
    upkeep.stream_score_batches(
        spark, write_study(tmp_path, awkward_study), f"{tmp_path}/out"
    )
    write_study(tmp_path, awkward_study, saved_models=[("AA", "PC", 1.0, 0.0, 1.0)])
    with pytest.raises(ValueError, match="other models"):
        upkeep.stream_score_batches(spark, str(tmp_path), f"{tmp_path}/out")
