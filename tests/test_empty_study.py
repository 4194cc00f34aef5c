"""Test that jobs succeed on a study that has settings but no samples yet."""

from concurrent.futures import ThreadPoolExecutor

from panelsmith import cli
from tests.awkward import EDGE_CASE_TABLES
from tests.support import write_study

# These jobs report on the settings or on fixed steps, so they return rows even without samples.
EMPTY_STUDY_ROW_COUNTS = dict(
    cohort_attrition=8, run_summary_gaps=11, train_all_targets=4, train_older_workflow=4
)

# Import jobs need additional input files, and elastic_net_repeats rejects empty input by design.
EXCLUDED_JOBS = {
    "import_study",
    "import_external_cohorts",
    "import_split",
    "import_run",
    "elastic_net_repeats",
}


def test_jobs_handle_empty_tables(spark, tmp_path):
    study = write_study(
        tmp_path,
        **{
            name: EDGE_CASE_TABLES[name]
            for name in ("target_settings", "split_columns")
        }
    )
    jobs = {
        name: job
        for name, job in cli.discover_jobs().items()
        if name not in EXCLUDED_JOBS
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job=job: len(job(spark, study).collect()))
            for name, job in jobs.items()
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {
        name: outcome
        for name, outcome in outcomes.items()
        if outcome != EMPTY_STUDY_ROW_COUNTS.get(name, 0)
    } == {}
