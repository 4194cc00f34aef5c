"""Test output tables: overwrites, upserts, recovery from interrupted writes, and job reports."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelsmith.operators.models import Model, Term, models_from_terms, models_to_frame
from panelsmith.plans import (
    intake,
    model_inputs,
    predictions,
    profiles,
    runs,
    samples,
    scoring,
    selection,
)
from panelsmith.plans.intake_sql import MERGED_MEASUREMENTS
from panelsmith.plans.predictions_sql import LATEST_PREDICTIONS
from panelsmith.runtime import create_local_df
from panelsmith.sources import arrivals, outputs
from panelsmith.sources.artifacts import ModelStore
from panelsmith.sources.outputs import Merge, Table, UpsertTable
from tests.awkward import EDGE_CASE_TABLES, FEATURE_WITH_COMMA, PREDICTION_ROWS
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_rows,
    read_job_output,
    make_study_table,
    write_study,
)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/odd [name]")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    # Simulate an interrupted write: a version directory with a corrupt file and no commit marker.
    (tmp_path / "odd [name]/v00000002").mkdir()
    (tmp_path / "odd [name]/v00000002/part-0.parquet").write_text("cut off")
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(5,)]
    assert table.live_paths() == [f"{tmp_path}/odd [name]/v00000003"]


def test_partition_values_round_trip(spark, tmp_path):
    names = [(None,), ("",), ("007",), ("a/b=β",), ("x" * 400,)]
    table = Table(spark, str(tmp_path), ["name"])
    table.replace(create_local_df(spark, names, "name string"))
    assert collect_sorted_rows(table.read()) == names
    assert [collect_sorted_rows(table.read(name=name)) for (name,) in names] == [
        [row] for row in names
    ]


def test_read_for_one_target_prunes_other_partitions(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        Merge(["target_name"], ["seen"]),
        partition_by=["target_name"],
    )
    for rows in ([("AA", 1), ("BB", 1)], [], [("AA", 2), ("BB", 2)]):
        table.upsert(create_local_df(spark, rows, "target_name string, seen int"))
    # Corrupt the other target's files so that the read fails if it opens any of them.
    for path in tmp_path.glob("*/by_target_name=BB/*.parquet"):
        path.write_text("damaged")
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read(target_name="AA")) == [
        ("AA", 2)
    ]


def test_upserts_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "FOLD_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), Merge(keys=["key"], order=["seen"]))
    expected = {}
    for step, seen in enumerate([5, 1, 7, 3, 9, 2, 8, 4]):
        if step == 3:
            (tmp_path / "v00000004").mkdir()
        table.upsert(
            create_local_df(
                spark, [(step % 3, seen), (10 + step, seen)], "key int, seen int"
            )
        )
        expected |= {step % 3: max(seen, expected.get(step % 3, 0)), 10 + step: seen}
        assert dict(table.read().collect()) == expected
    assert len(table.live_paths()) == 2


def test_saving_existing_model_replaces_only_that_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    unchanged_model = Model(
        "Ö, kept", 0.1, (Term(FEATURE_WITH_COMMA, -1e-300, 7.0, 0.25),)
    )
    updated_model = Model("AA", 2.0, (Term("PC", 3.0),))
    store.save(
        models_to_frame(
            spark,
            [Model("AA", 1.0, (Term("PA", 1.0), Term("PB", 2.0))), unchanged_model],
        )
    )
    store.save(models_to_frame(spark, [updated_model]))
    assert models_from_terms(store.load()) == [updated_model, unchanged_model]


def test_publishing_runs_is_order_independent_and_idempotent(
    spark, awkward_study, tmp_path
):
    for step, run_ids in enumerate([{2, 3}, {0, 1}, {1, 3}]):
        partial_study = write_study(
            tmp_path / str(step),
            run_predictions=[row for row in PREDICTION_ROWS if row[1] in run_ids],
        )
        published = predictions.publish_latest_predictions(
            spark, partial_study, f"{tmp_path}/out"
        )
    assert_same_rows(
        published.toArrow(), run_duckdb_query(awkward_study, LATEST_PREDICTIONS)
    )
    assert collect_sorted_rows(
        read_job_output(spark, tmp_path, "out/quarantined_rows"), "row_id"
    ) == [(2,), (11,), (12,)]


def test_merging_batches_is_order_independent(spark, awkward_study, tmp_path):
    for is_later_batch in (True, False):
        lines = [
            line
            for line in EDGE_CASE_TABLES["matrix_lines"]
            if (line[0] > "quant/b") == is_later_batch
        ]
        partial_study = write_study(
            tmp_path / str(is_later_batch), awkward_study, matrix_lines=lines
        )
        merged = intake.merge_delivered_batches(spark, partial_study, f"{tmp_path}/out")
    assert_same_rows(
        merged.toArrow(), run_duckdb_query(awkward_study, MERGED_MEASUREMENTS)
    )


@pytest.mark.parametrize(
    "listed_files", [1000, 0], ids=["few_new_files", "many_new_files"]
)
def test_incremental_publish_writes_only_rows_from_new_files(
    spark, tmp_path, monkeypatch, listed_files
):
    monkeypatch.setattr(arrivals, "LISTED_FILES", listed_files)
    (tmp_path / "odd name/run_predictions.parquet").mkdir(parents=True)
    for run_id, names in enumerate(["abc", "", "c"]):
        if rows := [
            (9 * run_id + i, run_id, "AA", "train", name, "AA", 0.5)
            for i, name in enumerate(names)
        ]:
            path = tmp_path / f"odd name/run_predictions.parquet/{run_id}.parquet"
            pq.write_table(make_study_table("run_predictions", rows), path)
        published = predictions.publish_latest_predictions(
            spark, f"{tmp_path}/odd name", f"{tmp_path}/out"
        )
    assert collect_sorted_rows(published, "sample_name", "run_id") == [
        ("a", 0),
        ("b", 0),
        ("c", 2),
    ]
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("out/predictions/v*"))
    ] == [3, 1]


def test_incremental_merge_writes_only_batches_with_new_lines(spark, tmp_path):
    def write_input_file(table, name, rows):
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_study_table(table, rows), tmp_path / f"{table}.parquet/{name}.parquet"
        )

    def merge_and_list_versions():
        intake.merge_delivered_batches(spark, str(tmp_path), f"{tmp_path}/out")
        return sorted(tmp_path.glob("out/measurements/v*"))

    header = "Gene names,pat_S1,Identification metadata S1"
    write_input_file("quant_cells", "all", EDGE_CASE_TABLES["quant_cells"])
    write_input_file(
        "matrix_lines",
        "old",
        [
            ("quant/a.csv", 0, header),
            ("quant/a.csv", 1, "PA,1,"),
            ("quant/b.csv", 0, header),
        ],
    )
    assert merge_and_list_versions() == merge_and_list_versions()
    write_input_file("matrix_lines", "late", [("quant/b.csv", 1, "PB,2,")])
    _, _, latest_version = merge_and_list_versions()
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_version)), "sample_name", "feature", "intensity"
    ) == [("S1", "PB", 2.0)]


EXPECTED_REPORTS = {
    intake.read_sample_metadata: {
        ("unnamed_rows", "sheet_row"): [9, 10, 11],
        ("unreadable_percentages", "field_text"): [
            "0x10",
            "1d",
            "1e999",
            "55%",
            "62,5",
            "inf",
        ],
    },
    intake.ingest_quant_files: {
        ("rejected_files", "file_path"): ["quant/headless.csv", "quant/old.csv.bak"],
        ("quarantined_lines", "line_text"): [",1,2,3", "PB,1,2,3,4,5,6,7,8"],
    },
    intake.current_measurements: {("unidentified_rows", "line_no"): [1, 3, 4, 5]},
    samples.exclude_samples: {
        ("removed_samples", "sample_name"): ["C-M2", "D", "E-m3", "G", "b-t1"]
    },
    profiles.drop_incomplete_features: {("empty_features", "feature"): ["EMPTY"]},
    model_inputs.standardize_split: {
        ("left_out_rows", "row_id"): [1, 3, 7, 8, 9, 10, 11]
    },
    scoring.score_saved_split: {("rejected_models", "feature"): ["NOWHERE"]},
    scoring.slice_external_matrix: {
        ("unusable_files", "file_path"): ["blank.csv", "no_key.csv", "null.csv"]
    },
    runs.build_feature_catalog: {
        ("unreadable_files", "file_path"): ["c_final/AA_selected_features.txt"]
    },
}


@pytest.mark.parametrize("job", EXPECTED_REPORTS, ids=lambda job: job.__name__)
def test_jobs_report_rejected_input(spark, awkward_study, tmp_path, job):
    job(spark, awkward_study, str(tmp_path))
    for (table, column), expected in EXPECTED_REPORTS[job].items():
        assert [
            value
            for (value,) in collect_sorted_rows(
                read_job_output(spark, tmp_path, table), column
            )
        ] == expected


def test_run_summary_round_trips_through_csv(spark, awkward_study, tmp_path):
    summary = runs.collect_run_results(spark, awkward_study, str(tmp_path))
    assert collect_sorted_rows(
        read_job_output(spark, tmp_path, "summary")
    ) == collect_sorted_rows(summary)
    assert (
        next(tmp_path.glob("summary/*/*.csv"))
        .read_text()
        .startswith("source_file,tumor_type,c,")
    )


def test_panels_are_written_as_lines_in_rank_order(spark, awkward_study, tmp_path):
    selection.stability_panel(spark, awkward_study, str(tmp_path))
    (panel_file,) = tmp_path.glob("panels/*/by_run=1_AA/*.txt")
    assert panel_file.read_text() == "PA\nPE\nPF\nPD\n"


def test_runs_with_long_similar_names_get_distinct_indexed_directories(spark, tmp_path):
    markers = {"Ä*" + "x" * 200 + suffix: f"P{suffix}" for suffix in "12"} | {
        "B C": "P3"
    }
    terms = [
        (1, target, fit, marker, 1.0)
        for target, marker in markers.items()
        for fit in range(3)
    ]
    selection.stability_panel(
        spark, write_study(tmp_path, fold_coefficients=terms), f"{tmp_path}/out"
    )
    index = collect_sorted_rows(
        read_job_output(spark, tmp_path, "out/panel_index"), "target_name", "folder"
    )
    folders = {
        target: tmp_path / "out/panels/v00000001" / folder for target, folder in index
    }
    assert {
        target: [path.read_text() for path in folder.glob("*.txt")]
        for target, folder in folders.items()
    } == {target: [f"{marker}\n"] for target, marker in markers.items()}


def test_model_frames_have_one_column_per_panel_feature(spark, awkward_study, tmp_path):
    model_inputs.panel_model_frame(spark, awkward_study, str(tmp_path))
    row = (
        read_job_output(spark, tmp_path, "frames/VELM")
        .where(F.col("sample_name") == "A-M1")
        .first()
    )
    assert list(row.asDict().items())[-5:] == [
        ("label", 1),
        ("PB", -2.5),
        ("PA", 1.25),
        ("FLAT", 0.1),
        (FEATURE_WITH_COMMA, 3.5),
    ]
