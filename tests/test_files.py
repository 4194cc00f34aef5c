"""Test the raw file readers. All file contents, including the corrupt ones, are synthetic."""

import pytest

from panelsmith.plans import importing, runs, scoring
from panelsmith.sources import files, texts
from tests.support import collect_sorted_rows, read_job_output


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reader_is_selected_by_file_extension(spark, tmp_path):
    for name, separator in {"a.CSV": ",", "b.tsv": "\t", "c.txt": "\t"}.items():
        (tmp_path / name).write_text(f'key{separator}x\n"P, ""1"""{separator}07\n')
        assert files.read_table(spark, f"{tmp_path}/{name}").first().asDict() == {
            "key": 'P, "1"',
            "x": "07",
        }
    with pytest.raises(ValueError, match="extension"):
        files.read_table(spark, f"{tmp_path}/d.dat")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, small_splits):
    contents = {
        "quant/a b+c%.csv": [f"P{i},1" for i in range(400)],
        "zscore/z.tsv": ["key", "", "P"],
    }
    for path, lines in contents.items():
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_bytes("\r\n".join(lines).encode())
    actual = collect_sorted_rows(
        files.read_matrix_lines(spark, str(tmp_path)),
        "file_path",
        "line_no",
        "line_text",
    )
    assert actual == [
        (path, *line) for path, lines in contents.items() for line in enumerate(lines)
    ]


def test_sample_sheet_preserves_row_order_and_requires_all_columns(
    spark, tmp_path, small_splits
):
    header = "remarks,Sample name,code_oncotree,Tumor cell content,TCC_Bioinfo"
    (tmp_path / "sheet.csv").write_text(
        f"{header},TCC GROUP\n"
        + "".join(f"x,S{n},AA,5,NA,low\n" for n in range(1, 200))
    )
    sheet = files.read_sample_sheet(spark, f"{tmp_path}/sheet.csv")
    assert collect_sorted_rows(sheet) == [
        (n, f"S{n}", "AA", "5", "NA", "low") for n in range(1, 200)
    ]
    (tmp_path / "narrow.csv").write_text(header + "\n")
    with pytest.raises(ValueError, match="TCC GROUP"):
        files.read_sample_sheet(spark, f"{tmp_path}/narrow.csv")


def test_read_text_files_includes_empty_and_undecodable_files(spark, tmp_path):
    (tmp_path / "run_final").mkdir()
    for name, content in {
        "a log.txt": "±".encode(),
        "empty.txt": b"",
        "run_final/bad.txt": b"\xff",
        "b.log": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    actual = collect_sorted_rows(
        texts.read_text_files(spark, str(tmp_path)), "file_path", "file_text"
    )
    assert actual == [
        ("a log.txt", "±"),
        ("empty.txt", ""),
        ("run_final/bad.txt", None),
    ]


@pytest.fixture
def results(tmp_path):
    results_dir = tmp_path / "results [1]"
    for name in (
        "a.txt",
        "_b.txt",
        ".c.txt",
        "run 10:30.txt",
        "d.log",
        "folder.txt/deep.txt",
        "x_final/deeper/A.txt",
    ):
        (results_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (results_dir / name).write_text("MCC test: 0.5")
    for name, content in {
        "empty.txt": b"",
        "bad.txt": b"\xff",
        "bad:2.txt": b"\xff",
        "x_final/_A.txt": b"P",
    }.items():
        (results_dir / name).write_bytes(content)
    return results_dir


def test_every_log_in_directory_is_summarized_or_reported_unreadable(
    spark, results, tmp_path
):
    summary = runs.collect_run_results(spark, "", f"{tmp_path}/out", str(results))
    expected = [
        (".c.txt", 0.5),
        ("_b.txt", 0.5),
        ("a.txt", 0.5),
        ("empty.txt", None),
        ("run 10:30.txt", 0.5),
    ]
    assert collect_sorted_rows(summary, "source_file", "mcc_test") == expected
    assert collect_sorted_rows(
        read_job_output(spark, tmp_path, "out/unreadable_files"), "file_path"
    ) == [("bad.txt",), ("bad:2.txt",)]
    catalog = runs.build_feature_catalog(spark, "", results_dir=str(results))
    assert collect_sorted_rows(catalog) == [("x_final/_A.txt", 1, "_A.txt", "P")]
    assert runs.marker_recurrence(spark, "", f"{results}/folder.txt").collect() == []


def test_logs_can_be_selected_by_extension_or_explicit_paths(spark, results, tmp_path):
    summary_by_extension = runs.collect_run_results(
        spark, "", results_dir=str(results), log_extension=".log"
    )
    assert collect_sorted_rows(summary_by_extension, "source_file") == [("d.log",)]
    log_paths = [
        f"{results}/{name}"
        for name in ("d.log", "_b.txt", "folder.txt/deep.txt", "lost.txt")
    ]
    summary = runs.collect_run_results(
        spark, "", f"{tmp_path}/out", log_files=log_paths
    )
    assert collect_sorted_rows(summary, "source_file", "mcc_test") == [
        ("_b.txt", 0.5),
        ("d.log", 0.5),
        ("deep.txt", 0.5),
    ]
    assert collect_sorted_rows(
        read_job_output(spark, tmp_path, "out/unreadable_files"), "file_path"
    ) == [("lost.txt",)]


def test_import_study_accepts_custom_id_and_class_columns(spark, tmp_path):
    (tmp_path / "raw/quant").mkdir(parents=True)
    (tmp_path / "raw/quant/a.csv").write_text(
        "Gene names,pat_S1,Identification metadata S1\nP,1,\n"
    )
    (tmp_path / "sheet.csv").write_text(
        "Id,Tissue,Tumor cell content,TCC_Bioinfo,TCC GROUP\nS1,lung,5,6,low\n"
    )
    (tmp_path / "targets.json").write_text('[{"name": "lung"}]')
    inputs = (
        f"{tmp_path}/{name}" for name in ("study", "sheet.csv", "raw", "targets.json")
    )
    importing.import_study(spark, *inputs, id_column="Id", class_column="Tissue")
    sheet = spark.read.parquet(f"{tmp_path}/study/sample_metadata.parquet")
    assert collect_sorted_rows(sheet) == [(1, "S1", "lung", "5", "6", "low")]


def test_latest_feature_list_per_target_is_read_in_order(spark, tmp_path):
    for run, text in {
        "AA_260101_results": "PZ\n",
        "AA_260105_results": "PB \r\n\r\nPA\n",
        "BB_260105_results": "",
    }.items():
        (tmp_path / run).mkdir()
        (tmp_path / run / f"{run[:2]}_selected_features.txt").write_text(text)
    assert files.read_feature_lists(spark, str(tmp_path)) == {
        "AA": ("PB", "PA"),
        "BB": (),
    }


def test_external_cohorts_are_imported_with_column_ranges(spark, tmp_path):
    (tmp_path / "cohorts").mkdir()
    (tmp_path / "cohorts/one.csv").write_text("note,pat_S1,Gene names\nx,7.5,PA\n")
    (tmp_path / "ranges.csv").write_text(
        "file_path,first_col,end_col\none.csv,1,2\nlost.csv,1,2\n"
    )
    study = f"{tmp_path}/study"
    imported = importing.import_external_cohorts(
        spark, study, f"{tmp_path}/cohorts", f"{tmp_path}/ranges.csv"
    )
    assert collect_sorted_rows(imported) == [("lost.csv", False), ("one.csv", True)]
    assert collect_sorted_rows(scoring.slice_external_matrix(spark, study)) == [
        ("one.csv", 1, "PA", "S1", 7.5)
    ]
