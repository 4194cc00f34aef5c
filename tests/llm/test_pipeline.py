import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelsmith.llm.corpus import read_corpus_table
from panelsmith.llm.jobs import QUALITY_THRESHOLD, toxicity_scores, trusted_documents
from panelsmith.llm.packing import unpack_sequences
from panelsmith.llm.quality import classify_quality
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_first,
    make_low_quality_text,
    get_executed_plan,
    prose,
)
from tests.llm.test_packing import assert_packed
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = prose("item", 30)
CLEAN_ROWS = [(i, prose(i, 60 + i % 150)) for i in range(400)]
LOW_QUALITY_ROWS = [(1000 + i, make_low_quality_text(i)) for i in range(80)]
EXACT_DUPLICATE_ROWS = [
    (2000, CLEAN_ROWS[0][1]),
    CLEAN_ROWS[1],
    (None, CLEAN_ROWS[2][1]),
]
NEAR_DUPLICATE_ROWS = [
    (3000 + doc_id, f"{text} And more.") for doc_id, text in CLEAN_ROWS[3:6]
]
CONTAMINATED_ROWS = [
    (4000, f"{prose('leak')} {BENCHMARK_ITEM}"),
    (None, f"{BENCHMARK_ITEM} {prose('nameless leak')}"),
]
IRREGULAR_ID_ROWS = [(None, prose("nameless")), (7, prose("second text of an id"))]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS,
        *EXACT_DUPLICATE_ROWS,
        *NEAR_DUPLICATE_ROWS,
        *CONTAMINATED_ROWS,
        *IRREGULAR_ID_ROWS,
        *EDGE_CASE_ROWS[:3],
    ]
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(100, 400), "quality": [1] * 300}),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_only_its_target_rows(spark, corpus, tmp_path):
    pieces = unpack_sequences(
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    ).collect()
    expected = {
        "quality": EXACT_DUPLICATE_ROWS + NEAR_DUPLICATE_ROWS + CONTAMINATED_ROWS,
        "exact_dedup": NEAR_DUPLICATE_ROWS + CONTAMINATED_ROWS,
        "near_dedup": CONTAMINATED_ROWS,
        "decontamination": [],
    }
    for stage, remaining_rows in expected.items():
        stage_df = read_corpus_table(spark, str(tmp_path), stage)
        assert stage_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        assert collect_sorted_rows(stage_df) == sort_nulls_first(
            (*row, *["clash"] * len(CONFLICTING_COLUMNS))
            for row in CLEAN_ROWS + IRREGULAR_ID_ROWS + remaining_rows
        )
    assert_packed(pieces, CLEAN_ROWS + IRREGULAR_ID_ROWS, 2048)


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs_df, sf_dir: docs_df.where(condition)

    failing_stage = make_filter_stage("doc_id < 4 OR raise_error('stopped') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", make_filter_stage("doc_id % 2 = 0")), ("small", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", failing_stage), ("small", make_filter_stage("doc_id < 5"))],
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus, str(tmp_path)), "doc_id"
    ) == [(0,), (2,), (4,)]


def test_rejects_existing_output_from_different_inputs(
    spark, corpus, tiny_study, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs_df, sf_dir: docs_df)]
    )
    corpus_pipeline.run(spark, corpus, str(tmp_path))
    for output_dir in (str(tmp_path), corpus):
        with pytest.raises(ValueError, match="not made from these input files"):
            corpus_pipeline.run(spark, tiny_study, output_dir)


def test_decontamination_evaluates_udf_once_without_joins_or_shuffles(spark, corpus):
    plan = get_executed_plan(
        corpus_pipeline.drop_benchmark_leaks(
            spark, read_corpus_table(spark, corpus, "documents"), corpus
        )
    )
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("ArrowEvalPython") == 1 and "pythonUDF1" not in plan


def test_quality_stage_filters_edge_case_rows_by_stored_signals(spark, corpus):
    docs_df = make_documents_df(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS)
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs_df, corpus)
    assert not any(
        operator in get_executed_plan(filtered_df)
        for operator in ("Exchange", "Join", "Python")
    )
    _, scores_df = classify_quality(docs_df, trusted_documents(spark, corpus))
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        scores_df.where(f"score >= {QUALITY_THRESHOLD}"), "doc_id"
    )


def test_secrets_stage_keeps_clean_rows_sharing_an_id_with_flagged_rows(
    spark, corpus, join_route
):
    # Dummy password, used only for this test.
    secret_rows = [(doc_id, "password = made-up-one") for doc_id in (1, 1, 9006, None)]
    filtered_df = corpus_pipeline.drop_secrets(
        spark, make_documents_df(spark, EDGE_CASE_ROWS + secret_rows), corpus
    )
    assert filtered_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and collect_sorted_rows(filtered_df, "doc_id", "text") == sort_nulls_first(
        EDGE_CASE_ROWS
    )
    assert (
        corpus_pipeline.drop_secrets(
            spark, make_documents_df(spark, []), corpus
        ).count()
        == 0
    )


def test_toxicity_stage_drops_flagged_documents_and_keeps_edge_case_rows(
    spark, sample_study
):
    toxic_ids = {
        row.doc_id
        for row in toxicity_scores(spark, sample_study).where("predicted = 1").collect()
    }
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_study, "documents"), "doc_id", "text"
    )
    filtered_df = corpus_pipeline.drop_toxic(
        spark, make_documents_df(spark, rows + EDGE_CASE_ROWS), sample_study
    )
    assert toxic_ids and collect_sorted_rows(
        filtered_df, "doc_id", "text"
    ) == sort_nulls_first([r for r in rows if r[0] not in toxic_ids] + EDGE_CASE_ROWS)


def test_packing_stage_handles_edge_case_rows(spark, corpus):
    sequences_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), corpus
    )
    assert_packed(unpack_sequences(sequences_df).collect(), EDGE_CASE_ROWS, 2048)


def test_exact_dedup_keeps_one_row_per_group_for_edge_case_rows(
    spark, corpus, join_route
):
    deduplicated_df = corpus_pipeline.drop_exact_duplicates(
        spark, make_documents_df(spark, EDGE_CASE_ROWS + [(None, None)] * 50), corpus
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        {row for row in EDGE_CASE_ROWS if row[1]}
    )


def test_near_dedup_and_decontamination_keep_edge_case_rows(spark, corpus):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, corpus)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        set(EDGE_CASE_ROWS)
    )
    assert collect_sorted_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, docs_df, corpus), "doc_id", "text"
    ) == sort_nulls_first(EDGE_CASE_ROWS)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, make_documents_df(spark, []), corpus
        ).count()
        == 0
    )
