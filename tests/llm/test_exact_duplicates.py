import hashlib
import random

import duckdb
import pyarrow as pa
import pytest

from panelsmith.llm import exact_duplicates, jobs
from panelsmith.llm.corpus import text_hash, select_texts
from panelsmith.llm.exact_duplicates import exact_duplicate_groups
from panelsmith.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    prose,
    uses_python_udf,
)
from tests.support import assert_same_rows, read_table, collect_sorted_rows


def run_reference_query(table):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", table)
            .sql(EXACT_DUPLICATE_GROUPS_SQL)
            .to_arrow_table()
        )


def test_job_matches_reference_sql(spark, sample_study):
    expected = run_reference_query(read_table(sample_study, "documents"))
    assert_same_rows(jobs.exact_duplicates(spark, sample_study).toArrow(), expected)


@pytest.mark.parametrize("stitched_at_once", [3, exact_duplicates.STITCHED_AT_ONCE])
def test_edge_cases_and_groups_spanning_many_ranges_match_reference_sql(
    spark, monkeypatch, stitched_at_once
):
    monkeypatch.setattr(exact_duplicates, "STITCHED_AT_ONCE", stitched_at_once)
    duplicate_rows = [(i, "one crowd" + " " * (i % 3)) for i in range(400)]
    shared_prefix_rows = [
        (1000 + i, f"the same long opening, then {i % 150}") for i in range(400)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *duplicate_rows,
        *shared_prefix_rows,
        (2000, LONG_TEXT + "x"),
        (2001, LONG_TEXT.replace(" ", "\t")),
    ]
    result_df = exact_duplicate_groups(make_documents_df(spark, rows)).drop("text_hash")
    assert_same_rows(
        result_df.toArrow(),
        run_reference_query(pa.table(list(zip(*rows)), names=["doc_id", "text"])),
    )


@pytest.mark.parametrize(("prefer_longest", "keeper"), [(True, 3), (False, 1)])
def test_keeps_longest_text_or_smallest_id(spark, prefer_longest, keeper):
    rows = [
        (1, "ab"),
        (4, "a\tb\n"),
        (3, " a b"),
        (None, "a  b"),
        (5, "a\u00a0b"),
        (6, "AB"),
    ]
    result_df = exact_duplicate_groups(
        make_documents_df(spark, rows), prefer_longest=prefer_longest
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *((doc_id, keeper, 4, doc_id == keeper) for doc_id in (None, 1, 3, 4)),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("aé \n\x0b\u00a0", k=rng.randint(0, 7))))
        for doc_id in range(500)
    ]
    contents = [b"".join(text.encode().split()) for _, text in rows]
    expected = []
    for (doc_id, _), content in zip(rows, contents):
        group = [
            (-len(text), other_id)
            for (other_id, text), other_content in zip(rows, contents)
            if other_content == content
        ]
        _, keep_id = min(group)
        expected.append(
            (
                doc_id,
                keep_id,
                len(group),
                keep_id == doc_id,
                hashlib.sha256(content).hexdigest(),
            )
        )
    assert (
        collect_sorted_rows(
            exact_duplicate_groups(make_documents_df(spark, rows)).drop("text_hash")
        )
        == expected
    )


def test_balances_skewed_duplicates_across_ranges_with_single_shuffle(spark):
    texts_df = select_texts(
        make_documents_df(
            spark, [(n, prose(n, 5) if n % 3 else "copy") for n in range(3000)]
        ),
        text_hash(),
    )
    splitters = exact_duplicates._sample_splitters(texts_df, " ")
    ranged_df = exact_duplicates._with_range_id(
        exact_duplicates._normalise_texts(texts_df, " "), splitters
    )
    assert max(count for _, count in ranged_df.groupBy("range").count().collect()) < 250
    runs_df = exact_duplicates._sorted_runs(ranged_df)
    assert get_executed_plan(runs_df).count(
        "Exchange hashpartitioning"
    ) == 1 and not uses_python_udf(runs_df)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).count() == 0
