import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelsmith.llm import decontamination, jobs, seed_join
from panelsmith.llm.decontamination import (
    MatchConfig,
    find_benchmark_passages,
    smith_waterman,
    with_benchmark_matches,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_first,
    prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import read_table, collect_sorted_rows

TEMPLATE = "which of the following is"
BENCHMARK_ITEMS = {item_id: random_words(f"item {item_id}", 40) for item_id in range(6)}


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_study):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for text in read_table(sample_study, "benchmark")["text"].to_pylist()
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table(sample_study, "documents").to_pylist()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                jobs.benchmark_contamination(spark, sample_study),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_characters", [10**6, 600])
def test_detects_edited_copies_and_ignores_chance_overlaps(
    spark, monkeypatch, broadcast_characters
):
    monkeypatch.setattr(
        decontamination, "MAX_BROADCAST_CHARACTERS", broadcast_characters
    )
    items = [
        (item_id, f"{TEMPLATE} {' '.join(words)}")
        for item_id, words in BENCHMARK_ITEMS.items()
    ]
    items += [items[0], (7, None), (8, ""), (9, "yes"), (None, "four rather odd words")]
    passages = {
        1: ", ".join(items[0][1].upper().split()),
        2: " ".join(
            "other" if i % 5 == 4 else word for i, word in enumerate(BENCHMARK_ITEMS[1])
        ),
        3: " ".join(
            f"{word} extra" if i % 6 == 0 else word
            for i, word in enumerate(BENCHMARK_ITEMS[2])
            if i % 9
        ),
        4: " ".join(BENCHMARK_ITEMS[3][20:] + BENCHMARK_ITEMS[3][:20]),
        5: "“Four rather odd words”",
        6: " ".join(BENCHMARK_ITEMS[4][10:16]),
        7: " ".join(sorted(BENCHMARK_ITEMS[4])),
        8: f"yes, {TEMPLATE} fine",
    }
    rows = [
        (doc_id, f"{prose(doc_id, 50)} {passage} {prose(-doc_id, 50)}")
        for doc_id, passage in passages.items()
    ]
    rows += [
        (9, f"{LONG_TEXT} {items[5][1]}"),
        (None, items[4][1] + " " + " ".join(BENCHMARK_ITEMS[5][:25])),
        *EDGE_CASE_ROWS,
    ]
    results = find_benchmark_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert len(results) == len(rows)
    flagged = sort_nulls_first(
        (row.doc_id, [match.item_id for match in row.matches])
        for row in results
        if row.contaminated
    )
    assert flagged == [
        (None, [4, 5]),
        (1, [0]),
        (2, [1]),
        (3, [2]),
        (4, [3]),
        (5, [None]),
        (9, [5]),
    ]
    assert [tuple(row.matches[0]) for row in results if row.doc_id == 1] == [
        (1.0, 0, 90, 50, 95)
    ]


def perturb_words(words, edit, period, rng):
    """Replace, drop or insert after every ``period``-th word. A ``period`` below 1 is a per-word edit probability."""
    apply_edit = {
        "replace": lambda word: ["other"],
        "drop": lambda word: [],
        "insert": lambda word: [word, "extra"],
    }[edit]
    edit_mask = [
        rng.random() < period if period < 1 else i % period == 0
        for i in range(len(words))
    ]
    return [
        new_word
        for word, should_edit in zip(words, edit_mask)
        for new_word in (apply_edit(word) if should_edit else [word])
    ]


def test_seeding_has_high_recall_relative_to_unseeded_alignment(spark, sample_study):
    table = read_table(sample_study, "benchmark")
    rng = random.Random(0)
    items = {
        row["item_id"]: re.findall(r"[^\W_]+", row["text"].lower())
        for row in table.to_pylist()
    }
    edits = [
        (edit, period)
        for edit in ("replace", "drop", "insert")
        for period in (2, 3, 4, 0.2, 0.4)
    ]
    copies = [
        (edit, item_id, perturb_words(words, *edit, rng))
        for edit in edits
        for item_id, words in items.items()
    ]
    rows = [
        (-1, text) for text in read_table(sample_study, "documents")["text"].to_pylist()
    ]
    rows += [(doc_id, " ".join(copy)) for doc_id, (_, _, copy) in enumerate(copies)]
    matches_df = find_benchmark_passages(
        make_documents_df(spark, rows), spark.createDataFrame(table)
    )
    matched_pairs = set(
        collect_sorted_rows(
            matches_df.where("doc_id >= 0").selectExpr(
                "doc_id", "explode(matches.item_id)"
            )
        )
    )
    hits_by_edit = {edit: [] for edit in edits}
    for doc_id, (edit, item_id, copy) in enumerate(copies):
        if smith_waterman(np.array(items[item_id]), np.array(copy))[
            0
        ] >= MatchConfig().required_score(len(items[item_id])):
            hits_by_edit[edit].append((doc_id, item_id) in matched_pairs)
    assert min(np.mean(hits) for hits in hits_by_edit.values()) >= 0.9
    assert len(matched_pairs) == sum(map(sum, hits_by_edit.values()))


def test_results_are_independent_of_join_strategy_and_row_order(spark, monkeypatch):
    passage_counts = {"few": 5, "many": 200}
    passage_names = [
        name for name, count in passage_counts.items() for _ in range(count)
    ]
    items = [
        (item_id, " ".join(random_words(name, 14) + random_words(item_id, 30)))
        for item_id, name in enumerate(passage_names)
    ]
    passage_rows = [
        (count, " ".join(random_words(name, 14)))
        for name, count in passage_counts.items()
    ]
    docs_df = make_documents_df(spark, [(0, LONG_TEXT), *passage_rows])
    broadcast_rows = collect_sorted_rows(
        find_benchmark_passages(docs_df, make_benchmark_df(spark, items))
    )
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_CHARACTERS", 10_000)
    assert (
        collect_sorted_rows(
            find_benchmark_passages(docs_df, make_benchmark_df(spark, items[::-1]))
        )
        == broadcast_rows
    )
    assert [match.item_id for match in broadcast_rows[1][-1]] == [4, 3, 2, 1, 0]


@pytest.mark.parametrize(
    "screen_bits", [seed_join.MAX_SCREEN_BITS, 7], ids=["sparse_bitmap", "full_bitmap"]
)
def test_seed_join_matches_broadcast_lookup(
    spark, monkeypatch, join_route, screen_bits
):
    rng = random.Random(0)
    items = [
        (item_id or None, " ".join(words)) for item_id, words in BENCHMARK_ITEMS.items()
    ]
    copies = [
        perturb_words(words, edit, 0.3, rng)
        for words in BENCHMARK_ITEMS.values()
        for edit in ("replace", "drop", "insert")
    ]
    rows = [
        (doc_id, " ".join(copy + random_words(doc_id, 90) + copy[5:]))
        for doc_id, copy in enumerate(copies)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            *((doc_id, items[1][1]) for doc_id in range(100, 130)),
            *EDGE_CASE_ROWS,
        ],
    )
    lookup_df = with_benchmark_matches(
        docs_df, make_benchmark_df(spark, items), "found"
    )
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_CHARACTERS", 0)
    monkeypatch.setattr(seed_join, "MAX_SCREEN_BITS", screen_bits)
    joined_df = with_benchmark_matches(
        docs_df, make_benchmark_df(spark, items), "found"
    )
    assert joined_df.dtypes == lookup_df.dtypes and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(lookup_df)
    assert joined_df.where("size(found) > 0").count() == len(copies) + 30


def test_seed_join_scans_corpus_five_times_and_builds_no_local_index(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_CHARACTERS", 100)
    monkeypatch.delattr(decontamination, "SeedIndex")
    items = [(item_id, prose(item_id, 30)) for item_id in range(300)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents_df(spark, items[:40]).select("doc_id", "text")
    result_df = find_benchmark_passages(
        docs_df.mapInArrow(count_rows, docs_df.schema), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, "doc_id", "matches.item_id") == [
        (doc_id, [doc_id]) for doc_id in range(40)
    ]
    assert rows_read.value == 5 * 40
    assert (
        find_benchmark_passages(
            make_documents_df(spark, []), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_matches_unsegmented_scripts_and_rare_bigrams(spark):
    # The question and its edited copy are synthetic.
    items = [
        (1, "地球围绕太阳转一圈需要多长时间？"),
        (2, "Quorvex zalmithine"),
        (3, "so on"),
    ]
    rows = [
        (1, "请问地球绕太阳转一圈需要多少时间呢"),
        (2, "on quorvex-zalmithine, and"),
        (3, LONG_TEXT + " so on" * 500),
    ]
    result_df = find_benchmark_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, "doc_id", "matches.item_id") == [
        (1, [1]),
        (2, [2]),
        (3, []),
    ]


def test_detects_item_present_in_most_documents(spark):
    rows = [
        (
            doc_id,
            " ".join(
                random_words(doc_id, 5) + (BENCHMARK_ITEMS[0] if doc_id % 4 else [])
            ),
        )
        for doc_id in range(200)
    ]
    result_df = find_benchmark_passages(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(0, " ".join(BENCHMARK_ITEMS[0]))]),
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (doc_id, bool(doc_id % 4)) for doc_id in range(200)
    ]


@pytest.mark.parametrize("items", [[], [(1, "?!")], [(1, "one")]])
def test_flags_no_documents_without_usable_benchmark_items(spark, items):
    result_df = find_benchmark_passages(
        make_documents_df(spark, [(1, "one ?!"), (2, None)]),
        make_benchmark_df(spark, items),
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (1, False),
        (2, False),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_benchmark_passages(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, prose(1))])
        ).count()
        == 0
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_smith_waterman_matches_full_score_matrix(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert smith_waterman(np.array(item), np.array(passage)) == (
        scores.max(),
        scores.max(axis=0).argmax(),
    )
