"""The insults in this module and their obfuscated spellings are synthetic test data."""

import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelsmith.llm import jobs
from panelsmith.llm.folding import folded_words
from panelsmith.llm.lexicon_learning import LexiconTrainingConfig, learn_lexicon
from panelsmith.llm.toxicity import Lexicon, LexiconMatcher, score_toxicity
from panelsmith.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_first,
    prose,
    copy_with_flipped_labels,
    random_words,
)
from tests.support import read_table, collect_sorted_rows

LEXICON = Lexicon(
    {"dolt": 3.0, "blockhead*": 3.0, "wet sock": 2.0},
    exceptions=["dolt river", "a wet sock dries"],
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "disguise", "DOLT d0lt do1t dol7 dоlt ｄｏｌｔ döl​t !dolt!! dolt$$$".split()
)
def test_obfuscated_spellings_normalize_to_plain_word(disguise):
    assert folded_words(disguise) == folded_words("dolt")


def test_normalization_preserves_numbers_and_maps_in_word_symbols_to_letters():
    assert folded_words("455, $5 $ock tr@$h") == ["455", "5", "sock", "trash"]


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("Dolt, dolt; dolts adolt", [("dolt", 0, 1), ("dolt", 1, 2)]),
        ("such blockheaded\nwet   s0ck", [("blockhead*", 1, 2), ("wet sock", 2, 4)]),
        ("the D0lt River, you dolt", [("dolt", 4, 5)]),
        ("a wet sock dries", []),
    ],
)
def test_terms_match_whole_words_outside_exceptions(text, hits):
    assert LexiconMatcher(LEXICON).hits(folded_words(text)) == hits


@given(
    st.lists(
        st.sampled_from(
            "dolt dolts river blockhead blockheads a wet sock dries".split()
        ),
        max_size=14,
    )
)
def test_automaton_matches_brute_force_search(raw_words):
    words = folded_words(" ".join(raw_words))

    def find_spans(phrase):
        target = " ".join(folded_words(phrase))
        for start in range(len(words)):
            candidate = " ".join(words[start : (end := start + len(phrase.split()))])
            if (
                candidate == target
                or phrase.endswith("*")
                and candidate.startswith(target)
            ):
                yield start, end

    exception_spans = [
        span for phrase in LEXICON.exceptions for span in find_spans(phrase)
    ]
    hits = [
        (term, start, end)
        for term in LEXICON.weights
        for start, end in find_spans(term)
    ]
    expected = [
        hit
        for hit in hits
        if not any(start <= hit[1] and hit[2] <= end for start, end in exception_spans)
    ]
    assert sorted(LexiconMatcher(LEXICON).hits(words)) == sorted(expected)


def test_scores_increase_with_hit_density_and_edge_case_rows_score_zero(spark):
    texts = [
        f"{LONG_TEXT} dolt",
        f"{prose(1, 500)} dolt",
        f"{prose(1, 100)} dolt",
        f"{prose(1, 99)} dolt dolt",
    ]
    scores = collect_sorted_rows(
        score_toxicity(
            make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), LEXICON
        ),
        "doc_id",
        "score",
    )
    toxic_scores = [score for doc_id, score in scores if doc_id in range(4)]
    assert 0 < toxic_scores[0] < toxic_scores[1] < toxic_scores[2] < toxic_scores[3] < 1
    assert [row for row in scores if row[0] not in range(4)] == sort_nulls_first(
        (doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_learns_words_stems_and_exceptions_from_bounded_sample(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(1200):
        insult = rng.choice(
            ["zzyx", *(f"vrax{suffix}" for suffix in random_words(doc_id, 2))]
        )
        injected_phrase = (
            insult if doc_id % 4 == 0 else "zzyx canyon" if doc_id % 100 == 1 else ""
        )
        rows.append(
            (doc_id, f"{prose(doc_id, 20)} {injected_phrase} {prose(-doc_id, 20)}")
        )
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000)]
    label_rows += [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9005, 0),
        (9005, 1),
        (0, 1),
        (77_777, 1),
    ]
    corpus_df = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    lexicon = learn_lexicon(
        corpus_df,
        make_labels_df(spark, label_rows),
        LexiconTrainingConfig(examples_per_label=500),
    )
    assert (
        set(lexicon.weights) == {"zzyx", "vrax*"}
        and "zzyx canyon" in lexicon.exceptions
    )
    flagged_df = score_toxicity(corpus_df, lexicon).where(
        f"score >= {jobs.TOXICITY_THRESHOLD}"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 1200, 4)
    ]


@pytest.mark.parametrize(
    ("rows", "marks"),
    [([], [(1, 1)]), ([(1, "a b")], []), ([(1, "a b"), (2, None)], [(1, 1), (2, 0)])],
)
def test_scores_are_zero_when_either_class_has_no_training_text(spark, rows, marks):
    corpus_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        score_toxicity(
            corpus_df, learn_lexicon(corpus_df, make_labels_df(spark, marks))
        ),
        "score",
    ) == [(0.0,)] * len(rows)


def test_job_is_accurate_on_holdout_without_label_leakage(
    spark, large_corpus, tmp_path
):
    scores = collect_sorted_rows(jobs.toxicity_scores(spark, large_corpus))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scores
    )
    # Low-quality documents inherit the toxic label of their source text, even when no insult remains in them.
    label_rows = read_table(large_corpus, "labels").to_pylist()
    reliable_labels = {
        row["doc_id"]: row["toxic"]
        for row in label_rows
        if row["quality"] or not row["toxic"]
    }
    outcomes = [
        (reliable_labels[doc_id], prediction)
        for doc_id, held_out, _, prediction, _ in scores
        if held_out and doc_id in reliable_labels
    ]
    assert outcomes.count((1, 1)) > 30 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
    all_labels = {row["doc_id"]: row["toxic"] for row in label_rows}
    outcomes = [
        (all_labels[doc_id], prediction)
        for doc_id, held_out, _, prediction, _ in scores
        if held_out and doc_id in all_labels
    ]
    assert outcomes.count((1, 1)) > max(
        9 * outcomes.count((1, 0)), 30 * outcomes.count((0, 1))
    )
    flipped_corpus = copy_with_flipped_labels(
        large_corpus, tmp_path, "toxic", {row[0] for row in scores if row[1]}
    )
    assert collect_sorted_rows(jobs.toxicity_scores(spark, flipped_corpus)) == scores
