import random

import duckdb
import numpy as np

from panelsmith.llm import jobs, near_duplicates
from panelsmith.llm.components import connected_components
from panelsmith.llm.jobs_sql import NEAR_DUPLICATE_CLASSES_SQL
from panelsmith.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from panelsmith.llm.parity import may_be_similar, parity_bitmap
from panelsmith.llm.setsketch import JointEstimate, SetSketch
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    brute_force_components,
    make_documents_df,
    sort_nulls_first,
    get_shingles,
    random_words,
)
from tests.support import assert_same_rows, read_table, collect_sorted_rows


def assert_matches_brute_force(spark, rows, config=SimilarityConfig()):
    roots = brute_force_components(rows)
    expected = [
        (
            doc_id,
            len(get_shingles(text)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        near_duplicate_classes(make_documents_df(spark, rows), config).drop("text_hash")
    ) == sort_nulls_first(expected)
    return roots


def test_job_matches_reference_sql(spark, sample_study):
    with duckdb.connect() as connection:
        connection.register("documents", read_table(sample_study, "documents"))
        expected = connection.sql(NEAR_DUPLICATE_CLASSES_SQL).to_arrow_table()
    assert_same_rows(jobs.near_duplicates(spark, sample_study).toArrow(), expected)


def test_handles_edge_cases_short_texts_transitive_matches_and_exact_threshold(spark):
    chain_words = random_words("line", 400)
    threshold_words = random_words("threshold", 105)
    rows = [
        *EDGE_CASE_ROWS,
        (9010, LONG_TEXT + " more"),
        *enumerate(
            ["Two words", "two\tWORDS ", "words two", "É", "é", "two words more"], 1
        ),
        *(
            (100 - step, " ".join(chain_words[10 * step : 10 * step + 100]))
            for step in range(30)
        ),
        *(
            (200, " ".join(threshold_words[:79])),
            (201, " ".join(threshold_words[:104])),
        ),
        *(
            (300, " ".join(threshold_words[::-1][:79])),
            (301, " ".join(threshold_words[::-1])),
        ),
    ]
    roots = assert_matches_brute_force(spark, rows)
    assert [roots[doc_id] for doc_id in (9010, 2, 3, 5, 100, 201, 301)] == [
        9004,
        1,
        3,
        5,
        71,
        200,
        301,
    ]


def test_small_tiles_miss_no_matches_for_large_clusters_and_common_passages(
    spark, join_route
):
    rng, base_words, passage, texts = (
        random.Random(1),
        random_words("centre", 120),
        random_words("passage", 90),
        [],
    )
    for _ in range(150):
        edited = base_words.copy()
        for position in rng.sample(range(120), rng.randint(0, 5)):
            edited[position] = rng.choice(["", *WORDS[:2]])
        texts.append(edited)
    for seed in range(60):
        suffix = random_words(seed, rng.randint(18, 30))
        texts += [passage + suffix, passage + suffix[:12] + random_words(-seed, 14)]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert (
        20
        < len(
            set(
                assert_matches_brute_force(
                    spark, rows, SimilarityConfig(tile_places=12)
                ).values()
            )
        )
        < 150
    )


def test_skips_second_pass_for_cluster_already_connected_by_tiles(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_remaining_links")
    rows = [
        (doc_id, " ".join([*random_words("centre", 200), WORDS[doc_id]]))
        for doc_id in range(120)
    ]
    assert set(
        assert_matches_brute_force(
            spark, rows, SimilarityConfig(tile_places=30)
        ).values()
    ) == {0}


def make_templated_pages(count):
    """Generate pages from one template, filling each of its 14 placeholders with one of 12 words."""
    rng = random.Random(2)
    template = random_words("template", 230)
    pages = (
        [
            rng.choice(WORDS[:12]) if i % 16 == 8 else word
            for i, word in enumerate(template)
        ]
        for _ in range(count)
    )
    return list(enumerate(map(" ".join, pages)))


def test_shuffle_volume_scales_linearly_for_templated_texts(spark, monkeypatch):
    original_verified_links = near_duplicates._verified_links
    row_counts = []

    def verified_links_spy(texts_df, config):
        row_counts[-1] += texts_df.count()
        return original_verified_links(texts_df, config)

    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    for count in (200, 800):
        row_counts.append(0)
        rows = make_templated_pages(count)
        rows += [(count + doc_id, f"{text} and more") for doc_id, text in rows[::20]]
        roots = assert_matches_brute_force(
            spark, rows, SimilarityConfig(tile_places=32)
        )
        assert all(
            roots[count + doc_id] == roots[doc_id] for doc_id in range(0, count, 20)
        )
    assert row_counts[1] <= 5 * row_counts[0], row_counts


def test_bitmap_filter_has_no_false_negatives_and_prunes_most_pairs_below_threshold():
    rng = np.random.default_rng(2)
    pair_mask = ~np.eye(2, dtype=bool)
    false_positive_flags = []

    def passes_filter(n_common, n_left_only, n_right_only):
        elements = rng.integers(
            2**64, size=n_common + n_left_only + n_right_only, dtype=np.uint64
        )
        sets = elements[: n_common + n_left_only], elements[n_left_only:]
        return may_be_similar(
            list(map(parity_bitmap, sets)),
            np.array(list(map(len, sets))),
            pair_mask,
            75,
        ).tolist()

    for n_different in range(1, 300):
        n_left_only = rng.integers(n_different + 1)
        assert passes_filter(
            3 * n_different, n_left_only, n_different - n_left_only
        ) == [True, True]
        false_positive_flags += passes_filter(700, 150, 150)
    assert np.mean(false_positive_flags) < 0.01


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).count() == 0


def test_connected_components_of_random_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400))]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(collect_sorted_rows(components_df)) == dict.fromkeys(
        path, 0
    ) | dict.fromkeys([500, *range(100, 400)], 100)


def test_connected_components_with_self_loops_duplicate_edges_and_cycle(spark):
    edges = [(1, 1), (3, 3), (3, 2), (2, 3), (5, 6), (6, 7), (7, 5)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (5, 5),
        (6, 5),
        (7, 5),
    ]


def test_sketches_merge_by_elementwise_maximum():
    elements = np.random.default_rng(0).integers(2**64, size=9000, dtype=np.uint64)
    sketch = SetSketch(32)
    merged = np.maximum(
        sketch.registers(elements[:5000]), sketch.registers(elements[3000:])
    )
    assert np.array_equal(merged, sketch.registers(elements))


def test_joint_estimate_maximizes_likelihood_and_has_no_false_negatives():
    rng = np.random.default_rng(1)
    sketch = SetSketch(32)
    estimates = []
    for _ in range(300):
        elements = rng.integers(2**64, size=800, dtype=np.uint64)
        candidate_registers = np.stack(
            [sketch.registers(elements[20:400]), sketch.registers(elements[200:600])]
        )
        estimate = JointEstimate(
            sketch.registers(elements[:320]),
            320,
            candidate_registers,
            np.array([380, 400]),
        )
        assert estimate.may_reach(0.75, 1e-6).tolist() == [True, False]
        for delta in (-0.01, 0.01):
            perturbed_log_likelihood = estimate.log_likelihood(
                estimate.similarity + delta
            )
            assert (
                perturbed_log_likelihood < estimate.log_likelihood(estimate.similarity)
            ).all()
        estimates.append(estimate.similarity)
    np.testing.assert_allclose(np.mean(estimates, axis=0), [0.75, 0.2], atol=0.01)
    assert np.std(estimates, axis=0).max() < 0.04
