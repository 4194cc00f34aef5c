"""Synthetic corpora and test helpers. All texts are generated from made-up syllables."""

import random
import re
from itertools import combinations, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelsmith.runtime import create_local_df
from tests.support import read_table

WORDS = [
    "".join(parts)
    for parts in product(
        "bdfgkmnprt", "aeou", "bdfgkmnprt", ["a", "en", "or", "us", "et"]
    )
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label",
    "score",
    "kept",
    "key",
    "range",
    "part",
    "content",
    "text_hash",
    "matches",
    "length",
    "ids",
    "a.b",
)


def random_words(seed, count):
    return random.Random(seed).choices(WORDS, k=count)


def prose(seed, count=120):
    """Generate text with about ten words per sentence and five sentences per line."""
    rng = random.Random(seed)
    sentences = []
    words = random_words(seed, count)
    while words:
        size = rng.randint(5, 15)
        sentences.append(
            " ".join(words[:size]).capitalize() + rng.choice([". "] * 4 + [".\n"])
        )
        words = words[size:]
    return "".join(sentences).strip()


def make_low_quality_text(seed):
    """Generate low-quality text: a navigation menu, all caps, repeated words or repeated lines."""
    words = random_words(seed, 80)
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:8] * 10)),
        (prose(seed, 8) + "\n") * 12,
    )
    return variants[seed % len(variants)]


LONG_TEXT = prose("long", 40_000)

# Null, empty and very long texts, null ids, a duplicate row and an id with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, LONG_TEXT),
    (None, prose("nameless")),
    (None, None),
    (9005, prose("repeated")),
    (9005, prose("repeated")),
    (9006, prose("first of two")),
    (9006, "Ünïcödé 🙂 text\u00a0with\0odd 字 characters"),
]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows, num_partitions=3):
    """Build a repartitioned ``doc_id, text`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(
            num_partitions
        )
    )


def copy_with_flipped_labels(corpus_dir, output_dir, label_col, doc_ids):
    """Copy a corpus directory, flipping the labels of the given documents, and return the new path."""
    labels = read_table(corpus_dir, "labels").to_pylist()
    flipped = [
        row | {label_col: 1 - row[label_col]} if row["doc_id"] in doc_ids else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), output_dir / "labels.parquet")
    pq.write_table(
        read_table(corpus_dir, "documents"),
        output_dir / "documents.parquet",
        row_group_size=700,
    )
    return str(output_dir)


def sort_nulls_first(rows):
    """Return the tuples sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(rows):
    """Map each id to the smallest id in its connected component, comparing all pairs of documents."""
    shingle_sets = [
        (doc_id, get_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if (
            roots[a] != roots[b]
            and (overlap := len(left & right))
            and 7 * overlap >= 3 * (len(left) + len(right))
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots
