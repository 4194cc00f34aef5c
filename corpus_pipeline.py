"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a SparkSession, the previous stage's output and the corpus directory. All stages but the last are
filters: they return a subset of the input rows with all columns unchanged, and empty input gives empty output. Very
long texts are evaluated without truncation. Once the quality model and the benchmark seeds have been learned from the
corpus, each decision depends only on the row's own text, so those two stages filter within each partition instead of
joining the results back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.cli import run_command
from panelsmith.llm.corpus import (
    drop_flagged,
    filter_by_verdicts,
    read_corpus_table,
    unique_column_name,
)
from panelsmith.llm.decontamination import with_benchmark_matches
from panelsmith.llm.exact_duplicates import exact_duplicate_groups
from panelsmith.llm.jobs import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    packed_sequences,
    toxicity_labels,
    trusted_documents,
)
from panelsmith.llm.lexicon_learning import learn_lexicon
from panelsmith.llm.near_duplicates import near_duplicate_classes
from panelsmith.llm.quality import with_quality_scores
from panelsmith.llm.secret_scan import scan_secrets
from panelsmith.llm.stage_tables import StageTables
from panelsmith.llm.toxicity import score_toxicity
from panelsmith.runtime import make_scratch_path
from panelsmith.sources.tables import get_table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier rejects, including null texts and texts with no words.

    Duplicate rows are kept or dropped together.
    """
    score_col = unique_column_name(docs, "score")
    scored_df = with_quality_scores(docs, trusted_documents(spark, sf_dir), score_col)
    return scored_df.where(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, even when ids are null or entire rows are duplicated."""
    return filter_by_verdicts(docs, exact_duplicate_groups(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Rows with no id or no words are not clustered."""
    return filter_by_verdicts(docs, near_duplicate_classes(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of id. Null and empty texts are kept."""
    matches_col = unique_column_name(docs, "matches")
    matches_df = with_benchmark_matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), matches_col
    )
    return matches_df.where(F.size(matches_col) == 0).drop(matches_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row with toxic text, regardless of id. Null and empty texts are kept.

    The lexicon is learned from all labelled documents in ``sf_dir``, including those that earlier stages dropped.
    """
    lexicon = learn_lexicon(
        read_corpus_table(spark, sf_dir, "documents"), toxicity_labels(spark, sf_dir)
    )
    return drop_flagged(
        docs,
        partial(score_toxicity, lexicon=lexicon),
        F.col("score") >= TOXICITY_THRESHOLD,
    )


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains any kind of secret, regardless of id. Null and empty texts are kept."""
    return drop_flagged(docs, scan_secrets, F.size("spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into padded 2,048-token sequences, one per row. A null text yields only the EOS token."""
    return packed_sequences(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]

# The last stage has a distinct name so that sequences packed without the safety filters are never reused as its output.
SAFE_STAGES = [
    *STAGES[:-1],
    ("toxicity", drop_toxic),
    ("secrets", drop_secrets),
    ("safe_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None, safe: bool = False
) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the padded sequences.

    Each stage's output is written to ``<output_dir>/<stage>.parquet``, by default under ``spark.checkpoint.dir``,
    and read back by the next stage. Rerunning with the same ``output_dir`` skips completed stages, or raises if the
    input files have changed. With ``safe``, toxic texts and texts containing secrets are also dropped.
    """
    input_paths = [
        get_table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    stage_tables = StageTables(
        spark, output_dir or make_scratch_path(spark, "corpus-pipeline"), input_paths
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in SAFE_STAGES if safe else STAGES:
        docs = stage_tables.table(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_command("corpus_pipeline", {"run": run}, None)
