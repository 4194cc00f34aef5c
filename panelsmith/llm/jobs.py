"""Corpus jobs: each runs one operator with production settings, given a Spark session and a corpus directory."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.expressions import typed_literal
from panelsmith.llm.capture_index import parse_capture_index, index_captures
from panelsmith.llm.chat import render_conversations
from panelsmith.llm.corpus import consistent_labels, read_corpus_table
from panelsmith.llm.decontamination import find_benchmark_passages
from panelsmith.llm.exact_duplicates import exact_duplicate_groups
from panelsmith.llm.joins import skew_aware_join
from panelsmith.llm.lexicon_learning import learn_lexicon
from panelsmith.llm.near_duplicates import near_duplicate_classes
from panelsmith.llm.packing import assemble_sequences, pack_documents, unpack_sequences
from panelsmith.llm.periodic_runs import collapse_periodic_runs
from panelsmith.llm.public_suffixes import COMMON_SUFFIXES, read_suffix_rules
from panelsmith.llm.quality import classify_quality
from panelsmith.llm.secret_scan import PATTERNS, scan_secrets
from panelsmith.llm.token_files import read_token_files, write_token_files
from panelsmith.llm.tokens import ID_TYPE, Encoder, tokenizer_path
from panelsmith.llm.toxicity import score_toxicity
from panelsmith.llm.url_filter import ReputationConfig, UrlRule, classify_urls
from panelsmith.llm.warc import read_archives, write_archives
from panelsmith.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    is_finite_vector,
    whiten,
)
from panelsmith.llm.words import RaggedArray
from panelsmith.runtime import materialize, make_scratch_path
from panelsmith.sources.filesystem import literal_glob

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
EMBEDDING_QUANTIZATION_STEPS = 256

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon trained on ``labels.toxic``, holding out a third of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    scores = score_toxicity(
        documents,
        learn_lexicon(
            documents, _read_training_labels(spark, data_dir, "toxic", held_out)
        ),
    )
    return scores.select(*_prediction_columns(held_out, TOXICITY_THRESHOLD), "terms")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the trusted documents and the unlabelled corpus."""
    _, scores = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        trusted_documents(spark, data_dir),
    )
    return scores.select(*_prediction_columns(_is_quality_holdout(), QUALITY_THRESHOLD))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those spans, and all secret spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping snapshots and duplicates of other conversations."""
    return render_conversations(read_corpus_table(spark, data_dir, "conversations"))


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids as ORC, then read back each document's offset, token count and checksum."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        rows = RaggedArray.from_lengths(
            ids.flatten().to_numpy().view(ID_TYPE), ids.value_lengths().to_numpy()
        )
        return pa.array(map(zlib.crc32, rows), pa.int64())

    path = output_dir or make_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, standard_encoder(spark)
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, suffix_file: str | None = None
) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to host reputation when no rule matches.

    A page is marked bad if its path ends in the id of a document labelled toxic or low quality.
    ``suffix_file`` is an optional file in Public Suffix List format that replaces ``COMMON_SUFFIXES``.
    """
    suffixes = read_suffix_rules(spark, suffix_file) if suffix_file else COMMON_SUFFIXES
    url_doc_id = F.regexp_extract(
        "url", r"^[^?#]*[^/?#]/([0-9]+)(?:/|\.html?)?(?:[?#]|\z)", 1
    )
    pages = (
        read_corpus_table(spark, data_dir, "pages")
        .select("page_id", "url", url_doc_id.alias("number"))
        .fillna("")
    )
    labels = read_corpus_table(spark, data_dir, "labels").groupBy(
        F.col("doc_id").cast("string").alias("number")
    )
    labels = labels.agg(
        F.max(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias("bad")
    )
    label_lookup = materialize(
        pages.groupBy("number").count().join(labels, "number", "left")
    )
    return classify_urls(
        skew_aware_join(pages, label_lookup, ["number"], "count"),
        URL_RULES,
        ReputationConfig(public_suffixes=suffixes),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as padded 2,048-token sequences, then read back each chunk's position and checksum."""
    path = output_dir or make_scratch_path(spark, "sequences")
    sequences = packed_sequences(read_corpus_table(spark, data_dir, "documents"))
    sequences.write.option("parquet.block.size", 32 << 20).parquet(
        path, compression="zstd"
    )
    return unpack_sequences(spark.read.parquet(literal_glob(path))).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.75."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best-matching passage."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("matches", 0)
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        *(
            best_match[field].alias(field)
            for field in ("item_id", "start_word", "end_word")
        ),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, marking the longest in each group as kept."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of the runs and the collapsed text."""
    return summarize_runs(read_corpus_table(spark, data_dir, "documents"))


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC ``archives`` with a CDXJ ``index``, and return every capture in index order.

    Capture times come from the ``captured_at`` column if present; otherwise all pages get the same timestamp.
    """
    base_path = output_dir or make_scratch_path(spark, "web-archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    timestamped_pages = (
        pages
        if "captured_at" in pages.columns
        else pages.withColumn("captured_at", F.lit(None))
    )
    write_archives(timestamped_pages, f"{base_path}/archives")
    index = index_captures(
        read_archives(spark, f"{base_path}/archives", with_payloads=False)
    )
    index.select("line").write.text(f"{base_path}/index")
    return parse_capture_index(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "position",
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Return the leading whitened components of every finite embedding, one row each, with validation metrics.

    Values are quantized by rounding down to steps of 1/256, and the model is fitted on the ``n`` distinct vectors.
    ``deviation`` is a vector's exact squared distance from their mean, in quantization steps and scaled by n squared,
    or null if it overflows a long. ``explained`` is the component's explained variance ratio, and ``identity_error``
    measures how far the covariance of the returned components is from the identity matrix.
    """
    finite_df = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite_vector(F.col("embedding"))
    )
    quantized = F.transform(
        "embedding", lambda x: F.floor(EMBEDDING_QUANTIZATION_STEPS * x.cast("double"))
    )
    quantized_df = finite_df.select("vec_id", quantized.alias("embedding"))
    model = fit_whitening(quantized_df, n_components, distinct=True)
    enriched_df = quantized_df.withColumns(
        {
            "deviation": _whitening_deviation(model),
            "key": F.md5(F.col("embedding").cast("string")),
        }
    )
    whitened_df = whiten(enriched_df, model, keep=["vec_id", "deviation", "key"])
    return whitened_df.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        typed_literal(model.explained.tolist(), "array<double>")[F.col("pos")].alias(
            "explained"
        ),
        F.lit(identity_error(whitened_df.dropDuplicates(["key"])))
        .cast("double")
        .alias("identity_error"),
    )


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Build the :func:`repetition_report` output for any DataFrame of documents."""
    top_run = F.col("most_repeated")
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapse_periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(top_run[field].alias(field) for field in ("start", "length", "period")),
        F.call_function("div", 1000 * top_run["length"], top_run["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids labelled good in ``labels.quality``, excluding the held-out fifth. No negatives are returned."""
    return consistent_labels(
        _read_training_labels(spark, data_dir, "quality", _is_quality_holdout())
    ).where("label = 1")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``labels.toxic`` as ``label``, excluding the held-out third."""
    return _read_training_labels(spark, data_dir, "toxic", _fold(3) == 1)


def standard_encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)


def packed_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into padded 2,048-token sequences, using the narrowest id type that fits the vocabulary."""
    encoder = standard_encoder(documents.sparkSession)
    return assemble_sequences(
        pack_documents(documents, encoder, id_type=encoder.narrowest_id_type())
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _fold(5) == 0


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col(name).alias("label"))
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _whitening_deviation(model: WhiteningModel) -> Column:
    def scaled_diff(value: Column, total: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(value, F.lit(model.n_rows)), total.try_cast("long")
        )

    diffs = F.zip_with(
        "embedding", typed_literal(model.sums.tolist(), "array<double>"), scaled_diff
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
