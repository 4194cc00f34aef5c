import random
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from panelsmith.llm import jobs, tokens
from panelsmith.llm.token_files import OrcLayout, read_token_files, write_token_files
from panelsmith.llm.tokens import CachingTokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_first,
    get_executed_plan,
    prose,
)
from tests.support import read_table, collect_sorted_rows

# Per-word and full-text encoding could differ on punctuation, combining accents, unusual whitespace and special tokens.
EDGE_CASE_CHARS = [*"aJIHs'.,;:!?-1 \t\n\x0b\x1c\x85 ̌̇́;Σİß字🙂"]
EDGE_CASE_CHARS += ["'re", "<|endoftext|>", "<|ENDOFTEXT|>"]


@cache
def library(name=jobs.TOKENIZER_FILE):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def caching(name=jobs.TOKENIZER_FILE):
    return CachingTokenizer(Path(tokenizer_path(name)).read_text("utf-8"))


def reference_token_ids(text):
    return [
        *library().encode(text or "", add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=5,
    )
)
def test_caching_tokenizer_matches_library_token_ids(name, by_word, texts):
    assert caching(name).by_word == by_word
    actual = [
        ids.tolist() for ids in caching(name).encode(pa.array(texts, pa.string()))
    ]
    assert actual == [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("normalizing", "splitter", "by_word"),
    [
        (
            [normalizers.NFD(), normalizers.Lowercase()],
            pre_tokenizers.Whitespace(),
            True,
        ),
        ([normalizers.Lowercase()], pre_tokenizers.BertPreTokenizer(), True),
        (
            [normalizers.Lowercase(), normalizers.Replace("new york", "nyc")],
            pre_tokenizers.Whitespace(),
            False,
        ),
        ([normalizers.Lowercase()], pre_tokenizers.WhitespaceSplit(), False),
        ([], pre_tokenizers.Whitespace(), False),
    ],
)
def test_per_word_encoding_requires_compatible_normalizer_and_pre_tokenizer(
    normalizing, splitter, by_word
):
    reference = Tokenizer.from_str(library().to_str())
    rng = random.Random(0)
    reference.normalizer, reference.pre_tokenizer = (
        normalizers.Sequence(normalizing),
        splitter,
    )
    texts = [
        "In New York, too.",
        *("".join(rng.choices(EDGE_CASE_CHARS, k=10)) for _ in range(2000)),
    ]
    tokenizer = CachingTokenizer(reference.to_str())
    actual = [ids.tolist() for ids in tokenizer.encode(pa.array(texts))]
    assert tokenizer.by_word == by_word
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_added_token_matched_only_after_normalization_keeps_its_id():
    reference = Tokenizer.from_str(library().to_str())
    text = "In New\n\nYork"
    reference.add_tokens(["new york"])
    actual = CachingTokenizer(reference.to_str()).encode(pa.array([text]))
    assert (
        actual.values.tolist() == reference.encode(text, add_special_tokens=False).ids
    )


def test_alphabetic_added_token_keeps_its_id():
    reference = Tokenizer.from_str(library().to_str())
    reference.add_tokens(["zuzuq"])
    texts = ["zuzuq", "azuzuqa", "One Zuzuq, two", "plain words"]
    actual = [
        ids.tolist()
        for ids in CachingTokenizer(reference.to_str()).encode(pa.array(texts))
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    for text in map(prose, range(5)):
        assert (
            caching().encode(pa.array([text])).values.tolist()
            == reference_token_ids(text)[:-1]
        )


def test_job_indexes_every_document_in_id_order(spark, sample_study):
    documents = read_table(sample_study, "documents").sort_by("doc_id")
    token_ids = [reference_token_ids(text) for text in documents["text"].to_pylist()]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(
            documents["doc_id"].to_pylist(),
            offsets,
            map(len, token_ids),
            map(checksum, token_ids),
        )
    )
    assert collect_sorted_rows(jobs.token_file_index(spark, sample_study)) == expected


def test_edge_case_rows_round_trip(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        jobs.standard_encoder(spark),
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode())),
    )
    token_ids = [reference_token_ids(text) for _, text in sorted_rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        (doc_id for doc_id, _ in sorted_rows), offsets, map(len, token_ids), token_ids
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path))
    ) == sort_nulls_first(expected)


def test_orc_files_are_striped_and_lookups_prune_by_index_and_bloom_filter(
    spark, tmp_path
):
    rows = [(2 * i, prose(i, 60)) for i in range(40_000)]
    layout = OrcLayout(stripe_bytes=200_000)
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        jobs.standard_encoder(spark),
        layout,
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert len(files) > 1 and max(file.nstripes for file in files) > 1
    assert [
        n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == [doc_id for doc_id, _ in rows]

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(30_000) <= 1000
    assert sorted(map(count_scanned_rows, (1001, 30_001, 70_001)))[1] == 0
    lookup_df = read_token_files(spark, str(tmp_path)).where("doc_id = 30000")
    assert "EqualTo(doc_id,30000)" in get_executed_plan(
        lookup_df
    ) and lookup_df.first().ids == reference_token_ids(rows[15_000][1])


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), jobs.standard_encoder(spark)
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
