import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelsmith.llm import jobs, packing
from panelsmith.llm.cutting_stock import plan_slots, solve_relaxation
from panelsmith.llm.packing import assemble_sequences, pack_documents, unpack_sequences
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.llm.test_tokens import checksum, reference_token_ids
from tests.support import read_table, collect_sorted_rows


def assert_packed(pieces, rows, capacity):
    """Assert that each token is packed exactly once, sequences have no gaps and all but the last are at least 98% full."""
    encoded = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(ids), position)
        for doc_id, ids in encoded
        for position in range(len(ids))
    )
    assert (
        Counter(
            (p.doc_id, p.doc_tokens, p.start + i)
            for p in pieces
            for i in range(p.length)
        )
        == expected
    )
    ids_by_document = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    sequences = defaultdict(list)
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids_by_document[piece.doc_id, piece.doc_tokens][piece.start :][
                : piece.length
            ]
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, spans in sequences.items():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and min(lengths) > 0
        )
        assert (
            (0.98 * capacity if sequence_id < len(sequences) - 1 else 1)
            <= sum(lengths)
            <= capacity
        )


def test_job_packs_all_tokens_with_little_padding_and_few_splits(spark, sample_study):
    table = read_table(sample_study, "documents")
    pieces = jobs.packing_plan(spark, sample_study).collect()
    assert_packed(
        pieces, zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 2048
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.02 * len(table)


def test_written_sequences_match_reference_token_ids(spark, tiny_study, tmp_path):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(tiny_study, "documents").to_pylist()
    }
    pieces = jobs.packing_plan(spark, tiny_study, f"{tmp_path}/out").collect()
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert len(expected[piece.sequence_id]) == piece.offset
        expected[piece.sequence_id] += list(
            reference_token_ids(texts[piece.doc_id])[piece.start :][: piece.length]
        )
    padded = {
        sequence_id: ids + [0] * (2048 - len(ids)) * (len(ids).bit_count() > 1)
        for sequence_id, ids in expected.items()
    }
    written = pq.read_table(f"{tmp_path}/out").to_pylist()
    assert {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u2").tolist() for row in written
    } == padded


def test_token_ids_are_not_shuffled_before_sequence_assembly(spark, capsys):
    pack_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), jobs.standard_encoder(spark), 128
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any("ids#" in columns for columns in exchange_inputs)


def test_rejects_token_and_pad_ids_that_overflow_dtype(spark):
    docs_df = make_documents_df(spark, [(1, "two words")])
    encoder = jobs.standard_encoder(spark)
    with pytest.raises(ValueError, match="do not fit"):
        pack_documents(docs_df, encoder, id_type=np.dtype("u1"))
    with pytest.raises(Exception, match="too large for the type"):
        assemble_sequences(
            pack_documents(docs_df, encoder, 8, id_type=np.dtype("<u2")),
            8,
            pad_id=1 << 16,
        ).collect()


def test_edge_case_rows_pack_independently_of_partitioning_and_assemble_into_sequences(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "LOT_PIECES", 16)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, prose(doc_id, 28 if doc_id % 3 else doc_id))
            for doc_id in range(90)
        ),
    ]
    packed_df, multi_partition_df = (
        pack_documents(
            make_documents_df(spark, rows, n), jobs.standard_encoder(spark), 128
        )
        for n in (1, 5)
    )
    pieces = packed_df.collect()
    assert_packed(pieces, rows, 128)
    assert all(
        piece.ids_crc32 == checksum(np.frombuffer(piece.ids, "<u4")) for piece in pieces
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(multi_partition_df)
    assert collect_sorted_rows(
        unpack_sequences(assemble_sequences(packed_df, 128))
    ) == collect_sorted_rows(packed_df)
    assert any(piece.start % 128 for piece in pieces)
    expected = np.full((max(piece.sequence_id for piece in pieces) + 1, 128), 7, "<u4")
    for piece in pieces:
        expected[piece.sequence_id, piece.offset :][: piece.length] = np.frombuffer(
            piece.ids, "<u4"
        )
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, 128, pad_id=7), "sequence_id", "ids"
    )
    assert b"".join(ids for _, ids in sequences) == expected.tobytes()


def test_pads_sequence_unless_length_is_power_of_two(spark):
    pieces = [(0, 0, [1, 2, 3]), (0, 3, [4]), (1, 0, [5, 6, 7]), (2, 0, [8])]
    rows = [
        (sequence_id, offset, 0, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    pieces_df = pieces_df.selectExpr("*", "0L AS start", "length AS doc_tokens")
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, 8), "sequence_id", "ids"
    )
    expected = [[1, 2, 3, 4], [5, 6, 7, 0, 0, 0, 0, 0], [8]]
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences] == expected


def test_empty_input_returns_no_rows(spark):
    assert jobs.packed_sequences(make_documents_df(spark, [])).count() == 0


def test_lp_relaxation_reaches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211.0, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert (
        pattern_counts.sum() == pytest.approx(452.25, rel=2e-3)
        and (patterns @ sizes <= 100).all()
    )
    np.testing.assert_allclose(pattern_counts @ patterns, demand, atol=1e-3)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 30), max_size=20),
    st.integers(0, 10),
)
def test_planned_slots_do_not_overlap_for_any_histogram(counts, max_padding):
    histogram = np.array([counts.get(length, 0) for length in range(51)])
    occupancy = Counter()
    ranks = Counter()
    for slot in plan_slots(histogram, max_padding):
        for i, rank in enumerate(range(slot.first_rank, slot.end_rank)):
            position = (
                slot.origin
                + i // slot.copies * slot.stride
                + i % slot.copies * slot.length
            )
            assert slot.runs_over(50) or position % 50 + slot.length <= 50
            occupancy.update(range(position, position + slot.length))
            ranks[slot.length, rank] += 1
    assert ranks == Counter(
        (length, rank) for length in counts for rank in range(counts[length])
    )
    assert set(occupancy.values()) <= {1}
    assert all(
        n_tokens >= 50 - max_padding
        for n_tokens in np.bincount([position // 50 for position in occupancy] or [0])[
            :-1
        ]
    )


def test_slot_plan_size_is_bounded_for_large_corpus():
    histogram = (1e9 * np.exp(-np.arange(2049) / 700)).astype(np.int64) * (
        np.arange(2049) > 0
    )
    slots = plan_slots(histogram, 40)
    assert (
        len(slots) < 20_000
        and sum(slot.end_rank - slot.first_rank for slot in slots) == histogram.sum()
    )
    assert (
        sum(slot.end_rank - slot.first_rank for slot in slots if slot.stride != 2048)
        < 0.01 * histogram.sum()
    )
