"""Tests for WARC archives and the capture index. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelsmith.llm import jobs
from panelsmith.llm.capture_index import parse_capture_index, index_captures, url_key
from panelsmith.llm.run_merging import MergeConfig, loser_tree_merge, merge_sort_lines
from panelsmith.llm.warc import ArchiveConfig, read_archives, write_archives
from panelsmith.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    sort_nulls_first,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import read_table, collect_sorted_rows

NOON = datetime(2024, 3, 31, 12, tzinfo=UTC)

EDGE_CASE_PAGES = [
    (1, "http://a.example/", None, None),
    (2, None, "", NOON),
    (
        3,
        "http://a.example/x y\r\nWARC-Type: request",
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0",
        NOON,
    ),
    (5, "http://a.example/é", "Ünïcödé 🙂", NOON + timedelta(microseconds=7)),
    (5, "http://a.example/é", "Ünïcödé 🙂", NOON + timedelta(microseconds=7)),
    (None, "", "Ünïcödé 🙂", NOON),
    (7, "http://b.example/later", LONG_TEXT, NOON + timedelta(microseconds=1)),
    (7, "http://b.example/sooner", LONG_TEXT, NOON),
    (8, "http://b.example/huge", "x" * (17 << 20), NOON),
]


def make_pages_df(spark, rows, num_partitions=3):
    df = create_local_df(
        spark, rows, "page_id long, url string, html string, captured_at timestamp"
    )
    conflicting_columns = dict.fromkeys(
        ("payload", "capture", "first", "date", "volume"), F.lit("clash")
    )
    return with_conflicting_columns(df.repartition(num_partitions)).withColumns(
        conflicting_columns
    )


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_reference_records(archive_dir):
    """Yield each record's headers and content block using stdlib gzip, independently of the code under test."""
    for path in archive_dir.rglob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                yield headers, archive.read(int(headers["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        write_archives(make_pages_df(spark, EDGE_CASE_PAGES), f"{tmp_path}/out")
        records = read_archives(spark, f"{tmp_path}/out").toArrow().to_pylist()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    payloads = {record["record_id"]: record["payload"] for record in records}
    restored_pages = [
        (
            row["page_id"],
            payloads[row["refers_to_record"] or row["record_id"]].decode(),
            row["captured_at"],
        )
        for row in records
    ]
    epoch = datetime.fromtimestamp(0, UTC)
    assert sort_nulls_first(restored_pages) == sort_nulls_first(
        (page_id, html or "", captured_at or epoch)
        for page_id, _, html, captured_at in EDGE_CASE_PAGES
    )
    for record, (_, html, _) in zip(records, restored_pages):
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(html.encode()),
            compute_payload_digest(html),
        )
        assert record["intact"] or record["record_type"] == "revisit"
    revisits = [
        (row["page_id"], row["url"], row["refers_to"])
        for row in records
        if row["record_type"] == "revisit"
    ]
    assert sort_nulls_first(revisits) == [
        (None, "about:blank", 5),
        (2, "about:blank", 1),
        (7, "http://b.example/later", 7),
    ]
    written_headers = [
        headers for headers, _ in read_reference_records(tmp_path / "out")
    ]
    assert (
        len(written_headers) == len(EDGE_CASE_PAGES)
        and len({headers["WARC-Record-ID"] for headers in written_headers})
        == len(written_headers) - 1
    )
    assert "http://a.example/x%20y%0D%0AWARC-Type:%20request" in {
        headers["WARC-Target-URI"] for headers in written_headers
    }


def test_deduplicates_repeated_payloads_unless_below_min_revisit_bytes(
    spark, tmp_path, join_route
):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            ("a popular page", "tiny", prose(n // 6))[n % 3],
            NOON,
        )
        for n in range(300)
    ]
    write_archives(
        make_pages_df(spark, rows),
        f"{tmp_path}/out",
        ArchiveConfig(min_revisit_bytes=5, archive_bytes=8_000),
    )
    first_id_by_html = {html: page_id for page_id, _, html, _ in reversed(rows)}
    expected = [
        (
            n,
            (
                None
                if html == "tiny" or first_id_by_html[html] == n
                else first_id_by_html[html]
            ),
        )
        for n, _, html, _ in rows
    ]
    assert (
        collect_sorted_rows(
            read_archives(spark, f"{tmp_path}/out"), "page_id", "refers_to"
        )
        == expected
    )
    assert (
        sum(
            block.endswith(b"a popular page")
            for _, block in read_reference_records(tmp_path / "out")
        )
        == 1
    )
    file_sizes = [path.stat().st_size for path in (tmp_path / "out").rglob("*.warc.gz")]
    assert len(file_sizes) > 9 and max(file_sizes) < 9_500
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_reads_third_party_archives_and_reports_corrupt_files_by_name(spark, tmp_path):
    def make_record(record_type, block, *extra_headers):
        header_lines = [
            "WARC/1.0",
            f"warc-type: {record_type}",
            "WARC-Date: 2020-01-02T03:04:05Z",
            f"content-length:{len(block)}",
        ]
        return "\r\n".join([*header_lines, *extra_headers, "", block, "", ""]).encode()

    response_headers = (
        "Content-Type:\r\n application/http",
        "WARC-Target-URI: <http://a.example/>",
        "WARC-Payload-Digest: sha1:NO",
    )
    content = make_record("warcinfo", "software: none") + make_record(
        "response", "HTTP/1.1 200 OK\r\n\r\nbody", *response_headers
    )
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(content))
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "archive", "url", "payload", "intact") == [
        (name, *fields)
        for name in ("plain.warc", "whole.warc.gz")
        for fields in (
            (None, b"software: none", None),
            ("http://a.example/", b"body", False),
        )
    ]
    assert collect_sorted_rows(
        parse_capture_index(index_captures(records_df)), "capture_no", "changed"
    ) == [(1, None), (2, False)]
    for name, corrupt_content in {
        "cut": gzip.compress(content)[:-9],
        "longer": content.replace(b"body", b"bodies"),
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.warc").write_bytes(corrupt_content)
        with pytest.raises(Exception, match=f"{name}.warc is damaged"):
            read_archives(spark, f"{tmp_path}/{name}").collect()


@given(
    st.lists(
        st.lists(st.text("ab🙂\uffff", max_size=3), max_size=9), min_size=1, max_size=11
    )
)
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


@pytest.mark.parametrize(("fan_in", "passes"), [(256, 1), (3, 3)])
def test_merge_sort_produces_global_order_in_one_or_more_passes(spark, fan_in, passes):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("ab🙂\uffff", k=rng.randint(0, 7))) for _ in range(3000)
    ]
    lines_df = create_local_df(spark, zip(lines), "line string").repartition(11)
    merged_df = merge_sort_lines(
        lines_df, MergeConfig(shard_lines=200, fan_in=fan_in, block_characters=20)
    )
    assert get_executed_plan(merged_df).count("Exchange") == passes
    shards, actual_lines = zip(*merged_df.collect())
    assert (
        list(actual_lines) == sorted(lines)
        and list(shards) == sorted(shards)
        and len(set(shards)) > 10
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user:pw@WWW2.Example.org.:443/A/b?z=1&b=2#top": "org,example)/a/b?b=2&z=1",
        "http://m.example.org:443": "org,example,m:443)/",
        "http://example.org?": "org,example)/",
        "http://10.0.0.1/a b": "10.0.0.1)/a%20b",
        "http://[::1]:8080/": "[::1]:8080)/",
        "about:blank": "about:blank",
        "#": "-",
        None: "-",
    }
    urls_df = create_local_df(spark, zip(expected_keys), "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_capture_history_of_hot_url_continues_across_shards(spark, tmp_path):
    rng = random.Random(1)
    hosts = ["hot" if n % 2 else f"{rng.choice('az')}{n % 40}" for n in range(600)]
    minutes = rng.sample(range(10**6), len(hosts))
    rows = [
        (
            n,
            f"http://{host}.example/#{n}",
            rng.choice("ab"),
            NOON + timedelta(minutes=minute),
        )
        for n, (host, minute) in enumerate(zip(hosts, minutes))
    ]
    write_archives(make_pages_df(spark, rows, 5), f"{tmp_path}/out")
    records_df = read_archives(spark, f"{tmp_path}/out").withColumns(
        dict.fromkeys(("line", "run", "shard"), F.lit(0))
    )
    index_df = index_captures(records_df, MergeConfig(shard_lines=50))
    expected = []
    for host, captures in groupby(
        sorted(zip(hosts, minutes, rows)), lambda capture: capture[0]
    ):
        previous_html = None
        for capture_no, (_, _, (page_id, _, html, captured_at)) in enumerate(
            captures, start=1
        ):
            expected.append(
                (
                    len(expected) + 1,
                    f"example,{host})/",
                    captured_at,
                    capture_no,
                    previous_html and html != previous_html,
                    page_id,
                )
            )
            previous_html = html
    assert [
        tuple(row.values())[:6]
        for row in parse_capture_index(index_df).toArrow().to_pylist()
    ] == expected
    assert max(count for _, count in index_df.groupBy("shard").count().collect()) < 100


def test_job_archives_every_page_and_index_offsets_point_to_records(
    spark, tiny_study, tmp_path
):
    rows = sorted(
        read_table(tiny_study, "pages").to_pylist(), key=lambda row: -row["page_id"]
    )
    first_id_by_html = {row["html"]: row["page_id"] for row in rows}
    expected = [
        (page_id, len(html.encode()), compute_payload_digest(html))
        + (
            ("response", None)
            if first_id_by_html[html] == page_id
            else ("revisit", first_id_by_html[html])
        )
        for page_id, html in ((row["page_id"], row["html"]) for row in rows)
    ]
    actual_df = jobs.archived_captures(spark, tiny_study, str(tmp_path))
    assert collect_sorted_rows(actual_df, *actual_df.columns[:5]) == sort_nulls_first(
        expected
    )
    lines = [
        line
        for path in sorted(tmp_path.glob("index/part-*"))
        for line in path.read_text().splitlines()
    ]
    assert lines == sorted(lines) and len(lines) == len(rows)
    for entry in (json.loads(line.split(" ", 2)[2]) for line in lines):
        gzip_member = (tmp_path / "archives" / entry["archive"]).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        assert f"\r\nPage-ID: {entry['page_id']}\r\n".encode() in gzip.decompress(
            gzip_member
        )


def test_empty_input_yields_no_captures_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
    assert (
        parse_capture_index(
            index_captures(read_archives(spark, f"{tmp_path}/out"))
        ).collect()
        == []
    )
    with pytest.raises(OSError, match="Could not move"):
        write_archives(make_pages_df(spark, EDGE_CASE_PAGES[:1]), f"{tmp_path}/out")
