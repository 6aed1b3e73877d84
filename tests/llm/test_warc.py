"""Tests for lossless WARC round trips and capture assembly using other crawlers' linking conventions. All pages are synthetic."""

import gzip
import hashlib
import io
import re
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest

from terrapanel.llm import skew, warc
from terrapanel.llm.queries import archive_pages, load_reference_sql
from terrapanel.llm.warc_format import compress_record, read_archive, split_records
from terrapanel.sources.folders import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    write_rows,
)
from tests.support import assert_same_rows, list_data_files, run_sql, write_files

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/WARC/1."
    * 2
)


def record(record_type: str, record_id: str, block: bytes = b"", **links: str) -> bytes:
    link_headers = {
        f"WARC-{name.replace('_', '-')}": f"<{target_id}>"
        for name, target_id in links.items()
    }
    return compress_record(
        {"WARC-Type": record_type, "WARC-Record-ID": f"<{record_id}>"} | link_headers,
        block,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_job_matches_sql_and_python_references_on_edge_case_pages(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    htmls = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD, "a" * 99, "é" * 50] * 2 + [
        "hot " * 30
    ] * 300
    urls = [None, "", "https://example.org/a b\r\nWARC-Type: é#top", "WARC/1.1"]
    pages_df = make_df(
        spark,
        ((50 - n, urls[n % 4], html) for n, html in enumerate(htmls)),
        PAGE_SCHEMA,
    )
    input_dir = write_rows(tmp_path, "pages", with_conflicting_columns(pages_df))
    captures = archive_pages(spark, input_dir).toArrow()
    assert_same_rows(captures, run_sql(load_reference_sql("page_captures"), input_dir))

    payloads = {50 - n: (html or "").encode() for n, html in enumerate(htmls)}
    for page_id, size, digest, record_type, refers_to in (
        row.values() for row in captures.to_pylist()
    ):
        original_id = min(
            other_id for other_id in payloads if payloads[other_id] == payloads[page_id]
        )
        assert (size, digest) == (
            len(payloads[page_id]),
            hashlib.sha256(payloads[page_id]).hexdigest(),
        )
        assert (record_type, refers_to) == (
            ("revisit", original_id)
            if size >= 100 and original_id < page_id
            else ("response", None)
        )


def test_job_matches_reference_sql_on_realistic_pages(spark, medium_dir):
    assert_same_rows(
        archive_pages(spark, medium_dir),
        run_sql(load_reference_sql("page_captures"), medium_dir),
    )


def test_records_are_valid_gzip_members_and_revisits_have_no_payload(spark, out_dir):
    html = "<p>é</p>" * 20
    pages_df = make_df(
        spark,
        [(2, "https://example.org/b?q#top", html), (1, "https://example.org/a", html)],
        PAGE_SCHEMA,
    )
    warc.write_archives(pages_df.coalesce(1), out_dir, datetime(2025, 1, 6, tzinfo=UTC))
    (path,) = list_data_files(out_dir)
    data, records = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        header, block = re.fullmatch(
            rb"WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n",
            decompressor.decompress(data),
            re.S,
        ).groups()
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
        assert decompressor.eof and int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Date"] == "2025-01-06T00:00:00Z"
        records.append(fields | {"block": block})
        data = decompressor.unused_data
    revisit, request, metadata, response, _, _ = records
    assert (
        path.name.endswith(".warc.gz")
        and len({rec["WARC-Record-ID"] for rec in records}) == 6
    )
    assert response["block"] == revisit["block"] + html.encode()
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert (
        revisit["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(html.encode()).hexdigest()}"
    )
    assert (
        request["WARC-Concurrent-To"]
        == metadata["WARC-Concurrent-To"]
        == revisit["WARC-Record-ID"]
    )
    assert request["block"] == b"GET /b?q HTTP/1.1\r\nHost: example.org\r\n\r\n"


def test_round_trip_handles_large_page_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (1, "u", "x" * 17_000_000),
        (None, "u", "y" * 100),
        (2, "u", "y" * 100),
        (2, "u", "y" * 100),
    ]
    result_df = archive_pages(
        spark, write_rows(tmp_path, "pages", make_df(spark, rows, PAGE_SCHEMA))
    ).drop("payload_digest")
    expected = [
        (None, 100, "revisit", 2),
        (1, 17_000_000, "response", None),
        (2, 100, "response", None),
    ]
    assert result_df.orderBy("page_id").collect() == expected


def test_captures_are_joined_across_files_regardless_of_link_direction(spark, tmp_path):
    first = (
        record("warcinfo", "info")
        + record("response", "a", bytes(range(256)))
        + record("request", "b-request")
    )
    first += record("metadata", "a-2", concurrent_to="a") + record(
        "request", "stray", concurrent_to="absent"
    )
    second = record("request", "a-request", concurrent_to="a") + record(
        "metadata", "a-1", concurrent_to="a"
    )
    second += record("revisit", "b", concurrent_to="b-request", refers_to="a")
    second += record("metadata", "b-1", concurrent_to="b-request") + record(
        "metadata", "log", concurrent_to="info"
    )
    second += record("revisit", "c", concurrent_to="info", refers_to="absent")
    second += record("response", "d", concurrent_to="info")
    (tmp_path / "first.warc.gz").write_bytes(first * 2)
    (tmp_path / "second.warc").write_bytes(gzip.decompress(second))

    captures_df = warc.assemble_captures(
        materialize(warc.read_records(spark, str(tmp_path)))
    )
    columns = (
        "record_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
        "original.payload_bytes",
    )
    assert sorted(map(tuple, captures_df.select(*columns).collect())) == [
        ("<a>", bytes(range(256)), ["<a-request>"], ["<a-1>", "<a-2>"], None),
        ("<b>", b"", ["<b-request>"], ["<b-1>"], 256),
        ("<c>", b"", [], [], None),
        ("<d>", b"", [], [], None),
    ]


@pytest.mark.parametrize("part_size", [1, 7, 10_000])
def test_reader_reports_corrupt_records_and_continues(part_size):
    # Deliberately corrupted: garbage bytes, a record without Content-Length, and a truncated record.
    valid_record = gzip.decompress(record("response", "a", WARC_LIKE_PAYLOAD.encode()))
    data = (
        valid_record
        + b"junk"
        + valid_record
        + b"WARC/1.0\r\nWARC-Type: request\r\n\r\n"
        + valid_record
        + valid_record[:-20]
    )
    records = list(
        split_records(
            data[start : start + part_size] for start in range(0, len(data), part_size)
        )
    )
    assert [block.decode() if fields else None for fields, block in records] == [
        WARC_LIKE_PAYLOAD,
        None,
    ] * 3


def make_numbered_records(count: int) -> list[bytes]:
    return [
        record("resource", str(i), f"<p>{i}</p>".encode() * 9) for i in range(count)
    ]


def test_reads_all_intact_records_from_corrupt_archive(spark, tmp_path):
    # Record 2 of each archive is deliberately corrupted in a different way.
    members = make_numbered_records(103)
    before = b"".join(members[:2])
    member = members[2]
    after = b"".join(members[3:])
    archives = {
        "cut.warc.gz": before + after + member[:-20],
        "torn.warc.gz": before + member[:40] + after,
        "flipped.warc.gz": before
        + member[:30]
        + bytes([member[30] ^ 1])
        + member[31:]
        + after,
        "checksum.warc.gz": before + member[:-8] + bytes(8) + after,
    }
    for length in (5, 1_000, 10**6, 10**30):
        corrupt_member = gzip.compress(
            re.sub(rb"Length: \d+", b"Length: %d" % length, gzip.decompress(member))
        )
        archives[f"{length}.warc.gz"] = before + corrupt_member + after
        archives[f"{length}.warc"] = gzip.decompress(before + corrupt_member + after)
        archives[f"_one-member-{length}.warc.gz"] = gzip.compress(
            archives[f"{length}.warc"]
        )

    records = warc.read_records(spark, write_files(tmp_path, archives)).collect()
    expected = sorted(["damaged", *(f"<{i}>" for i in range(103) if i != 2)])
    for name in archives:
        assert (
            sorted(
                row.record_id or row.record_type
                for row in records
                if row.archive == name
            )
            == expected
        ), name


def test_single_byte_corruption_affects_at_most_one_record():
    first, second, third = make_numbered_records(3)
    intact = list(read_archive(io.BytesIO(first + second + third), is_compressed=True))
    for offset in range(len(second)):
        corrupt_member = (
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :]
        )
        records = list(
            read_archive(io.BytesIO(first + corrupt_member + third), is_compressed=True)
        )
        assert records == intact or (
            records[::2] == intact[::2] and records[1][0] is None
        )


def test_invalid_content_length_does_not_buffer_rest_of_file():
    valid_record = gzip.decompress(record("resource", "a", bytes(100_000)))
    file = io.BytesIO(
        b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n"
        + b"junk" * 5_000_000
        + valid_record * 300
    )
    tracemalloc.start()
    try:
        assert (
            sum(
                fields is not None
                for fields, _ in read_archive(file, is_compressed=False)
            )
            == 300
        )
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        archive_pages(
            spark, write_rows(tmp_path, "pages", make_df(spark, [], PAGE_SCHEMA))
        ).collect()
        == []
    )
