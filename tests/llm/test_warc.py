"""Tests for WARC round trips, the on-disk format, and externally produced archives."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import isnotnull, isnull

from cartwheel.llm import warc
from cartwheel.llm.warc_records import compress_record, parse_records
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, df_from_tuples

# Synthetic pages, some of which contain embedded WARC syntax.
BODIES = [
    None,
    "",
    "<p>é 🎁\0</p>",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    "x" * 900_000,
]
URLS = [None, "", "http://a.test/é x\r\nWARC-Type: revisit", "http://a.test/"]


def make_captures_df(spark, rows):
    pages_df = df_from_tuples(spark, rows, "page_id long, url string, html string")
    return warc.pages_to_captures(with_conflicting_columns(pages_df))


def compute_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_external_record(
    record_type: str, host: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n http://{host}.test/\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("min_bytes", [0, 20])
def test_round_trip_deduplicates_payloads_and_restores_all_pages(
    spark, tmp_path, min_bytes
):
    bodies = (
        BODIES * 3
        + [f"page {n}" for n in range(40)]
        + ["a page that is everywhere"] * 200
    )
    rows = [(n, URLS[n % 4], body) for n, body in enumerate(bodies)] + [
        (None, None, "")
    ]
    latest_page_ids = {(body or "").encode(): n for n, body in enumerate(bodies)}
    expected = []
    for page_id, _, body in rows:
        payload = (body or "").encode()
        is_revisit = len(payload) >= min_bytes and page_id != latest_page_ids[payload]
        type_and_ref = (
            ("revisit", latest_page_ids[payload]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, payload, len(payload), compute_digest(payload), *type_and_ref)
        )

    archive_dir = str(tmp_path / "crawl")
    warc.write_archives(
        make_captures_df(spark, rows + rows[10:20]), archive_dir, min_bytes
    )
    stored_df = warc.read_archives(spark, archive_dir)
    columns = [
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_same_rows(warc.resolve_revisits(stored_df).select(columns), expected)

    records_by_id = {row.record_id: row for row in stored_df.collect()}
    for row in records_by_id.values():
        if row.record_type == "revisit":
            assert row.payload is None
            assert records_by_id[row.original_id].payload_digest == row.payload_digest
    member_count = 0
    for file in Path(archive_dir).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            member_count = member_count + 1
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
    assert member_count == len(records_by_id) == len(rows)


def test_external_archives_are_resolved_and_deduplicated(spark, tmp_path):
    http_head = b"HTTP/1.0 404 Not Found\r\n\r\n"
    first_archive = make_external_record("warcinfo", "info", b"software: none")
    first_archive += make_external_record("response", "a", http_head + b"same")
    second_archive = make_external_record("response", "b", http_head + b"same")
    for host, payload in (("c", b"same"), ("orphan", b"lost")):
        digest_header = f"WARC-Payload-Digest: {compute_digest(payload)}\r\n"
        second_archive += make_external_record(
            "revisit", host, http_head, digest_header
        )
    (tmp_path / "first.warc").write_bytes(first_archive)
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(second_archive))

    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(resolved_df.filter(isnull("payload")).select("url")) == [
        ("http://orphan.test/",)
    ]
    warc.write_archives(
        resolved_df.filter(isnotnull("payload")), str(tmp_path / "lean")
    )
    deduplicated_df = warc.read_archives(spark, str(tmp_path / "lean"))
    assert_same_rows(
        deduplicated_df.select("record_type", "http_head", "payload"),
        [("response", http_head.strip(), b"same")]
        + [("revisit", http_head.strip(), None)] * 2,
    )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("response", "a", b"0123456789")[:-9]
    )
    with pytest.raises(PythonException, match="cut.warc is not a readable web archive"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_record_over_16_mib_compresses_with_required_trailing_null_byte():
    gzip_member = compress_record(
        make_external_record("response", "a", bytes(17 << 20)), level=1
    )
    assert gzip_member.endswith(b"\0")
    assert [record["payload_bytes"] for record in parse_records(gzip_member)] == [
        17 << 20
    ]


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "crawl")
    warc.write_archives(make_captures_df(spark, []), archive_dir)
    assert (
        collect_sorted_rows(
            warc.resolve_revisits(warc.read_archives(spark, archive_dir))
        )
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(make_captures_df(spark, []), archive_dir)
