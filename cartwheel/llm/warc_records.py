"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

from cartwheel.llm.binary_files import LAST_BYTE

RESPONSE, REVISIT = "response", "revisit"

# Maps record fields to WARC header names. The last header is specific to this library.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "page_id": "Cartwheel-Page-ID",
}

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")


def format_record(record: Mapping[str, Any]) -> bytes:
    """Serialize a record, percent-encoding control characters and spaces in header values."""
    block = record["http_head"] + _BLANK_LINE + (record["payload"] or b"")
    headers = {
        header: _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), str(record[field]))
        for field, header in HEADERS.items()
        if record[field] is not None
    }
    if record["record_type"] == REVISIT:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD
    headers["WARC-Block-Digest"] = _compute_digest(block)
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member so that readers can seek to it."""
    member = zlib.compress(record, level, wbits=31)
    # A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB.
    return (
        member if member.endswith(LAST_BYTE) else member + zlib.compress(b"", wbits=31)
    )


def parse_records(content: bytes) -> Iterator[dict[str, Any]]:
    """Yield responses and revisits from a plain or gzipped file. Raise ValueError if corrupt."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while first_line := stream.readline():
            if first_line.strip():
                record = _parse_record(first_line, stream)
                if record["record_type"] in (RESPONSE, REVISIT):
                    yield record
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"broken compression: {error}") from error


def _parse_record(first_line: bytes, stream: BinaryIO) -> dict[str, Any]:
    if not first_line.startswith(b"WARC/1."):
        raise ValueError(f"a record starts with {first_line[:20]!r}")
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n"):
        if line[:1].isspace() and name:
            headers[name] = (headers[name] + b" " + line.strip()).lstrip()
        else:
            raw_name, _, value = line.partition(b":")
            headers[name := raw_name.lower()] = value.strip()
    length = int(headers.get(b"content-length", -1))
    if length < 0 or len(block := stream.read(length)) != length:
        raise ValueError("a record is cut off")

    values = {
        field: headers.get(header.lower().encode()) for field, header in HEADERS.items()
    }
    record = {
        field: value.decode(errors="replace")
        for field, value in values.items()
        if value
    }
    separator = _END_OF_HTTP_HEAD.search(block) if block.startswith(b"HTTP/") else None
    record["http_head"] = separator and block[: separator.start()]
    if record.setdefault("record_type", None) == RESPONSE:
        record["payload"] = block[separator.end() :] if separator else block
        record["payload_bytes"] = len(record["payload"])
        if "payload_digest" not in record:
            record["payload_digest"] = _compute_digest(record["payload"])
    return record


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
