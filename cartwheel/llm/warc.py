"""Write and read WARC archives with deduplicated payloads, and resolve revisit records."""

import math
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    conv,
    count,
    isnull,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    translate,
    when,
    zeroifnull,
)

from cartwheel.llm import tasks
from cartwheel.llm.binary_files import read_files, write_files
from cartwheel.llm.tasks import Batches, Output
from cartwheel.llm.warc_records import (
    HEADERS,
    RESPONSE,
    REVISIT,
    compress_record,
    format_record,
    parse_records,
)
from cartwheel.operators.joins import lookup
from cartwheel.session import get_task_count

_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_UNKNOWN_URL = "about:blank"
_PLAIN_HEAD = b"HTTP/1.1 200 OK"
_HTML_HEAD = _PLAIN_HEAD + b"\r\nContent-Type: text/html; charset=utf-8"
_HEADER_BYTES = 500
_RECORDS_PER_BATCH = 256


def pages_to_captures(pages: DataFrame, date: str = _UNKNOWN_DATE) -> DataFrame:
    """Convert (page_id, url, html) to `write_archives` input. Null html gives an empty payload."""
    return pages.select(
        "page_id",
        "url",
        lit(date).alias("date"),
        lit(_HTML_HEAD).alias("http_head"),
        tasks.to_utf8_bytes("html").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    gzip_level: int = 1,
) -> None:
    """Write (page_id, url, date, http_head, payload) to a new folder of `.warc.gz` files.

    Payloads of at least `min_payload_bytes` are deduplicated by SHA-1 digest: the capture with the
    largest page_id becomes a response, and the others become revisits that refer to it. Only
    headers are shuffled by digest, after map-side aggregation. Every record gets new WARC headers,
    and each file holds up to roughly `archive_bytes` of records. To deduplicate existing archives,
    pass `resolve_revisits(read_archives(...))` with unresolved revisits filtered out.

    Payloads may be of any length, and a null payload is treated as empty. A null or empty url
    defaults to about:blank, a null date to the Unix epoch, and a null http_head to a bare status
    line. A null page_id sorts lowest, and ties are broken by record id. Rows with the same page_id,
    url, date and payload are written once. Other columns are ignored, and empty input produces a
    folder with no records.
    """
    records = _with_record_id_and_digest(captures)
    mean_size = zeroifnull(avg("payload_bytes")) + _HEADER_BYTES
    headers = tasks.write_snapshot(
        records.drop("http_head", "payload"), mean_size=mean_size
    )
    eligible = headers.rows.filter(col("payload_bytes") >= min_payload_bytes)
    originals = eligible.groupBy("payload_digest").agg(
        F.max(struct("page_id", "record_id", "url", "date")).alias("original"),
        count("*").alias("captures"),
    )
    revisits = (
        lookup(eligible, originals.filter(col("captures") > 1), ["payload_digest"])
        .filter(col("record_id") != col("original.record_id"))
        .select(
            "record_id",
            col("original.record_id").alias("original_id"),
            col("original.url").alias("original_url"),
            col("original.date").alias("original_date"),
        )
    )

    is_response = isnull("original_id")
    classified = (
        records.repartition(get_task_count(captures.sparkSession), "record_id")
        .join(revisits.distinct(), "record_id", "left")
        .withColumn("record_type", when(is_response, RESPONSE).otherwise(REVISIT))
        .withColumn("payload", when(is_response, col("payload")))
        .sortWithinPartitions("record_id")
    )
    members = tasks.map_batches(
        classified, partial(_encode_gzip_members, level=gzip_level), "content binary"
    )
    records_per_file = math.ceil(archive_bytes / headers.measures["mean_size"])
    write_files(members, folder, ".warc.gz", records_per_file)


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records, as stored, from a folder's `.warc` and `.warc.gz` files.

    Returns record_type, record_id, date, url, payload_digest (with its algorithm prefix),
    original_id, original_url, original_date, page_id, http_head, payload_bytes and payload. The
    last two are null for revisits. A task holds one compressed file, which must be under 2 GB, and
    decompresses it record by record. A corrupt file fails the job with an error naming the file.
    """
    column_types = dict.fromkeys(HEADERS, "string") | {
        "http_head": "binary",
        "payload_bytes": "long",
    }
    column_types |= {"payload": "binary"} if with_payloads else {}
    records = tasks.map_batches(
        read_files(spark, folder, "*.{warc,warc.gz}"),
        partial(_parse_archive_batches, fields=list(column_types)),
        ", ".join(map(" ".join, column_types.items())),
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from `read_archives` to the response with the same payload digest.

    The revisit inherits that response's payload_bytes, its payload if payloads were read, and its
    page_id as the new column `refers_to`. If several responses match, the one with the largest
    page_id is used. Unmatched revisits are kept, with nulls in those columns.
    """
    records = tasks.write_snapshot(records).rows
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.filter(col("record_type") == RESPONSE)
    originals = responses.groupBy("payload_digest").agg(
        F.max(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
            "original"
        )
    )
    revisits = records.filter(col("record_type") == REVISIT).drop(*payload_cols)
    resolved = lookup(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(
        resolved.select(*revisits.columns, "original.*"), allowMissingColumns=True
    )


def _with_record_id_and_digest(captures: DataFrame) -> DataFrame:
    payload = tasks.to_utf8_bytes("payload")
    records = captures.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit(_UNKNOWN_URL)).alias("url"),
        coalesce("date", lit(_UNKNOWN_DATE)).alias("date"),
        coalesce("http_head", lit(_PLAIN_HEAD)).alias("http_head"),
        payload.alias("payload"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("sha1"),
    )
    # Use a name-based UUID so record ids are deterministic across retries.
    record_id = regexp_replace(
        F.sha1(to_json(struct("page_id", "url", "date", "sha1"))),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )
    digest = concat(lit("sha1:"), _hex_to_base32(col("sha1")))
    return records.withColumns({"record_id": record_id, "payload_digest": digest}).drop(
        "sha1"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, ten digits (eight characters) at a time."""
    groups = [
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _encode_gzip_members(batches: Batches, level: int) -> Output:
    previous_id = None
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            members = []
            for record in batch.slice(start, _RECORDS_PER_BATCH).to_pylist():
                if record["record_id"] != previous_id:
                    members.append(compress_record(format_record(record), level))
                previous_id = record["record_id"]
            yield {"content": members}


def _parse_archive_batches(batches: Batches, fields: list[str]) -> Output:
    for batch in batches:
        for file, content in zip(batch["file"], batch["content"]):
            rows = (
                tuple(map(record.get, fields))
                for record in parse_records(content.as_py())
            )
            try:
                while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield tasks.columns(chunk, *fields)
            except ValueError as error:
                raise ValueError(
                    f"{file} is not a readable web archive: {error}"
                ) from error
