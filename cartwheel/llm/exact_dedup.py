"""Exact deduplication: partition by length and hash, then compare full texts in Patricia tries."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cartwheel.llm import tasks
from cartwheel.llm.patricia import PatriciaTrie
from cartwheel.llm.selection import row_as_struct
from cartwheel.llm.tasks import Batches, Output
from cartwheel.operators.joins import lookup
from cartwheel.operators.ranking import first_per_group
from cartwheel.session import get_task_count

# An entry is pending (has `text`), references another entry (`leader`), or is resolved (`keep_id`).
_ENTRY_SCHEMA = "ids array<long>, rows long, text binary, text_sha256 string, leader long, keep_id long"
_ENTRY_FIELDS = [field.split()[0] for field in _ENTRY_SCHEMA.split(", ")]

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTI_SPACE_PATTERN = re.compile(b"  +")
_BATCH_BYTES = 4 << 20


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = 64 << 20) -> DataFrame:
    """Group (doc_id, text) rows whose texts match after collapsing whitespace runs to one space.

    Each task first deduplicates map-side in a trie, so even a text that makes up a third of the
    corpus is shuffled only about once per task. Texts are then bucketed by length and hash
    (`owner`) and compared byte for byte in one trie per bucket. A trie that exceeds `trie_bytes`
    spills subtrees to the shared directory, to be resolved in later rounds.

    Returns for every row: doc_id, keep_id (the group's smallest id), group_size, kept and
    text_sha256 (of the normalised text). Null text is treated as empty, and texts are never
    truncated. Rows with a null id are dropped; rows with duplicate ids are each counted and
    returned. Other columns are ignored, and empty input gives empty output.
    """
    texts = tasks.select_texts(docs)
    pending_bytes = tasks.total_bytes(texts)
    # Sort so that leader selection is deterministic across task retries.
    ordered = texts.sortWithinPartitions("doc_id", "text")
    pending = tasks.map_batches(
        ordered, partial(_deduplicate_partition, trie_bytes=trie_bytes), _ENTRY_SCHEMA
    )

    round_results = []
    num_tasks = get_task_count(docs.sparkSession)
    while pending_bytes is not None:
        # Each task processes its buckets sequentially. Use enough for each trie to fit in memory.
        num_buckets = (
            2 * pending_bytes // (num_tasks * max(trie_bytes, _BATCH_BYTES)) + 1
        )
        keys = octet_length("text"), xxhash64("text", "leader", lit(len(round_results)))
        partitioned = (
            pending.withColumn("owner", pmod(xxhash64(*keys), lit(num_buckets)))
            .repartition(num_tasks, *keys)
            .sortWithinPartitions("owner")
        )
        snapshot = tasks.write_snapshot(
            tasks.map_batches(
                partitioned,
                partial(_merge_partial_groups, trie_bytes=trie_bytes),
                _ENTRY_SCHEMA,
            ),
            spilled=F.sum(octet_length("text")),
        )
        round_results.append(snapshot.rows.filter(isnotnull("text_sha256")))
        pending = snapshot.rows.filter(isnotnull("text"))
        pending_bytes = snapshot.measures["spilled"]

    entries = reduce(DataFrame.union, round_results).withColumn(
        "doc_id", explode("ids")
    )
    result_cols = ["keep_id", col("rows").alias("group_size"), "text_sha256"]
    resolved = entries.filter(isnotnull("keep_id")).select("doc_id", *result_cols)
    local_duplicates = lookup(
        entries.filter(isnotnull("leader")).select("doc_id", "leader", "text_sha256"),
        resolved.withColumnRenamed("doc_id", "leader").distinct(),
        ["leader", "text_sha256"],
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return resolved.unionByName(local_duplicates.drop("leader")).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, per group found by `find_exact_duplicates`.

    Keeps the row with the smallest id, breaking ties by the greatest text. Rows with the same id
    but different texts are deduplicated separately, so no text is lost. Rows with a null id are
    dropped, and empty input gives empty output.
    """
    dedup_results = find_exact_duplicates(docs)
    by_id = dedup_results.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), (count("*") > 1).alias("is_shared")
    )
    # Most rows are kept, so the excluded ids are the smaller join side. Materialise them so that
    # Spark knows their size and can broadcast them.
    excluded_ids = tasks.write_snapshot(
        by_id.filter(~col("kept") | col("is_shared")), shared=count_if("is_shared")
    )
    rows = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), row_as_struct(docs)
    )
    deduped = rows.join(excluded_ids.rows, "doc_id", "left_anti").select("row")
    if excluded_ids.measures["shared"]:
        shared_id_rows = rows.join(
            excluded_ids.rows.filter("is_shared"), "doc_id", "left_semi"
        )
        deduped = deduped.union(
            _deduplicate_by_digest(shared_id_rows, dedup_results.filter("kept"))
        )
    return deduped.select("row.*")


def _deduplicate_by_digest(rows: DataFrame, kept_keys: DataFrame) -> DataFrame:
    """Deduplicate (doc_id, row) records to one `row` per id and text digest in `kept_keys`."""

    @arrow_udf("string")
    def hash_texts(texts: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(_normalise_whitespace(text.as_py())).hexdigest()
            for text in texts
        ]
        return pa.array(digests, pa.string())

    keys = ["doc_id", "text_sha256"]
    hashed = rows.withColumn("text_sha256", hash_texts(tasks.to_utf8_bytes("row.text")))
    deduped = first_per_group(hashed, keys, [desc("row.text")])
    return deduped.join(kept_keys, keys, "left_semi").select("row")


def _normalise_whitespace(text: bytes) -> bytes:
    text = text.translate(_WHITESPACE_TO_SPACE)
    return _MULTI_SPACE_PATTERN.sub(b" ", text) if b"  " in text else text


def _deduplicate_partition(batches: Batches, trie_bytes: int) -> Output:
    trie = PatriciaTrie()
    for batch in tasks.slice_batches(batches, _BATCH_BYTES):
        for doc_id, text in tasks.iter_tuples(batch, "doc_id", "text"):
            trie.insert(_normalise_whitespace(text), [doc_id], 1)
            if trie.weight > trie_bytes:
                yield from _batch_entries(_emit_partial_groups(trie))
                trie = PatriciaTrie()
    yield from _batch_entries(_emit_partial_groups(trie))


def _emit_partial_groups(trie: PatriciaTrie) -> Iterator[dict]:
    for text, terminal in trie.items():
        leader_id, *duplicate_ids = sorted(terminal.ids)
        yield {"ids": [leader_id], "rows": terminal.rows, "text": text}
        if duplicate_ids:
            digest = hashlib.sha256(text).hexdigest()
            yield {"ids": duplicate_ids, "leader": leader_id, "text_sha256": digest}


def _merge_partial_groups(batches: Batches, trie_bytes: int) -> Output:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for _, bucket_entries in groupby(entries, itemgetter("owner")):
        yield from _batch_entries(_merge_or_spill_entries(bucket_entries, trie_bytes))


def _merge_or_spill_entries(entries: Iterable[dict], trie_bytes: int) -> Iterator[dict]:
    trie = PatriciaTrie()
    for entry in entries:
        if entry["text"] is None or not trie.insert(
            entry["text"], entry["ids"], entry["rows"]
        ):
            yield entry
        elif trie.weight > trie_bytes:
            for text, terminal in trie.spill():
                yield {"ids": terminal.ids, "rows": terminal.rows, "text": text}
    for text, terminal in trie.items():
        yield {
            "ids": terminal.ids,
            "rows": terminal.rows,
            "keep_id": terminal.smallest_id,
            "text_sha256": hashlib.sha256(text).hexdigest(),
        }


def _batch_entries(entries: Iterable[dict]) -> Output:
    batch, estimated_bytes = [], 0
    for entry in entries:
        batch.append(tuple(map(entry.get, _ENTRY_FIELDS)))
        estimated_bytes += len(entry.get("text") or b"") + 100 * len(entry["ids"])
        if estimated_bytes > _BATCH_BYTES:
            yield tasks.columns(batch, *_ENTRY_FIELDS)
            batch, estimated_bytes = [], 0
    yield tasks.columns(batch, *_ENTRY_FIELDS)
