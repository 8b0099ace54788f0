"""Cross-document line deduplication using a pair of Bloom filters."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    collect_set,
    count_distinct,
    flatten,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from cartwheel.llm import tasks
from cartwheel.llm.arrays import mix64, lengths_to_offsets, assign_hash_buckets, unpack
from cartwheel.llm.routing import Route
from cartwheel.llm.tasks import Batches, Output
from cartwheel.operators.joins import lookup

_DOCUMENT_KEYS = ["doc_id", "version"]
_CANDIDATE_SCHEMA = "doc_id long, version long, key binary, lines array<int>"
_SLICE_BYTES = 4 << 20
_LINES_PER_SHARD = 2_000_000
_HASHES_PER_STEP = 1_024
# 16 bits per key and four probes give a false positive rate of about 1 in 200 for unique lines.
_KEYS_PER_CELL = 4
_PROBES = 4


class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes that stores all bits of a key in one 64-bit cell.

    It can hold the concatenated filters of several shards, each starting at its own offset.
    """

    def __init__(self, cells: np.ndarray, offsets: np.ndarray) -> None:
        self.cells, self.offsets = cells, offsets

    @classmethod
    def sized_for(cls, num_keys: int) -> "BloomFilter":
        num_cells = num_keys // _KEYS_PER_CELL + 1
        return cls(
            np.zeros(num_cells, np.uint64), lengths_to_offsets(np.array([num_cells]))
        )

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.cells, *self._bits(hashes))

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        cell_indices, masks = self._bits(hashes)
        return self.cells[cell_indices] & masks == masks

    def _bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard_ids = assign_hash_buckets(hashes, len(self.offsets) - 1)
        rehashed = mix64(hashes)
        starts = self.offsets[shard_ids]
        ends = self.offsets[shard_ids + 1]
        probe_masks = [
            np.uint64(1) << (rehashed >> 6 * probe & 63) for probe in range(_PROBES)
        ]
        return starts + assign_hash_buckets(
            rehashed, ends - starts
        ), np.bitwise_or.reduce(probe_masks)


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 1,
    keep_first: bool = True,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove lines whose key occurs in at least `min_documents` documents from (doc_id, text) rows.

    A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. Lines with keys
    shorter than `min_length` code points are always kept. With `keep_first`, each key's first
    occurrence in the document with the smallest id is also kept.

    One Bloom filter tracks hashes already seen, and a second tracks those seen more than once.
    Only lines that match the second filter are shuffled, and they are counted by full key, so the
    result is exact. The filters are sharded by hash and scale with the corpus. The second is
    broadcast if its measured size fits `max_broadcast_bytes`; otherwise the hashes are shuffled to
    its shards.

    Returns doc_id, text (the remaining lines), n_lines and n_dropped for each row. Null and empty
    texts count as one empty line, and texts and lines may be of any length. Rows with a null id are
    dropped; rows with the same id count as one document, and each is cleaned. Other columns are
    ignored. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError(
            "A line is repeated only if it occurs in at least two documents."
        )
    texts = tasks.with_version(tasks.select_texts(docs))
    candidates = tasks.write_snapshot(
        _find_candidate_lines(texts, min_length, max_broadcast_bytes)
    ).rows

    position = struct("doc_id", array_min("lines").alias("line"))
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(
            count_distinct("doc_id").alias("documents"), F.min(position).alias("first")
        )
        .filter(col("documents") >= min_documents)
    )
    should_keep_first = lit(keep_first) & (position == col("first"))
    lines_to_drop = array_remove(
        "lines", when(should_keep_first, col("first.line")).otherwise(-1)
    )
    dropped_lines = (
        lookup(candidates, duplicate_keys, ["key"])
        .groupBy(*_DOCUMENT_KEYS)
        .agg(flatten(collect_set(lines_to_drop)).alias("dropped"))
    )
    cleaned = tasks.map_batches(
        texts.join(dropped_lines, _DOCUMENT_KEYS, "left"),
        _remove_dropped_lines,
        "doc_id long, text binary, n_lines long, n_dropped long",
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _find_candidate_lines(
    texts: DataFrame, min_length: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return one row per document and line key that may also occur in another document."""
    # Few distinct lines are short enough to break this estimate, and tasks deduplicate them locally.
    num_shards = tasks.choose_bucket_count(
        texts, tasks.total_bytes(texts) // 16, _LINES_PER_SHARD
    )
    route = Route.to("shard", num_shards, "hashes", "is_repeat")
    emit_hashes = partial(_emit_line_hashes, min_length=min_length, route=route)
    line_hashes = route.deliver(tasks.map_batches(texts, emit_hashes, route.schema))
    filters = tasks.write_snapshot(
        tasks.map_groups(
            line_hashes, ["shard"], _build_duplicate_filter, "shard long, cells binary"
        ),
        size=zeroifnull(F.sum(octet_length("cells"))),
    )
    if filters.measures["size"] > max_broadcast_bytes:
        return _find_candidate_lines_by_shard(
            texts, filters.rows, min_length, num_shards
        )

    cells_by_shard = dict(filters.rows.collect())
    cells = pa.array(
        [cells_by_shard.get(shard, bytes(8)) for shard in range(num_shards)]
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter(*unpack(cells, np.uint64))
    )
    return tasks.map_batches(
        texts,
        partial(_probe_duplicate_filter, min_length=min_length, twice=broadcast_filter),
        _CANDIDATE_SCHEMA,
    )


def _find_candidate_lines_by_shard(
    texts: DataFrame, filters: DataFrame, min_length: int, num_shards: int
) -> DataFrame:
    route = Route.to("shard", num_shards, "hashes", "ids")

    def emit_probes(batches: Batches) -> Output:
        for _, keyed_lines, hashes in _iter_keyed_lines(batches, min_length):
            ids = np.array([row[0] for row in keyed_lines], np.int64)
            yield route.send(
                assign_hash_buckets(hashes, num_shards), hashes=hashes, ids=ids
            )

    def probe_shard(probes: pa.Table, shard: pa.Table) -> Output:
        hashes = unpack(probes["hashes"], np.uint64)[0]
        ids = unpack(probes["ids"], "<i8")[0]
        is_match = BloomFilter(*unpack(shard["cells"], np.uint64)).might_hold(hashes)
        yield {"doc_id": ids[is_match], "hash": hashes[is_match].view(np.int64)}

    def select_matched_lines(batches: Batches) -> Output:
        for batch, keyed_lines, hashes in _iter_keyed_lines(batches, min_length):
            yield _select_candidates(
                keyed_lines, np.isin(hashes.view(np.int64), batch["held"].flatten())
            )

    probes = route.deliver(tasks.map_batches(texts, emit_probes, route.schema))
    matches = tasks.map_cogroups(
        probes, filters, "shard", probe_shard, "doc_id long, hash long"
    )
    matches_by_doc = matches.groupBy("doc_id").agg(collect_set("hash").alias("held"))
    return tasks.map_batches(
        texts.join(matches_by_doc, "doc_id"), select_matched_lines, _CANDIDATE_SCHEMA
    )


def _iter_keyed_lines(
    batches: Batches, min_length: int
) -> Iterator[tuple[pa.RecordBatch, list[tuple], np.ndarray]]:
    """Yield each batch slice with its (doc_id, version, key, line numbers) rows and key hashes."""
    for batch in tasks.slice_batches(batches, _SLICE_BYTES):
        keyed_lines = []
        for doc_id, version, text in tasks.iter_tuples(batch, *_DOCUMENT_KEYS, "text"):
            line_numbers_by_key = defaultdict(list)
            for line_number, line in enumerate(text.lower().split(b"\n")):
                line_numbers_by_key[line.strip()].append(line_number)
            keyed_lines += [
                (doc_id, version, key, line_numbers)
                for key, line_numbers in line_numbers_by_key.items()
                if len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ]
        yield batch, keyed_lines, np.array(
            [xxhash.xxh3_64_intdigest(row[2]) for row in keyed_lines], np.uint64
        )


def _emit_line_hashes(batches: Batches, min_length: int, route: Route) -> Output:
    """Emit each slice's distinct hashes and duplicate flags, a sparse form of its two filters."""
    for _, _, hashes in _iter_keyed_lines(batches, min_length):
        distinct, counts = np.unique(hashes, return_counts=True)
        yield route.send(
            assign_hash_buckets(distinct, route.addresses),
            hashes=distinct,
            is_repeat=counts > 1,
        )


def _build_duplicate_filter(sightings: pa.Table) -> Output:
    hashes = unpack(sightings["hashes"], np.uint64)[0]
    duplicates = [hashes[unpack(sightings["is_repeat"], bool)[0]]]
    seen_filter = BloomFilter.sized_for(len(hashes))
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        chunk_hashes, counts = np.unique(
            hashes[start : start + _HASHES_PER_STEP], return_counts=True
        )
        duplicates.append(
            chunk_hashes[(counts > 1) | seen_filter.might_hold(chunk_hashes)]
        )
        seen_filter.add(chunk_hashes)
    duplicates = np.unique(np.concatenate(duplicates))
    duplicate_filter = BloomFilter.sized_for(len(duplicates))
    duplicate_filter.add(duplicates)
    yield {
        "shard": [sightings["shard"][0].as_py()],
        "cells": [duplicate_filter.cells.tobytes()],
    }


def _probe_duplicate_filter(
    batches: Batches, min_length: int, twice: Broadcast
) -> Output:
    for _, keyed_lines, hashes in _iter_keyed_lines(batches, min_length):
        yield _select_candidates(keyed_lines, twice.value.might_hold(hashes))


def _select_candidates(keyed_lines: list[tuple], is_candidate: np.ndarray) -> dict:
    return tasks.columns(
        compress(keyed_lines, is_candidate), *_DOCUMENT_KEYS, "key", "lines"
    )


def _remove_dropped_lines(batches: Batches) -> Output:
    for batch in tasks.slice_batches(batches, _SLICE_BYTES):
        cleaned = []
        for doc_id, text, dropped in tasks.iter_tuples(
            batch, "doc_id", "text", "dropped"
        ):
            lines, dropped = text.split(b"\n"), set(dropped or ())
            remaining_lines = (
                line
                for line_number, line in enumerate(lines)
                if line_number not in dropped
            )
            cleaned.append(
                (doc_id, b"\n".join(remaining_lines), len(lines), len(dropped))
            )
        yield tasks.columns(cleaned, "doc_id", "text", "n_lines", "n_dropped")
