"""Remove passages that occur in earlier documents, using relative Lempel-Ziv parsing."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import compress, count
from operator import ne

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set

from cartwheel.llm import tasks
from cartwheel.llm.arrays import (
    find_first_occurrences,
    mix64,
    concat_ranges,
    assign_hash_buckets,
    unpack,
)
from cartwheel.llm.routing import Route
from cartwheel.llm.tasks import Batches, Output
from cartwheel.llm.words import Words
from cartwheel.operators.joins import lookup

_PAIR_COLUMNS = ["doc_id", "block", "reference_id", "reference_block"]
_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20


class ReferenceBlock:
    """A word sequence indexed by sliding window, used as the reference for factorising others."""

    def __init__(self, words: Sequence[bytes], min_words: int) -> None:
        self._words, self._min_words = words, min_words
        self._starts = defaultdict(list)
        for start, window in enumerate(self._windows(words)):
            self._starts[window].append(start)

    def duplicate_spans(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the [start, end) spans of `words` covered by factors of at least `min_words` words.

        Parsing is greedy: each factor is the longest match in the block, and words that do not
        start a long enough match are literals. A greedy boundary can split another long match, so
        windows that cross the boundary are also looked up, and parsing resumes at the first hit.
        """
        end = 0
        for start, ref_starts in enumerate(map(self._starts.get, self._windows(words))):
            if ref_starts and start + self._min_words > end:
                end = start + max(
                    self._match_length(words[start:], ref_start)
                    for ref_start in ref_starts
                )
                yield start, end
                if end == len(words):
                    return

    def _windows(self, words: Sequence[bytes]) -> Iterator[tuple[bytes, ...]]:
        return zip(*(words[shift:] for shift in range(self._min_words)))

    def _match_length(self, words: Sequence[bytes], ref_start: int) -> int:
        ref_words = self._words[ref_start:]
        return next(
            compress(count(), map(ne, words, ref_words)),
            min(len(words), len(ref_words)),
        )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_words: int = 256
) -> DataFrame:
    """Remove from each (doc_id, text) every `min_words`-word passage found under a smaller doc_id.

    Documents are split into blocks of `block_words` sliding windows. Blocks overlap so that every
    window is fully contained in one. Any block can be a reference for later documents, but only
    produces a long factor if it shares a window with them. An index of all window hashes therefore
    maps each block to earlier blocks that together contain all its repeated windows, and the block
    is factorised against those by exact word comparison. A passage shared by many documents is
    indexed only once per slice of a task's input.

    Returns one row per input row: doc_id, text (the remaining words, joined by spaces), n_words,
    n_removed and spans (the removed [start, end) word index ranges). Windows are matched against
    the original input, and repeats within a document are kept. Null and empty texts have no words,
    and long texts are not truncated. Rows with a null doc_id are dropped, and rows that share a
    doc_id are not matched against each other. Other columns are ignored. Empty input produces empty
    output.
    """
    if min_words < 1 or block_words < 1:
        raise ValueError("min_words and block_words must be positive.")
    texts = tasks.with_version(tasks.select_texts(docs))
    pairs = tasks.write_snapshot(_find_block_pairs(texts, min_words, block_words)).rows
    blocks = tasks.write_snapshot(
        _extract_paired_blocks(texts, pairs, min_words, block_words)
    ).rows

    references = blocks.drop("version").toDF(
        "reference_id", "reference_block", "reference"
    )
    paired_blocks = lookup(
        pairs.join(blocks, ["doc_id", "block"]),
        references,
        ["reference_id", "reference_block"],
    )
    factors = tasks.map_batches(
        paired_blocks,
        partial(_factorize_blocks, min_words=min_words, block_words=block_words),
        "doc_id long, version long, start long, end long",
    )
    factors_by_doc = factors.groupBy("doc_id", "version").agg(
        collect_set(array("start", "end")).alias("factors")
    )
    cleaned = tasks.map_batches(
        texts.join(
            tasks.write_snapshot(factors_by_doc).rows, ["doc_id", "version"], "left"
        ),
        _remove_matched_spans,
        "doc_id long, text binary, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>",
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _find_block_pairs(texts: DataFrame, min_words: int, block_words: int) -> DataFrame:
    """Return the distinct (block, earlier reference block) pairs to factorise.

    A pair is emitted by every bucket that contains one of its shared windows, so pairs stay packed
    until they are deduplicated in the bucket assigned to the later block.
    """
    num_buckets = tasks.choose_bucket_count(
        texts, tasks.total_bytes(texts), _TEXT_BYTES_PER_BUCKET
    )
    index_route = Route.to("bucket", num_buckets, "hashes", "ids", "blocks", "pairs")
    pair_route = Route.to("bucket", num_buckets, "pairs")
    # Sort so that the first occurrence in a slice is the earliest and is stable across retries.
    entries = tasks.map_batches(
        texts.sortWithinPartitions("doc_id", "version"),
        partial(
            _index_slices,
            min_words=min_words,
            block_words=block_words,
            route=index_route,
        ),
        index_route.schema,
    )
    find_pairs = partial(_find_pairs_in_bucket, route=pair_route)
    packed_pairs = tasks.map_groups(
        index_route.deliver(entries), ["bucket"], find_pairs, pair_route.schema
    )
    return tasks.map_groups(
        pair_route.deliver(packed_pairs),
        ["bucket"],
        lambda bucket: [
            dict(zip(_PAIR_COLUMNS, _deduplicate_rows(_unpack_pairs(bucket)).T))
        ],
        ", ".join(f"{name} long" for name in _PAIR_COLUMNS),
    )


def _index_slices(
    batches: Batches, min_words: int, block_words: int, route: Route
) -> Output:
    """Per slice, emit index entries for each window's first document and pairs for later ones."""
    for batch in tasks.slice_batches(batches, _SLICE_BYTES):
        hashes, window_counts = Words.of(batch["text"]).windows(min_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts)
        blocks = (concat_ranges(0, window_counts) // block_words).astype(np.int32)
        first_indices, group_ids = find_first_occurrences(hashes)
        yield _route_pairs(
            _pair_with_first_occurrence(doc_ids, blocks, first_indices[group_ids]),
            route,
        )

        selected = np.flatnonzero(doc_ids == doc_ids[first_indices][group_ids])
        selected = selected[
            find_first_occurrences(group_ids[selected] << 32 | blocks[selected])[0]
        ]
        entries = {
            "hashes": hashes[selected],
            "ids": doc_ids[selected],
            "blocks": blocks[selected],
        }
        yield route.send(
            assign_hash_buckets(hashes[selected], route.addresses), **entries
        )


def _find_pairs_in_bucket(bucket: pa.Table, route: Route) -> Output:
    entries = bucket.select(["hashes", "ids", "blocks"]).drop_null()
    group_ids = pd.factorize(unpack(entries["hashes"], np.uint64)[0])[0]
    doc_ids = unpack(entries["ids"], np.int64)[0]
    blocks = unpack(entries["blocks"], np.int32)[0]
    duplicates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    duplicates = duplicates[np.lexsort((blocks[duplicates], doc_ids[duplicates]))]
    first_indices, group_ids = find_first_occurrences(group_ids[duplicates])
    pairs = _pair_with_first_occurrence(
        doc_ids[duplicates], blocks[duplicates], first_indices[group_ids]
    )
    yield _route_pairs(np.concatenate([pairs, _unpack_pairs(bucket)]), route)


def _pair_with_first_occurrence(
    doc_ids: np.ndarray, blocks: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Return a block pair for each window whose first occurrence is in another document."""
    duplicates = np.flatnonzero(doc_ids != doc_ids[first_indices])
    references = first_indices[duplicates]
    return np.column_stack(
        [
            doc_ids[duplicates],
            blocks[duplicates],
            doc_ids[references],
            blocks[references],
        ]
    )


def _route_pairs(pairs: np.ndarray, route: Route) -> dict:
    pairs = _deduplicate_rows(pairs)
    bucket_ids = assign_hash_buckets(
        mix64(pairs[:, 0] + (pairs[:, 1] << 40)), route.addresses
    )
    return route.send(bucket_ids, pairs=pairs)


def _unpack_pairs(bucket: pa.Table) -> np.ndarray:
    return unpack(bucket["pairs"].drop_null(), np.int64)[0].reshape(
        -1, len(_PAIR_COLUMNS)
    )


def _deduplicate_rows(rows: np.ndarray) -> np.ndarray:
    return rows[~pd.DataFrame(rows).duplicated().to_numpy()]


def _extract_paired_blocks(
    texts: DataFrame, pairs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Extract the text of every block that appears on either side of a pair."""

    def extract_blocks(batches: Batches) -> Output:
        for batch in tasks.slice_batches(batches, _SLICE_BYTES):
            blocks = []
            for doc_id, version, text, block_ids in tasks.iter_tuples(
                batch, *column_names[:2], "text", "wanted"
            ):
                words = text.split()
                for block in block_ids:
                    words_in_block = words[
                        block * block_words : (block + 1) * block_words + min_words - 1
                    ]
                    blocks.append((doc_id, version, block, b" ".join(words_in_block)))
            yield tasks.columns(blocks, *column_names)

    column_names = ["doc_id", "version", "block", "text"]
    block_keys = pairs.select("doc_id", "block").union(
        pairs.select("reference_id", "reference_block")
    )
    blocks_by_doc = block_keys.groupBy("doc_id").agg(
        collect_set("block").alias("wanted")
    )
    schema = "doc_id long, version long, block int, text binary"
    return tasks.map_batches(
        texts.join(blocks_by_doc, "doc_id"), extract_blocks, schema
    )


def _factorize_blocks(batches: Batches, min_words: int, block_words: int) -> Output:
    get_reference_block = lru_cache(maxsize=64)(
        lambda text: ReferenceBlock(text.split(), min_words)
    )
    for batch in tasks.slice_batches(batches, _SLICE_BYTES):
        rows = tasks.iter_tuples(
            batch, "doc_id", "version", "block", "text", "reference"
        )
        factors = (
            (doc_id, version, block * block_words + start, block * block_words + end)
            for doc_id, version, block, text, reference in rows
            for start, end in get_reference_block(reference).duplicate_spans(
                text.split()
            )
        )
        yield tasks.columns(factors, "doc_id", "version", "start", "end")


def _remove_matched_spans(batches: Batches) -> Output:
    for batch in tasks.slice_batches(batches, _SLICE_BYTES):
        cleaned = []
        for doc_id, text, factors in tasks.iter_tuples(
            batch, "doc_id", "text", "factors"
        ):
            words = text.split()
            spans = _merge_spans(factors or ())
            word_count = len(words)
            for start, end in reversed(spans):
                del words[start:end]
            cleaned.append(
                (doc_id, b" ".join(words), word_count, word_count - len(words), spans)
            )
        yield tasks.columns(cleaned, "doc_id", "text", "n_words", "n_removed", "spans")


def _merge_spans(factors: Sequence[list[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(factors):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans
