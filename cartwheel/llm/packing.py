"""Pack tokenised documents into as few training sequences as possible."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartwheel.llm import tasks
from cartwheel.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from cartwheel.llm.cutting_stock import BinPattern, plan_bins
from cartwheel.llm.tasks import Batches, Output
from cartwheel.llm.tokens import ID_TYPE, DocumentEncoder
from cartwheel.operators.ordered import total, with_running_aggregates
from cartwheel.shipping import ship_package

_SLOT_COLUMNS = ["length", "first_rank", "end_rank", "first_bin", "per_bin", "base"]
_MAX_BROADCAST_SLOTS = 1_000_000
_PIECES_PER_BATCH = 1_000


def tokenize_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int, narrow: bool = False
) -> DataFrame:
    """Tokenise each (doc_id, text) row, splitting only documents longer than `capacity` tokens.

    Returns doc_id, piece, start, length and ids (little-endian 32-bit integers). Every piece after
    a document's first has exactly `capacity` tokens. Null or empty text yields only the end token.
    Rows with a null doc_id are dropped, rows with a duplicate doc_id are encoded separately, and
    other columns are ignored. Empty input produces empty output.

    With `narrow`, token ids use the smallest integer type that fits the vocabulary, which reduces
    storage and shuffle size during packing. Use `widen_ids` to restore them afterwards.
    """
    id_type = _narrow_id_dtype(encoder) if narrow else ID_TYPE
    return tasks.map_batches(
        tasks.select_texts(docs),
        partial(_encode_and_split, encoder=encoder, capacity=capacity, id_type=id_type),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def widen_ids(pieces: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Cast the narrow `ids` from `tokenize_into_pieces` to little-endian 32-bit integers."""
    ship_package(pieces.sparkSession)
    return pieces.mapInArrow(
        partial(_widen_batches, id_type=_narrow_id_dtype(encoder)), pieces.schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each (doc_id, piece, length) row a `sequence_id` and `offset`, leaving no gaps.

    Bin packing is planned on the length histogram, so its cost is independent of corpus size. The
    plan is expanded into slot ranges per length. Pieces of each length fill the slots in hash
    order, with large groups ranked in slices. Ties are broken by doc_id and piece, so the result
    is deterministic.

    Other columns are preserved, but an existing sequence_id or offset is overwritten. Duplicate
    rows each get their own slot. Empty input produces empty output. Raises ValueError if a length
    is null or outside the range 1 to `capacity`.
    """
    pieces = tasks.write_snapshot(pieces.drop("sequence_id", "offset")).rows
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")

    sort_key = xxhash64("doc_id", "piece").alias("turn")
    keyed = pieces.select(
        "length", sort_key, "doc_id", "piece", struct("*").alias("row")
    )
    ranked = with_running_aggregates(
        keyed, ["length"], ["turn", "doc_id", "piece"], rank=total(lit(1))
    )
    rank = col("rank")
    return (
        ranked.join(_build_slots(pieces.sparkSession, plan_bins(histogram)), "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) div per_bin AS sequence_id",
            "base + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into (sequence_id, ids, doc_ids, offsets); offsets are document starts."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _narrow_id_dtype(encoder: DocumentEncoder) -> np.dtype:
    return np.min_scalar_type(encoder.id_count - 1).newbyteorder("<")


def _widen_batches(batches: Batches, id_type: np.dtype) -> Batches:
    for batch in batches:
        column_index = batch.schema.get_field_index("ids")
        for start in range(0, len(batch), _PIECES_PER_BATCH):
            chunk = batch.slice(start, _PIECES_PER_BATCH)
            ids, offsets = unpack(chunk["ids"], id_type)
            yield chunk.set_column(
                column_index, "ids", pack(ids.astype(ID_TYPE), offsets)
            )


def _encode_and_split(
    batches: Batches, encoder: DocumentEncoder, capacity: int, id_type: np.dtype
) -> Output:
    for doc_ids, ids, offsets in encoder.encode(batches):
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
            + piece_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield {
            "doc_id": np.repeat(doc_ids, piece_counts),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": pack(ids.astype(id_type, copy=False), lengths_to_offsets(lengths)),
        }


def _build_slots(spark: SparkSession, plan: Counter[BinPattern]) -> DataFrame:
    """Build the slot table: one row per bin pattern and piece length, with its rank range."""
    slots, next_rank, first_bin = [], Counter(), 0
    for lengths, num_bins in sorted(plan.items()):
        base_offset = 0
        for length, per_bin in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += num_bins * per_bin
            slots.append(
                (length, first_rank, next_rank[length], first_bin, per_bin, base_offset)
            )
            base_offset += length * per_bin
        first_bin += num_bins
    values = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS))
    slots_df = spark.createDataFrame(pa.table(list(values.T), _SLOT_COLUMNS))
    return broadcast(slots_df) if len(slots) <= _MAX_BROADCAST_SLOTS else slots_df
