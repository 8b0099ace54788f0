"""Store a corpus as binary shards of grammar-compressed token ids, with random access.

A `*.tokens` file contains concatenated shards. Each has its own grammar and is little-endian:

    header      "CWRP", then the terminal, document, rule and symbol counts as uint32
    doc_ids     int64 per document, ascending
    sizes       uint32 per document: its token count
    lengths     uint32 per rule: its expanded length in tokens
    rules       two symbols per rule
    sequence    the symbols that expand to the concatenated token ids of all documents
    high bits   one bitmap over the rule and sequence symbols for each bit beyond their dtype
    trailer     the CRC-32 of all the above as uint32, and a zero byte

Symbols are uint16 for up to 60,000 terminals, and uint32 otherwise. If the rule ids overflow that
dtype, the shard stores as many extra high bits as it needs. The Parquet table `_index` next to the
shards records each document's location. It is written last, so it is also a completion marker.
"""

import struct
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, greatest, least, lit

from cartwheel.llm import tasks
from cartwheel.llm.arrays import lengths_to_offsets, pack
from cartwheel.llm.binary_files import LAST_BYTE, read_files, write_files
from cartwheel.llm.grammar import Grammar, compress
from cartwheel.llm.tasks import Batches, Output
from cartwheel.llm.tokens import DocumentEncoder
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import total, with_position, with_running_aggregates
from cartwheel.session import get_task_count

_MAGIC = b"CWRP"
_HEADER = struct.Struct("<4s4I")
_TRAILER = struct.Struct("<Ic")
_SUFFIX = ".tokens"
_REQUESTS_PER_READ = 32_000
_EXCERPTS_PER_BATCH = 1_000


@dataclass(frozen=True)
class Shard:
    """Consecutive whole documents compressed with a single grammar."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        counts = len(self.doc_ids), len(grammar.rules), len(grammar.sequence)
        symbols = np.concatenate([grammar.rules.ravel(), grammar.sequence])
        high_bits = _high_bits(grammar.terminals, len(grammar.rules))
        bitmaps = [np.packbits(symbols & 1 << bit > 0) for bit in high_bits]
        arrays = self.doc_ids, self.sizes, grammar.lengths, symbols, *bitmaps
        body = _HEADER.pack(_MAGIC, grammar.terminals, *counts) + b"".join(
            array.astype(dtype).tobytes()
            for array, (dtype, _) in zip(
                arrays, _shard_layout(grammar.terminals, *counts)
            )
        )
        return body + _TRAILER.pack(zlib.crc32(body), LAST_BYTE)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        body = content[: -_TRAILER.size]
        trailer = content[-_TRAILER.size :]
        if not body.startswith(_MAGIC) or trailer != _TRAILER.pack(
            zlib.crc32(body), LAST_BYTE
        ):
            raise ValueError("This is no token shard, or it is damaged.")
        _, terminals, *counts = _HEADER.unpack_from(body)
        arrays, offset = [], _HEADER.size
        for dtype, count in _shard_layout(terminals, *counts):
            arrays.append(np.frombuffer(body, dtype, count, offset).copy())
            offset += arrays[-1].nbytes
        doc_ids, sizes, lengths, symbols, *bitmaps = arrays
        for bit, bitmap in zip(_high_bits(terminals, len(lengths)), bitmaps):
            symbols = (
                symbols
                | np.unpackbits(bitmap, count=len(symbols)).astype(np.uint32) << bit
            )
        rules, sequence = np.split(symbols, [2 * len(lengths)])
        return cls(
            doc_ids, sizes, Grammar(terminals, rules.reshape(-1, 2), lengths, sequence)
        )


def iter_shards(content: bytes | pa.Buffer) -> Iterator[Shard]:
    """Yield a file's shards in order. Raise ValueError if one is corrupt or truncated."""
    remaining = memoryview(content)
    while remaining:
        if len(remaining) < _HEADER.size:
            raise ValueError("This is no token shard, or it is damaged.")
        layout = _shard_layout(*_HEADER.unpack_from(remaining)[1:])
        size = (
            _HEADER.size
            + sum(np.dtype(dtype).itemsize * n for dtype, n in layout)
            + _TRAILER.size
        )
        yield Shard.from_bytes(bytes(remaining[:size]))
        remaining = remaining[size:]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int = 1 << 20,
    shards_per_file: int = 32,
) -> None:
    """Tokenize each (doc_id, text) and write the ids, in ascending doc_id order, to a new folder.

    Documents are range-partitioned by doc_id, and a shard is flushed once it reaches
    `shard_tokens`. A document is never split, so a very long one produces a larger shard. Shards
    are small to bound memory use during compression; `shards_per_file` avoids many small files.

    A null or empty text encodes to just the end token. Rows with a null doc_id are dropped, and
    rows with a duplicate doc_id are written consecutively, ordered by text. Other columns are
    ignored, and empty input produces an empty index.
    """
    if shard_tokens < 1 or shards_per_file < 1:
        raise ValueError("shard_tokens and shards_per_file must be positive.")
    partitioned = tasks.select_texts(docs).repartitionByRange(
        get_task_count(docs.sparkSession), "doc_id"
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    build = partial(_build_shards, encoder=encoder, shard_tokens=shard_tokens)
    shards = tasks.map_batches(sorted_docs, build, "content binary")
    write_files(shards, folder, _SUFFIX, shards_per_file)
    _build_index(docs.sparkSession, folder).write.parquet(f"{folder}/_index/documents")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's doc_id, file, file_start, n_tokens and corpus-wide offset `start`."""
    return spark.read.parquet(f"{folder}/_index/documents")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's doc_id, file, file_start and `ids` (little-endian 32-bit integers)."""

    def decode_documents(batches: Batches) -> Output:
        for shard, locations in _iter_shards_with_locations(batches):
            yield locations | {
                "ids": pack(shard.grammar.decode(), lengths_to_offsets(shard.sizes))
            }

    schema = "doc_id long, file string, file_start long, ids binary"
    return tasks.map_batches(
        read_files(spark, folder, f"*{_SUFFIX}"), decode_documents, schema
    )


def read_excerpts(requests: DataFrame, folder: str) -> DataFrame:
    """Return the `ids` for each distinct (doc_id, offset, length), decoding only those ranges.

    Excerpts are clamped to the document's bounds. Requests with nulls or unknown ids are dropped.
    """

    def decode_excerpts(batches: Batches) -> Output:
        for batch in batches:
            for content, spans in zip(batch["content"], batch["wanted"].to_pylist()):
                decode = _make_decoder(content.as_buffer())
                rows = (
                    (*request, decode(start, end).tobytes())
                    for *request, start, end in spans
                )
                while chunk := list(islice(rows, _EXCERPTS_PER_BATCH)):
                    yield tasks.columns(chunk, *key_cols, "ids")

    key_cols = ["doc_id", "offset", "length"]
    spark = requests.sparkSession
    deduped = (
        requests.select(*(col(name).cast("long") for name in key_cols))
        .dropna()
        .distinct()
    )
    start, end = (
        col("file_start") + least(greatest(bound, lit(0)), "n_tokens")
        for bound in (col("offset"), col("offset") + greatest("length", lit(0)))
    )
    located = deduped.join(read_index(spark, folder), "doc_id")
    numbered = with_running_aggregates(
        tasks.write_snapshot(located).rows, ["file"], key_cols, turn=total(lit(1))
    )
    reads = numbered.groupBy("file", floor(col("turn") / _REQUESTS_PER_READ)).agg(
        collect_list(F.array(*key_cols, start, end)).alias("wanted")
    )
    files = read_files(spark, folder, f"*{_SUFFIX}")
    shards = lookup(reads.select("file", "wanted"), files, ["file"])
    return tasks.map_batches(
        shards, decode_excerpts, "doc_id long, offset long, length long, ids binary"
    )


def _symbol_dtype(terminals: int) -> np.dtype:
    """Return uint16 if that leaves room for a few thousand rules, otherwise uint32."""
    return np.dtype("<u2" if terminals <= 60_000 else "<u4")


def _high_bits(terminals: int, rules: int) -> range:
    return range(
        8 * _symbol_dtype(terminals).itemsize, int(terminals + rules - 1).bit_length()
    )


def _shard_layout(
    terminals: int, documents: int, rules: int, symbols: int
) -> list[tuple]:
    total_symbols = 2 * rules + symbols
    tables = [("<i8", documents), ("<u4", documents), ("<u4", rules)]
    bitmaps = [("u1", -(-total_symbols // 8)) for _ in _high_bits(terminals, rules)]
    return [*tables, (_symbol_dtype(terminals), total_symbols), *bitmaps]


def _build_shards(
    batches: Batches, encoder: DocumentEncoder, shard_tokens: int
) -> Output:
    def serialize_shard(documents: list[tuple[int, np.ndarray]]) -> dict:
        doc_ids, ids = zip(*documents)
        grammar = compress(np.concatenate(ids), encoder.id_count)
        shard = Shard(np.array(doc_ids), np.array(list(map(len, ids))), grammar)
        return {"content": [shard.to_bytes()]}

    pending, token_count = [], 0
    for doc_ids, ids, offsets in encoder.encode(batches):
        for document in zip(doc_ids, np.split(ids, offsets[1:-1])):
            pending.append(document)
            token_count += len(document[1])
            if token_count >= shard_tokens:
                yield serialize_shard(pending)
                pending, token_count = [], 0
    if pending:
        yield serialize_shard(pending)


def _make_decoder(content: pa.Buffer) -> Callable[[int, int], np.ndarray]:
    """Return a decoder for a file's token range [start, end), which must be within one document."""
    shards = list(iter_shards(content))
    starts = lengths_to_offsets(np.array([shard.sizes.sum() for shard in shards]))[
        :-1
    ].tolist()

    def decode(start: int, end: int) -> np.ndarray:
        shard_idx = bisect_right(starts, start) - 1
        return shards[shard_idx].grammar.decode(
            start - starts[shard_idx], end - starts[shard_idx]
        )

    return decode


def _iter_shards_with_locations(batches: Batches) -> Iterator[tuple[Shard, dict]]:
    """Yield each shard of each file along with the location columns for its documents."""
    for batch in batches:
        for file, content in zip(batch["file"], batch["content"]):
            offsets = [0]
            for shard in iter_shards(content.as_buffer()):
                offsets = offsets[-1] + lengths_to_offsets(shard.sizes)
                locations = {
                    "doc_id": shard.doc_ids,
                    "file": [file.as_py()] * len(shard.sizes),
                    "file_start": offsets[:-1],
                    "n_tokens": shard.sizes,
                }
                yield shard, locations


def _build_index(spark: SparkSession, folder: str) -> DataFrame:
    locations = tasks.map_batches(
        read_files(spark, folder, f"*{_SUFFIX}"),
        lambda batches: (
            columns for _, columns in _iter_shards_with_locations(batches)
        ),
        "doc_id long, file string, file_start long, n_tokens long",
    )
    locations = tasks.write_snapshot(locations).rows
    file_stats = locations.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size")
    )
    file_offsets = with_position(
        file_stats, [col("first"), col("file")], ahead=total(col("size"))
    )
    start = (col("ahead") + col("file_start")).alias("start")
    return locations.join(file_offsets, "file").select(*locations.columns, start)
