"""Run NumPy and Arrow functions inside Spark tasks, on chunks of bounded size.

Each function yields dictionaries that map column names to values. Columns of the declared schema
that are missing from a dictionary are filled with nulls.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.scratch import Snapshot, snapshot
from cartwheel.session import configured, get_task_count
from cartwheel.shipping import ship_package

Batches = Iterator[pa.RecordBatch]
Output = Iterator[dict[str, Any]]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and binary `text` from rows with a non-null id. Null text becomes empty."""
    return docs.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )


def with_version(texts: DataFrame) -> DataFrame:
    """Add `version`, a hash that distinguishes rows with the same `doc_id` but different text."""
    return texts.withColumn("version", xxhash64("text"))


def total_bytes(df: DataFrame, column: str = "text") -> int:
    """Return the total size of a column's values, in bytes."""
    return df.agg(zeroifnull(F.sum(octet_length(column)))).first()[0]


def choose_bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the bucket count for a target `bucket_size`, with at least one bucket per task."""
    return max(get_task_count(df.sparkSession), math.ceil(total_size / bucket_size))


def write_snapshot(df: DataFrame, /, **metrics: Column) -> Snapshot:
    """Write `df` to the shared directory and clean up the shuffle files used to compute it."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return snapshot(df, **metrics)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Output], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through `func`."""
    to_table = _make_arrow_converter(df, schema)

    def process_partition(batches: Batches) -> Batches:
        for values in func(batches):
            yield from to_table([values]).to_batches()
            # Arrow's pool would otherwise retain freed buffers, which count against executor memory.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Output], schema: str
) -> DataFrame:
    """Apply `func` to each group as one Arrow table. Choose `keys` that keep the groups small."""
    to_table = _make_arrow_converter(df, schema)
    return df.groupBy(*keys).applyInArrow(lambda table: to_table(func(table)), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Output],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func` to each pair of Arrow tables; either may be empty."""
    to_table = _make_arrow_converter(left_df, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: to_table(func(left, right)), schema
    )


def slice_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches at row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def iter_tuples(
    batch: pa.RecordBatch | pa.Table, *column_names: str
) -> Iterator[tuple]:
    """Iterate over the named columns as one tuple per row."""
    return zip(*(batch[name].to_pylist() for name in column_names))


def columns(rows: Iterable[tuple], *column_names: str) -> dict[str, Any]:
    """Transpose row tuples into a dictionary of columns; the inverse of `iter_tuples`."""
    return dict(zip(column_names, zip(*rows)))


def _make_arrow_converter(
    df: DataFrame, schema: str
) -> Callable[[Iterable[dict[str, Any]]], pa.Table]:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(values: dict[str, Any]) -> pa.RecordBatch:
        row_count = len(next(iter(values.values()), ()))
        arrays = [
            (
                pa.array(values[field.name], field.type)
                if field.name in values
                else pa.nulls(row_count, field.type)
            )
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return lambda output: pa.Table.from_batches(map(to_batch, output), arrow_schema)
