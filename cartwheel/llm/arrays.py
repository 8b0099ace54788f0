"""NumPy and Arrow helpers, including packing small values into fewer rows for a shuffle."""

from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def assign_hash_buckets(
    hashes: np.ndarray, num_buckets: int | np.ndarray
) -> np.ndarray:
    """Map 64-bit hashes to equal-width, zero-based buckets using their upper 32 bits."""
    return ((hashes >> 32).view(np.int64) * num_buckets) >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_first_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, ascending, and every key's factorized code."""
    codes = pd.factorize(keys)[0]
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)), codes


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of the values (or rows) between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values[:1].nbytes
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary column without nulls. Inverse of `pack`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_by_key(
    key: str, key_values: np.ndarray, **columns: np.ndarray
) -> dict[str, Any]:
    """Group entries by `key_values` and pack each group into one row, preserving input order.

    `key` names the output key column. Packing before a shuffle amortises Spark's per-row overhead,
    which would dominate for entries of only a few bytes.
    """
    downcast_keys = key_values.astype(np.min_scalar_type(key_values.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    starts = np.flatnonzero(np.diff(key_values[order], prepend=-1))
    unique_keys = key_values[order[starts]]
    offsets = np.append(starts, len(order))
    return {
        key: unique_keys,
        **{name: pack(col[order], offsets) for name, col in columns.items()},
    }
