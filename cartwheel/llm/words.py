"""Vectorized word splitting and hashing. Words are byte sequences delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cartwheel.llm.arrays import mix64, concat_ranges, unpack

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Word i is data[starts[i]:ends[i]], and text t has the words offsets[t]:offsets[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> "Words":
        """Split a binary column into words. `fold_case` lowercases ASCII letters only."""
        data, bounds = unpack(texts, np.uint8)
        # Insert a space before each text as a delimiter, and eight at the end to pad the last word.
        data = np.insert(data, np.append(bounds, [len(data)] * 7), ord(" "))
        if fold_case:
            data[data - ord("A") < 26] += 32
        is_space = (data == ord(" ")) | (data - ord("\t") < 5)
        edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + next_blocks)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def windows(
        self, width: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word n-grams, and the n-gram count per text.

        With `pad_short`, a text with at least one word but fewer than `width` yields one n-gram.
        """
        hashes, counts = self.hashes(), self.counts
        if pad_short:
            padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
            hashes = np.insert(hashes, np.repeat(self.offsets[1:], padding), 0)
            counts = counts + padding
        ngram_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_counts = np.maximum(counts - width + 1, 0)
        return (
            mix64(
                ngram_hashes[concat_ranges(np.cumsum(counts) - counts, ngram_counts)]
            ),
            ngram_counts,
        )
