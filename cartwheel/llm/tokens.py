"""Tokenize text using a `tokenizers` file, with a per-worker cache of each word's token ids."""

import codecs
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from cartwheel.llm.arrays import lengths_to_offsets, pack, unpack
from cartwheel.llm.tasks import Batches, slice_batches

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_LEXICON_BYTES = 64 << 20
_WORDS_PER_CALL = 200
_SEPARATOR = b" ~"
_WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}

_ALL_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _ALL_BYTES])
_ENDS_WORD = np.isin(_ALL_BYTES, list(b"\n!,.:;?"))
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_IS_SURELY_VISIBLE = (_ALL_BYTES > ord(" ")) & ~np.isin(
    _ALL_BYTES, [0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = (
    "It's  a test, isn't it?\n\n Yes.\tNo!\nA\n\nb\n c 12 345 d.e,f \xa0 g é ΟΔΟΣ x. \n"
)

# Latin, Greek, Cyrillic, Han and Hangul letters that are unchanged by NFC, and whose lowercase
# form has the same byte length and is context-independent.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΤ-ώЀ-џ一-龥가-힣]+$"
_PLAIN_PROBE_TEXT = " aBéÉжЖ語"
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_BYTE_LEVEL_SPACE = _BYTE_TO_UNICODE[ord(" ")]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each text as token ids followed by `end_id`, adding no other special tokens."""

    definition: Broadcast
    end_id: int
    id_count: int
    by_words: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentEncoder":
        """Read a tokenizer file on the driver and broadcast it, so executors don't need the file.

        Byte-level tokenizers split text into words before merging, so words can be encoded
        independently. If that changes the ids of a probe text, fall back to encoding whole texts.
        """
        definition = Path(path).read_text(encoding="utf-8")
        cached_tokenizer = _CachedTokenizer(definition)
        probe = pa.array([_PROBE_TEXT.encode()])
        per_word_ids, full_text_ids = (
            cached_tokenizer.encode(probe, by_words)[0] for by_words in (True, False)
        )
        id_count = max(*cached_tokenizer.tokenizer.get_vocab().values(), end_id) + 1
        broadcast_definition = spark.sparkContext.broadcast(definition)
        return cls(
            broadcast_definition,
            end_id,
            id_count,
            np.array_equal(per_word_ids, full_text_ids),
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (doc_ids, token ids, offsets) for each slice of (doc_id, text). Runs in a task."""
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = _get_worker_lexicon(self.definition).encode(
                batch["text"], self.by_words
            )
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield batch["doc_id"].to_numpy(), terminated_ids, offsets + np.arange(
                len(offsets)
            )


class _CachedTokenizer:
    """A tokenizer with a memory-bounded cache of packed token ids per word."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._separator = self._tokenize([_SEPARATOR])[0]
        self._plain = _PlainWords.of(self.tokenizer)
        self._words = self._ids = pa.array([], pa.binary())
        # Word hashes in ascending order, and the matching indices into `_words`.
        self._hashes = np.empty(0, np.int64)
        self._entries = np.empty(0, np.int32)

    def encode(self, texts: pa.Array, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, bounds = unpack(texts, np.uint8)
        is_split_point = (
            _find_word_starts(data) if by_words else np.zeros(len(data) + 1, bool)
        )
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        words = pack(data, split_points).dictionary_encode()
        ids, offsets = unpack(
            self._ids_of(words.dictionary, by_words).take(words.indices), ID_TYPE
        )
        return ids, offsets[np.searchsorted(split_points, bounds)]

    def _ids_of(self, unique_words: pa.Array, by_words: bool) -> pa.Array:
        hashes = np.fromiter(
            map(hash, unique_words.to_numpy(zero_copy_only=False)), np.int64
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries = np.full(len(unique_words), -1)
        if len(self._words):
            entries[order] = self._entries.take(positions, mode="clip")
            is_mismatch = pc.not_equal(self._words.take(entries), unique_words)
            entries[is_mismatch.to_numpy(zero_copy_only=False)] = -1
        misses = np.flatnonzero(entries[order] < 0)

        strategies = [("^", self._ask_each)]
        if by_words:
            strategies = [
                (_PLAIN_WORD_PATTERN, self._ask_model),
                ("^ ", self._ask_together),
                *strategies,
            ]
        words, id_chunks = [self._words], [self._ids]
        for pattern, encode_fn in strategies:
            pending = np.flatnonzero(entries < 0)
            is_match = pc.match_substring_regex(
                unique_words.take(pending).view(pa.string()), pattern
            )
            pending = pending[is_match.to_numpy(zero_copy_only=False)]
            entries[pending] = sum(map(len, words)) + np.arange(len(pending))
            words.append(unique_words.take(pending))
            starts = range(0, len(pending), _WORDS_PER_CALL)
            id_chunks += [
                encode_fn(words[-1].slice(start, _WORDS_PER_CALL)) for start in starts
            ]
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(id_chunks)
        self._hashes = np.insert(self._hashes, positions[misses], hashes[order[misses]])
        self._entries = np.insert(
            self._entries, positions[misses], entries[order[misses]]
        )
        packed_ids = self._ids.take(entries).cast(pa.large_binary())

        # Evict the newest entries, since words seen first tend to be the most frequent.
        while self._words.nbytes + self._ids.nbytes > _LEXICON_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
            keep_mask = self._entries < half
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )
        return packed_ids

    def _ask_model(self, words: pa.Array) -> pa.Array:
        ids = self._plain.encode(words) if self._plain else None
        return self._ask_together(words) if ids is None else ids

    def _ask_together(self, words: pa.Array) -> pa.Array:
        """Tokenize the words as one delimited text, which is much faster than one text per word."""
        ids = np.array(
            self._tokenize([_SEPARATOR.join([*words.to_pylist(), b""])])[0], ID_TYPE
        )
        ends = np.flatnonzero(ids == ids[-1])
        if len(ends) != len(words) or [ids[-1]] != self._separator:
            return self._ask_each(words)
        return pack(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    def _ask_each(self, words: pa.Array) -> pa.Array:
        ids = self._tokenize(words.to_pylist())
        return pack(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets([*map(len, ids)]),
        )

    def _tokenize(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@dataclass(frozen=True)
class _PlainWords:
    """Fast path that runs only the byte-level BPE model, for words of one space plus plain letters.

    Normalization and pre-tokenization cost more than BPE merging. For these words they at most
    lowercase the text and apply the byte-level mapping after a `prefix`. `sizes` holds the byte
    length of each token's letters, indexed by token id.
    """

    merger: Tokenizer
    lowers: bool
    prefix: str
    sizes: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Build the fast path, or return None unless plain words are known to be treated alike."""
        model = tokenizer.model
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pipeline = Tokenizer(models.BPE())
        pipeline.normalizer, pipeline.pre_tokenizer = normalizer, pre_tokenizer
        config = json.loads(pipeline.to_str())
        if not (
            isinstance(model, models.BPE)
            and not (model.dropout or model.continuing_subword_prefix)
            and pre_tokenizer is not None
            and all(
                _preserves_words(config[step])
                for step in ("normalizer", "pre_tokenizer")
            )
            and all(set(content) & set(punctuation) for content in added_tokens)
        ):
            return None

        word = (
            _PLAIN_PROBE_TEXT
            if normalizer is None
            else normalizer.normalize_str(_PLAIN_PROBE_TEXT)
        )
        pieces = [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
        lowercase = word != _PLAIN_PROBE_TEXT
        prefix = " ".join(pieces).removesuffix(
            _to_byte_level_text(_PLAIN_PROBE_TEXT[1:], lowercase)
        )
        vocabulary = tokenizer.get_vocab(False)
        suffix = model.end_of_word_suffix or ""
        byte_tokens = {byte + end for byte in _BYTE_TO_UNICODE for end in ("", suffix)}
        if (
            prefix not in ("", _BYTE_LEVEL_SPACE)
            or not vocabulary.keys() >= byte_tokens
        ):
            return None

        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            sizes[token_id] = len(token.removeprefix(prefix).removesuffix(suffix))
        bpe_tokenizer = Tokenizer(model)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        return cls(bpe_tokenizer, lowercase, prefix, sizes)

    def encode(self, words: pa.Array) -> pa.Array | None:
        """Return each word's packed ids, or None if the tokens and letters differ in byte length."""
        data, bounds = unpack(words, np.uint8)
        byte_level_text = _to_byte_level_text(data.tobytes().decode(), self.lowers)
        text = byte_level_text.replace(_BYTE_LEVEL_SPACE, f" {self.prefix}")
        (encoding,) = self.merger.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE)
        token_offsets = lengths_to_offsets(self.sizes.take(ids))
        word_offsets = bounds - np.arange(len(bounds))
        return (
            pack(ids, np.searchsorted(token_offsets, word_offsets))
            if token_offsets[-1] == word_offsets[-1]
            else None
        )


def _to_byte_level_text(text: str, lowercase: bool) -> str:
    data = (text.lower() if lowercase else text).encode()
    return codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)[0]


def _preserves_words(step: dict | None) -> bool:
    """Return whether a normalizer or pre-tokenizer is known never to split plain-letter words."""
    if step is None:
        return True
    if step["type"] == "Sequence":
        return all(
            map(_preserves_words, step.get("normalizers", step.get("pretokenizers")))
        )
    if step["type"] == "Replace":
        return (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
    if step["type"] == "Split":
        return (step["pattern"], step["behavior"], step["invert"]) == (
            _WORD_SPLIT_PATTERN,
            "Removed",
            True,
        )
    return step["type"] in ("NFC", "Lowercase", "ByteLevel")


@lru_cache(maxsize=1)
def _get_worker_lexicon(definition: Broadcast) -> _CachedTokenizer:
    """Return the cached tokenizer that a worker's tasks share while they use the same encoder."""
    return _CachedTokenizer(definition.value)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space before a visible character, and each word terminator after a letter."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & _lookup_bytes(
        _IS_SURELY_VISIBLE, data[1:]
    )
    terminators = np.flatnonzero(_lookup_bytes(_ENDS_WORD, data[1:]))
    is_start[terminators[_IS_LETTER[data[terminators]]] + 1] = True
    return is_start


def _lookup_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute `table[data]` without first casting every byte to an index dtype."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)
