"""Test token shards: lossless round trips, random access, and per-word vs. full-text encoding."""

import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from cartwheel.llm import token_shards, tokens
from cartwheel.llm.grammar import compress
from cartwheel.llm.token_shards import Shard, iter_shards
from cartwheel.llm.tokens import DocumentEncoder, get_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_texts, generate_words
from tests.support import assert_same_rows, collect_sorted_rows, df_from_tuples

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_CHARS = [*" \n\t\r\v\x1c\x85\xa0\u2003\u3000.,!?'aZé\u0301Σİ1語🎁"]
EDGE_CASE_CHARS += [" ", "'s", "the", "<|endoftext|>"]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(spark, get_tokenizer_path(WORD_BPE), end_id=2)


@pytest.mark.parametrize("per_file", [1, 3])
def test_shards_round_trip_documents_and_support_random_access(
    spark, encoder, tmp_path, per_file
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(200), 50))) for n in range(500)
    ] + make_edge_case_texts()
    rng.shuffle(rows)
    expected, start = [], 0
    for doc_id, text in sorted((n, text or "") for n, text in rows if n is not None):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), packed(ids)))
        start += len(ids)

    output_dir = str(tmp_path / "corpus")
    token_shards.write_token_shards(
        documents(spark, rows), output_dir, encoder, 5_000, per_file
    )
    stored_df = token_shards.read_documents(spark, output_dir).join(
        token_shards.read_index(spark, output_dir), ["doc_id", "file", "file_start"]
    )
    assert_same_rows(stored_df.select("doc_id", "start", "n_tokens", "ids"), expected)
    file_contents = [path.read_bytes() for path in Path(output_dir).glob("*.tokens")]
    shard_counts = [len(list(iter_shards(content))) for content in file_contents]
    assert (
        sum(shard_counts) > 20
        and max(shard_counts) == per_file
        and sum(map(len, file_contents)) < 1.2 * start
    )

    valid_requests = [
        (7, 0, 3),
        (7, 5, 10**6),
        (300, 11, 20),
        (300, 10**6, 1),
        (9_009, 100_000, 50),
    ]
    valid_requests += [(n, offset, 4) for n in range(10, 200) for offset in (0, 10**6)]
    ignored_requests = [(7, 0, 3), (-5, 0, 1), (7, None, 1)]
    requests_df = df_from_tuples(
        spark, valid_requests + ignored_requests, "doc_id long, offset int, length int"
    )
    ids_by_doc = {row[0]: row[-1] for row in expected}
    assert_same_rows(
        token_shards.read_excerpts(requests_df, output_dir),
        [
            (n, offset, length, ids_by_doc[n][4 * offset : 4 * (offset + length)])
            for n, offset, length in valid_requests
        ],
    )


def test_empty_input_writes_empty_corpus(spark, encoder, tmp_path):
    output_dir = str(tmp_path / "corpus")
    token_shards.write_token_shards(documents(spark, []), output_dir, encoder)
    assert collect_sorted_rows(token_shards.read_documents(spark, output_dir)) == []
    assert collect_sorted_rows(token_shards.read_index(spark, output_dir)) == []


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40)),
        max_size=12,
    ),
    st.sampled_from([4, 60_000, 100_000]),
    st.randoms(use_true_random=False),
)
def test_grammar_decodes_full_sequence_and_slices(runs, num_terminals, rng):
    ids = [
        symbol and num_terminals - symbol
        for phrase, repeats in runs
        for symbol in phrase * repeats
    ]
    shard = Shard(
        np.array([1]), np.array([len(ids)]), compress(np.array(ids), num_terminals)
    )
    grammar = Shard.from_bytes(shard.to_bytes()).grammar
    start, end = sorted(rng.choices(range(len(ids) + 1), k=2))
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, end).tolist() == ids[start:end]


def test_repeats_compress_to_nested_rules_even_beyond_uint16_range():
    rng = np.random.default_rng(2)
    small_grammar = compress(np.tile(rng.integers(0, 1_000, 500), 64), 1_000)
    assert len(small_grammar.sequence) < 64 and small_grammar.lengths.max() >= 500

    ids = np.tile(rng.integers(0, 60_000, 20_000), 6)
    large_grammar = compress(ids, 60_000)
    assert (
        len(large_grammar.rules) > 2**16 - 60_000 and len(large_grammar.sequence) <= 6
    )
    assert np.array_equal(large_grammar.decode(), ids)


@pytest.mark.parametrize("passage", [20_000, 100_000])
def test_shards_with_widened_symbols_round_trip(passage):
    ids = np.tile(np.random.default_rng(5).integers(0, 49_406, passage), 5)
    content = Shard(
        np.array([1]), np.array([len(ids)]), compress(ids, 49_406)
    ).to_bytes()
    _, second_shard = iter_shards(content * 2)
    assert (
        len(second_shard.grammar.rules) >= passage
        and len(second_shard.grammar.sequence) == 5
    )
    assert np.array_equal(second_shard.grammar.decode(), ids)
    assert np.array_equal(second_shard.grammar.decode(777, 30_000), ids[777:30_000])


def test_replaces_all_frequent_pairs_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr("cartwheel.llm.grammar._SLOT_BITS", 2)
    ids = np.random.default_rng(6).integers(0, 60, 50_000)
    grammar = compress(ids, 60)
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < 5
    assert np.array_equal(grammar.decode(), ids)


def test_rejects_corrupted_shard():
    content = Shard(np.array([1]), np.array([3]), compress(np.arange(3), 3)).to_bytes()
    # These inputs are intentionally corrupted.
    for corrupted in (content[:-1], content[:30] + b"\xff" + content[31:], b""):
        with pytest.raises(ValueError, match="damaged"):
            Shard.from_bytes(corrupted)
    for trailing_bytes in (content[:-1], content[:5], b"\xff" * 40):
        with pytest.raises(ValueError, match="damaged"):
            list(iter_shards(content + trailing_bytes))


@pytest.mark.parametrize(
    "name, by_words", [(WORD_BPE, True), (BYTE_BPE, True), (BYTE_BPE, False)]
)
def test_encoder_matches_full_text_tokenization(spark, tmp_path, name, by_words):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    if not by_words:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / name))
    encoder = DocumentEncoder.load(spark, str(tmp_path / name), end_id=2)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(30))) for _ in range(5_000)
    ]
    texts[::1_000] = ["a ~ b ~~ c~"] * 5
    batch = pa.record_batch(
        {"doc_id": range(5_000), "text": [text.encode() for text in texts]}
    )
    ((_, ids, offsets),) = encoder.encode(iter([batch]))

    assert encoder.by_words == by_words
    for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1])):
        assert actual_ids.tolist() == tokenizer.encode(
            text, add_special_tokens=False
        ).ids + [2]


def test_token_ids_are_correct_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokens, "_LEXICON_BYTES", 2_000)
    rng = random.Random(4)
    cached_tokenizer = tokens._CachedTokenizer(
        Path(get_tokenizer_path(BYTE_BPE)).read_text()
    )
    for num_words in [0, *[60] * 20, 500, 60]:
        text = " ".join(generate_words(rng, num_words, 300))
        ids, _ = cached_tokenizer.encode(pa.array([text.encode()]), by_words=True)
        assert ids.tolist() == cached_tokenizer.tokenizer.encode(text).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_plain_words_use_model_only_fast_path(monkeypatch, name):
    rng = random.Random(7)
    cached_tokenizer = tokens._CachedTokenizer(
        Path(get_tokenizer_path(name)).read_text()
    )
    letters = [
        chr(n)
        for n in range(0xD800)
        if re.match(tokens._PLAIN_WORD_PATTERN, f" {chr(n)}")
    ]
    random_words = [
        "".join(rng.choices(letters[:alphabet_size], k=6))
        for alphabet_size in (52, 400, None) * 2_000
    ]
    text = "".join(f" {word}" for word in letters + random_words)
    monkeypatch.setattr(
        cached_tokenizer, "_tokenize", lambda texts: pytest.fail("All steps were run.")
    )
    ids, _ = cached_tokenizer.encode(pa.array([text.encode()]), by_words=True)
    assert ids.tolist() == cached_tokenizer.tokenizer.encode(text).ids


@pytest.mark.parametrize("change", [None, "added token", "normalizer"])
def test_special_case_words_fall_back_to_full_tokenizer_pipeline(change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    if change == "added token":
        tokenizer.add_tokens(["artwh"])
    if change == "normalizer":
        tokenizer.normalizer = normalizers.Replace("wheel", "whale")
    # The trailing invalid UTF-8 is synthetic test data.
    text = "a cartwheel in İzmir cafe\u0301".encode() + b" ab\xff \xc3 \xc1\xa1"
    ids, _ = tokens._CachedTokenizer(tokenizer.to_str()).encode(
        pa.array([text]), by_words=True
    )
    assert ids.tolist() == tokenizer.encode(text.decode(errors="replace")).ids


def test_compression_passes_with_few_replacements_do_not_copy_sequence(monkeypatch):
    rng = np.random.default_rng(8)
    original_flatnonzero = np.flatnonzero
    captured_indices = []
    ids = np.append(
        rng.integers(0, 50_000, 100_000), np.tile(rng.integers(0, 50_000, 500), 5)
    )
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: captured_indices.append(original_flatnonzero(mask))
        or captured_indices[-1],
    )
    grammar = compress(ids, 50_000)
    assert sum(map(len, captured_indices)) < 6 * len(ids)
    assert grammar.lengths.max() == 500 and np.array_equal(grammar.decode(), ids)
