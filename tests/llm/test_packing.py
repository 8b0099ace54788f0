"""Test bin-packing plans against lower bounds, and packed sequences against the tokenizer."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm import queries
from cartwheel.llm.cutting_stock import plan_bins
from cartwheel.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from cartwheel.llm.tokens import DocumentEncoder, get_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_texts, generate_words
from tests.support import collect_sorted_rows, df_from_tuples

PIECE_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(
        spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )


def test_sequences_are_contiguous_nearly_full_and_preserve_all_tokens(spark, encoder):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    rows = [(n, " ".join(generate_words(rng, rng.randrange(90)))) for n in range(600)]
    rows += [(700 + n, " a" * n) for n in (126, 127, 128, 255)] + make_edge_case_texts()
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        end_offsets = range(len(ids), 0, -128)[::-1] if doc_id is not None else ()
        for piece, end in enumerate(end_offsets):
            start = max(end - 128, 0)
            piece_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected[doc_id, piece, start, end - start, piece_bytes] += 1

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), encoder, 128), 128
    )
    packed_rows = collect_sorted_rows(packed_df)
    assert Counter(row[:5] for row in packed_rows) == expected
    sequences = defaultdict(bytes)
    for *_, ids, sequence_id, offset in sorted(packed_rows, key=lambda row: row[-1]):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= sum(row[3] for row in packed_rows) / 128 + 5
    assert (
        dict(
            collect_sorted_rows(
                assemble_sequences(packed_df).select("sequence_id", "ids")
            )
        )
        == sequences
    )


@pytest.mark.parametrize("largest_id, width", [(65_535, 2), (65_536, 4)])
def test_token_ids_are_packed_with_narrowest_dtype(
    spark, tmp_path, monkeypatch, largest_id, width
):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["model"]["vocab"]["Ġthe"] = largest_id
    (tmp_path / "byte_bpe_50k.json").write_text(json.dumps(tokenizer_config))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    captured_dfs = []
    monkeypatch.setattr(
        queries,
        "pack_pieces",
        lambda *args: captured_dfs.append(args[0]) or pack_pieces(*args),
    )
    text = " over the hill" * 500
    ids = Tokenizer.from_str(json.dumps(tokenizer_config)).encode(text).ids + [2]

    packed_rows = (
        queries.pack_documents(documents(spark, [(1, text)])).orderBy("piece").collect()
    )
    assert max(ids) == largest_id
    assert (
        b"".join(piece.ids for piece in packed_rows) == np.array(ids, "<u4").tobytes()
    )
    assert sum(len(piece.ids) for piece in captured_dfs[0].collect()) == width * len(
        ids
    )


def test_extra_columns_pass_through_despite_name_conflicts(spark):
    schema = f"{PIECE_SCHEMA}, rank string, row string, offset string"
    pieces_df = df_from_tuples(spark, [(None, 0, 2, "a", "b", "c")] * 2, schema)
    assert collect_sorted_rows(pack_pieces(pieces_df, 4)) == [
        (None, 0, 2, "a", "b", 0, offset) for offset in (0, 2)
    ]


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(df_from_tuples(spark, [(1, 0, length)], PIECE_SCHEMA), 4)


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        collect_sorted_rows(
            pack_pieces(tokenize_into_pieces(documents(spark, []), encoder, 8), 8)
        )
        == []
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**12]), min_size=1, max_size=24)
)
def test_plan_assigns_each_item_once_within_bin_capacity(counts):
    assigned_counts = [0] * (len(counts) + 1)
    for lengths, num_bins in plan_bins(np.array([0, *counts])).items():
        assert num_bins > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            assigned_counts[length] += num_bins
    assert assigned_counts == [0, *counts]


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    """On this input, best-fit decreasing uses 11/9 of the optimal number of bins."""
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [6_000, 6_000, 6_000, 12_000]
    assert plan_bins(histogram).total() <= 9_000 * 1.01
