"""Tests for vectorized word splitting and hashing against a reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.arrays import pack_by_key, unpack
from cartwheel.llm.words import Words

TEXT_FRAGMENTS = [
    b" ",
    b"\t\n\v\f\r",
    b"a",
    b"A",
    b"\0",
    b"\x1c",
    "É".encode(),
    b"12345678",
    b"z" * 64,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map(b"".join), max_size=6
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.integers(1, 4), st.booleans(), st.booleans())
def test_window_hashes_match_iff_words_match(texts, width, fold_case, pad):
    expected = []
    for text in texts:
        words = (text.lower() if fold_case else text).split()
        window_count = max(len(words) - width + 1, bool(pad and words))
        expected.append(
            [tuple(words[start : start + width]) for start in range(window_count)]
        )
    column = pa.array([b"sliced off", *texts], pa.binary())[1:]
    hashes, counts = Words.of(column, fold_case).windows(width, pad)

    windows = sum(expected, [])
    assert counts.tolist() == list(map(len, expected))
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_pack_by_key_groups_values_and_preserves_order():
    packed = pack_by_key("to", np.array([70_000, 2, 70_000, 2, 5]), values=np.arange(5))
    values, offsets = unpack(packed["values"], np.int64)
    assert packed["to"].tolist() == [2, 5, 70_000]
    assert [group.tolist() for group in np.split(values, offsets[1:-1])] == [
        [1, 3],
        [4],
        [0, 2],
    ]
