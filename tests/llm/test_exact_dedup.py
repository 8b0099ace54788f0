"""Test exact deduplication against a dict-based reference, and its underlying Patricia trie."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import exact_dedup
from cartwheel.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cartwheel.llm.patricia import PatriciaTrie
from cartwheel.llm.selection import select_documents_by_id
from tests.llm.corpus import documents, make_edge_case_texts, generate_words
from tests.support import assert_same_rows, collect_sorted_rows


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            member_id,
            min(ids),
            len(ids),
            member_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for member_id in ids
    ]


@pytest.mark.parametrize("trie_bytes", [64 << 20, 12_000])
def test_duplicate_groups_match_reference_with_and_without_spills(spark, trie_bytes):
    rng = random.Random(1)
    texts = [generate_words(rng, rng.randrange(1, 9), 3) for _ in range(400)] + [
        ["hot", "text"]
    ] * 300
    rng.shuffle(texts)
    rows = [
        (n, rng.choice([" ", "\n", " \t "]).join(words))
        for n, words in enumerate(texts)
    ]
    rows += make_edge_case_texts()
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), trie_bytes),
        reference_exact_dedup(rows),
    )


def test_hot_key_is_emitted_once_per_partition():
    batch = pa.record_batch({"doc_id": range(5_000), "text": [b"hot  text"] * 5_000})
    (output_batch,) = exact_dedup._deduplicate_partition(iter([batch]), 1 << 20)
    assert (output_batch["text"], output_batch["rows"]) == (
        (b"hot text", None),
        (5_000, None),
    )


def test_selected_documents_preserve_schema_and_have_one_row_per_id(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (None, "c")])
    deduped_df = select_documents_by_id(
        docs_df, find_exact_duplicates(docs_df).filter("kept")
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id", "text", "kept")) == [
        (1, "a", "extra"),
        (3, "b", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, []))) == []


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=5), st.booleans()), min_size=1, max_size=40
    )
)
def test_trie_retains_or_spills_all_ids_for_each_key(operations):
    trie = PatriciaTrie()
    expected = defaultdict(list)
    spilled = defaultdict(list)
    for index, (text, should_spill) in enumerate(operations):
        key = text.encode()
        expected[key].append(-index)
        if not trie.insert(key, [-index], 1):
            spilled[key].append(-index)
        for key, terminal in trie.spill() if should_spill else ():
            spilled[key] += terminal.ids

    in_memory = dict(trie.items())
    assert in_memory and not in_memory.keys() & spilled.keys()
    assert {
        key: terminal.ids for key, terminal in in_memory.items()
    } | spilled == expected
    assert all(entry.smallest_id == min(entry.ids) for entry in in_memory.values())
    assert all(entry.rows == len(entry.ids) for entry in in_memory.values())


def test_rows_with_duplicate_ids_are_deduplicated_by_text(spark):
    expected_rows = [
        (1, "z z"),
        (2, "a"),
        (3, "b c"),
        (3, "d"),
        (4, "e"),
        (5, ""),
        (7, "f"),
    ]
    rows_to_drop = [
        (2, "z\tz"),
        (3, "b  c"),
        (4, "e"),
        (5, None),
        (6, "a"),
        (None, "g"),
    ]
    docs_df = documents(spark, rows_to_drop + expected_rows)
    result_df = drop_exact_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), expected_rows)


def test_duplicates_with_unique_ids_are_dropped_by_id(spark):
    rows = [(3, "a b"), (2, "a\nb"), (1, None), (4, ""), (5, "c"), (None, "d")]
    result_df = drop_exact_duplicates(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "text"), [(1, None), (2, "a\nb"), (5, "c")]
    )
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
