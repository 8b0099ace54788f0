"""Test substring deduplication against a reference that indexes every word n-gram."""

import random

import pytest
from pyspark.sql.functions import col

from cartwheel.llm.substring_dedup import ReferenceBlock, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    rows = sorted(
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_ngram, results = {}, []
    for doc_id, words in rows:
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, " ".join(retained_words), len(words), len(removed_positions))
        )
    return results


@pytest.mark.parametrize("width, block_words", [(13, 256), (5, 7)])
@pytest.mark.usefixtures("either_route")
def test_substring_dedup_matches_reference(spark, width, block_words):
    rng = random.Random(width)
    passage, texts = generate_words(rng, 60), [
        generate_words(rng, 700),
        ["ha"] * 600,
        ["ha"] * 30,
    ]
    texts += [
        apply_random_edits(rng, texts[0], num_edits) for num_edits in (0, 1, 30, 120)
    ]
    texts += [
        generate_words(rng, rng.randrange(300)) + passage[rng.randrange(55) :]
        for _ in range(60)
    ]
    texts += [generate_words(rng, 120, 2) for _ in range(20)] + [
        generate_words(rng, 40) * 3
    ]
    rng.shuffle(texts)
    rows = [(n, rng.choice([" ", "\n\t"]).join(words)) for n, words in enumerate(texts)]
    rows += make_edge_case_texts()
    rng.shuffle(rows)
    result_df = remove_repeated_passages(documents(spark, rows), width, block_words)
    assert_same_rows(result_df.drop("spans"), reference_substring_dedup(rows, width))


def test_spans_report_offsets_of_removed_words(spark):
    rows = [(1, "a b c x y z"), (2, "a b c - x y z"), (3, "A b c")]
    result_df = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert_same_rows(
        result_df.select("doc_id", "text", col("spans.start"), col("spans.end")),
        [(1, "a b c x y z", [], []), (2, "-", [0, 4], [3, 7]), (3, "A b c", [], [])],
    )


def test_finds_duplicate_span_crossing_greedy_match_boundary():
    reference = ReferenceBlock(b"a b c d . c d e".split(), min_words=3)
    assert list(reference.duplicate_spans(b"a b c d e f".split())) == [(0, 4), (2, 5)]


@pytest.mark.usefixtures("either_route")
def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, []))) == []
