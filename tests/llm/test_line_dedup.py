"""Test line deduplication against a reference that counts exact document frequencies."""

import random
from collections import defaultdict

import numpy as np
import pytest

from cartwheel.llm import line_dedup, tasks
from cartwheel.llm.line_dedup import BloomFilter, remove_repeated_lines
from tests.llm.corpus import ascii_lower, documents, make_edge_case_texts
from tests.support import assert_same_rows, collect_sorted_rows


def reference_line_dedup(rows, min_documents, min_length, keep_first) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    rows = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    occurrences = defaultdict(list)
    for doc_id, lines in rows:
        for line_number, line in enumerate(lines):
            occurrences[normalize_line(line)].append((doc_id, line_number))

    def should_keep(position: tuple, key: str) -> bool:
        is_repeated = len({doc_id for doc_id, _ in occurrences[key]}) >= min_documents
        return (
            len(key) < min_length
            or not is_repeated
            or keep_first
            and position == min(occurrences[key])
        )

    results = []
    for doc_id, lines in rows:
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if should_keep((doc_id, line_number), normalize_line(line))
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    "rule, max_broadcast_bytes", [((10, 1, False), 1 << 20), ((2, 3, True), 0)]
)
@pytest.mark.usefixtures("either_route")
def test_line_dedup_matches_reference_with_and_without_broadcast(
    spark, rule, max_broadcast_bytes
):
    rng = random.Random(2)
    shared_lines = [
        "",
        " ",
        "Menu",
        " menu\r",
        "ÉÉ",
        "éé",
        "ééé",
        *(f"line {n}" for n in range(150)),
    ]
    rows = [
        (n, "\n".join(rng.choices(shared_lines, k=8) + [f"own {n}"] * 12))
        for n in range(200)
    ]
    rows += make_edge_case_texts()
    result_df = remove_repeated_lines(
        documents(spark, rows), *rule, max_broadcast_bytes
    )
    assert_same_rows(result_df, reference_line_dedup(rows, *rule))


def test_most_unique_lines_are_filtered_before_shuffle(spark):
    rows = [
        (n, "\n".join(f"{n} {line_number}" for line_number in range(50)) + "\nfooter")
        for n in range(400)
    ]
    texts_df = tasks.with_version(tasks.select_texts(documents(spark, rows)))
    assert (
        400
        <= line_dedup._find_candidate_lines(texts_df, 1, 1 << 20).count()
        < 400 + 20_000 // 50
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    bloom_filter = BloomFilter.sized_for(20_000)
    bloom_filter.add(hashes[:20_000])
    assert bloom_filter.might_hold(hashes[:20_000]).all()
    assert bloom_filter.might_hold(hashes[20_000:]).mean() < 0.01


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
@pytest.mark.usefixtures("either_route")
def test_empty_or_blank_corpus_has_no_lines_removed(spark, rows):
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df) == [(doc_id, "", 1, 0) for doc_id, _ in rows]
