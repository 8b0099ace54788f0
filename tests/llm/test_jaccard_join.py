"""Test the Jaccard join against a brute-force reference, and the PartEnum signature guarantee."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

import corpus_pipeline
from cartwheel.llm import jaccard_join
from cartwheel.llm.arrays import lengths_to_offsets
from cartwheel.llm.jaccard_join import find_near_duplicates
from cartwheel.llm.partenum import PartEnum
from tests.llm.corpus import (
    ascii_lower,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_words,
    reference_connected_components,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_jaccard_join(
    rows: list[tuple], width: int, min_percent: int
) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        if doc_id is not None:
            shingle_sets.append(
                (doc_id, {tuple(words[start : start + width]) for start in starts})
            )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)
    ]
    components = reference_connected_components(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(4, 85, 1 << 19), (5, 80, 1_500)]
)
@pytest.mark.usefixtures("either_route")
def test_components_match_brute_force_join(spark, width, percent, block_shingles):
    rng, texts = random.Random(width), []
    for size in (3, 8, 30, 150, 400):
        original = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(size // 25 + 2))
            for _ in range(45)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    template = generate_words(rng, 200)
    texts += [template + generate_words(rng, rng.randrange(8, 60)) for _ in range(80)]
    # Add sets of 100 shingles, with subsets exactly at the threshold and one shingle below it.
    for subset_size in (percent, percent - 1):
        full_text = generate_words(rng, 99 + width)
        texts += [full_text, full_text[: subset_size + width - 1]]
    rng.shuffle(texts)
    rows = [
        (n, rng.choice([str, str.upper])(" ".join(words)))
        for n, words in enumerate(texts)
    ]
    rows += make_edge_case_texts()
    result_df = find_near_duplicates(
        documents(spark, rows), width, percent, block_shingles
    )
    assert_same_rows(result_df, brute_force_jaccard_join(rows, width, percent))


def test_rows_with_duplicate_ids_are_dropped_only_if_text_is_near_duplicate(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(generate_words(rng, 150)) for _ in range(5))
    expected_rows = [(1, a), (1, b), (2, c), (3, d), (4, e), (6, None)]
    rows_to_drop = [(3, f"{c} end"), (4, e), (5, f"{b} end"), (None, "no id")]
    docs_df = documents(spark, rows_to_drop + expected_rows)
    deduped_df = corpus_pipeline.drop_near_copies(spark, docs_df, "unused")
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), expected_rows)


def test_large_near_duplicate_group_skips_tile_verification(spark, monkeypatch):
    def fail_if_called(tile, min_percent):
        raise AssertionError("A tile was compared.")

    rng = random.Random(3)
    original = generate_words(rng, 300)
    rows = [
        (n, " ".join(apply_random_edits(rng, original, n % 3))) for n in range(1, 3_000)
    ]
    monkeypatch.setattr(jaccard_join, "_verify_tile", fail_if_called)
    component_sizes_df = (
        find_near_duplicates(documents(spark, rows)).groupBy("component_id").count()
    )
    assert collect_sorted_rows(component_sizes_df) == [(1, 2_999)]


def test_passage_shared_by_all_documents_produces_no_candidates(spark):
    rng = random.Random(4)
    passage = generate_words(rng, 150)
    rows = [(n, " ".join(passage + generate_words(rng, 100))) for n in range(1_000)]
    shingle_sets_df = jaccard_join._assign_candidate_groups(
        documents(spark, rows), 4, PartEnum(85)
    )
    assert shingle_sets_df.agg(count("*"), count_if("is_candidate")).first() == (
        1_000,
        0,
    )


@pytest.mark.parametrize("percent", [30, 80, 85, 99, 100])
def test_sets_at_threshold_share_a_prefix_signature_under_any_ordering(percent):
    rng = np.random.default_rng(percent)
    scheme = PartEnum(percent, spare=1)
    for union_size in [*range(1, 200), *rng.integers(200, 5_000, 100)]:
        features = rng.integers(0, 2**64, union_size, np.uint64)
        hamming_distance = union_size * (100 - percent) // 100
        num_dropped = rng.choice(
            [0, hamming_distance // 2, rng.integers(hamming_distance + 1)]
        )
        feature_sets = [
            features[num_dropped:],
            features[: union_size - hamming_distance + num_dropped],
        ]
        signatures = scheme.signatures(
            np.concatenate(feature_sets),
            lengths_to_offsets(list(map(len, feature_sets))),
        )
        _, inverse, counts = np.unique(
            signatures.values, return_inverse=True, return_counts=True
        )
        # Worst case: signatures unique to one set are ranked ahead of all shared signatures.
        ranks = rng.permutation(len(counts)) + (counts - 1) * len(counts)
        prefix_signatures = [set(), set()]
        for row, _, prefix in signatures.prefixes(ranks[inverse]):
            prefix_signatures[row].update(prefix)
        assert prefix_signatures[0] & prefix_signatures[1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
@pytest.mark.usefixtures("either_route")
def test_empty_or_blank_corpus_has_no_near_duplicates(spark, rows):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, rows))) == [
        (n, 0, n) for n, _ in rows
    ]
