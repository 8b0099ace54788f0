"""Test source mixing: targets against a reference allocation, budgets, weights and edge cases."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cartwheel.llm.mixing import apply_mix, mix_sources
from cartwheel.llm.queries import TRAINING_MIX
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    generate_words,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted_rows


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes.keys() - capped_targets
        }
        scale = (budget - sum(capped_targets.values())) / sum(uncapped_weights.values())
        over_cap = {
            source
            for source in uncapped_weights
            if uncapped_weights[source] * scale > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: max_epochs * sizes[source] for source in over_cap}


def test_each_source_is_within_half_a_document_of_its_reallocated_target(spark):
    rng = random.Random(1)
    doc_counts = {
        "": 30,
        "Z": 100,
        "a": 2_500,
        "b": 900,
        "blank": 0,
        "c": 400,
        "é": 1_200,
        None: 500,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(40))), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (*row, None, "")
        for row in make_edge_case_texts()[:9] + make_edge_case_texts()[11:]
    ]
    rows.append((-1, " ", None, "blank"))
    source_sizes = Counter()
    for doc_id, text, _, source in rows:
        source_sizes[source] += 0 if doc_id is None else len(split_words(text))
    targets = reference_budget_allocation(
        source_sizes,
        dict(zip(doc_counts, [3, 1, 2] * 3)),
        1.5 * source_sizes.total(),
        2,
    )

    mix_df = mix_sources(documents(spark, rows), **TRAINING_MIX)
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(mix_df))
    result_rows = mix_df.collect()
    sampled_sizes = Counter()
    assert len(result_rows) == len(rows) - 1
    for row in result_rows:
        epochs = targets[row.source] // max(source_sizes[row.source], 1)
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (epochs * row.size, (epochs + 1) * row.size)
        assert row.taken == row.copies * row.size <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert collect_sorted_rows(
        mix_sources(documents(spark, rows[::-1]), **TRAINING_MIX)
    ) == collect_sorted_rows(mix_df)


def test_sampling_is_weighted_by_quality(spark):
    rows = [
        (n, "one word", None, "named" if n < 9_000 else "other") for n in range(9_100)
    ]
    quality = lit([4.0, 1.0, None])[(col("doc_id") % 3).cast("int")]
    mix_df = mix_sources(
        documents(spark, rows), {"named": 1}, budget_share=0.05, quality=quality
    )
    sampled_ids = [row.doc_id for row in mix_df.where("taken > 0").collect()]
    sample_counts = Counter(n % 3 if n < 9_000 else None for n in sampled_ids)
    assert sample_counts.total() == sample_counts[0] + sample_counts[1] == 455
    assert 3 < sample_counts[0] / sample_counts[1] < 5


def test_apply_mix_upsamples_full_rows_up_to_max_epochs(spark):
    docs_df = documents(spark, make_edge_case_texts())
    mixed_df = apply_mix(
        docs_df, mix_sources(docs_df, [1], budget_share=5, max_epochs=2)
    )
    valid_rows = [
        row
        for row in collect_sorted_rows(docs_df)
        if row[0] is not None and split_words(row[1])
    ]
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(mixed_df)) == Counter(valid_rows * 2)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(mix_sources(documents(spark, []), **TRAINING_MIX)) == []
