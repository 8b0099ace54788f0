"""Check that skew-safe operators match naive implementations and split hot keys across tasks."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from cartwheel.analytics import affinity
from cartwheel.audits.delivery import find_offset_gaps
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import (
    exact_quantiles,
    latest,
    lowest,
    total,
    with_position,
    with_running_aggregates,
)
from cartwheel.operators.pairs import SharedGroups
from cartwheel.schema import SAVED, SILVER, VIEWED
from cartwheel.session import configured
from cartwheel.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    df_from_dicts,
    collect_sorted_rows,
    make_silver_row,
    df_from_tuples,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_aggregates_match_python_loop(spark):
    rng = random.Random(1)
    keys = [rng.choice([1, 1, None, rng.randrange(50)]) for _ in range(4_000)]
    rows = [
        (key, position, rng.choice([None] * 30 + [position % 97]))
        for position, key in enumerate(keys)
    ]
    values_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (
                position,
                sum(preceding),
                min(preceding, default=None),
                (preceding or [None])[-1],
            )
        )
        preceding += [] if value is None else [value]

    rng.shuffle(rows)
    value = col("value")
    df = df_from_tuples(spark, rows, "key int, place int, value int")
    aggregates = {
        "total": total(value),
        "lowest": lowest(value),
        "latest": latest(value),
    }
    result_df = with_running_aggregates(df, ["key"], ["place"], **aggregates)
    assert_same_rows(result_df.select("place", *aggregates), expected)


def test_global_row_numbering_avoids_single_partition_shuffle(spark):
    numbered_df = with_position(
        spark.range(4_000), [-col("id")], before=latest(col("id"))
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert_same_rows(
        numbered_df,
        [(n, 4_000 - n, n + 1 if n < 3_999 else None) for n in range(4_000)],
    )


def test_running_total_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(60_000).withColumn("key", col("id") < 0)
    with configured(spark, NO_COALESCING):
        numbered_df = with_running_aggregates(
            skewed_df, ["key"], ["id"], before=total(lit(1))
        )
        partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
            F.count("*"), bool_and(col("before") == col("id"))
        )
        _, partition_sizes, totals_match = zip(*collect_sorted_rows(partition_stats_df))
    assert all(totals_match)
    assert max(partition_sizes) < 60_000 / 3


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "two": [9, 1],
        "hot": [rng.randrange(700) for _ in range(3_001)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    assert_same_rows(
        exact_quantiles(
            df_from_tuples(spark, rows, "key string, value int"),
            ["key"],
            "value",
            percentiles,
        ),
        [
            (
                key,
                *(
                    values[math.ceil(p * len(values) / 100) - 1]
                    for p in percentiles.values()
                ),
            )
            for key, values in zip(groups, map(sorted, groups.values()))
        ],
    )


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(100_000).withColumn("key", least("id", lit(10_000)))
    with configured(spark, skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
        )
    assert "skew=true" in plan


def test_offset_gaps_do_not_depend_on_block_size(spark, odd_dir):
    log_df = read_table(spark, str(odd_dir), "topic_log")
    assert_same_rows(
        find_offset_gaps(log_df, block_bits=2),
        collect_sorted_rows(find_offset_gaps(log_df)),
    )


@pytest.mark.parametrize("at_least, tile_size", [(2, 8), (3, 8), (2, 2)])
def test_shared_groups_match_brute_force_pair_counts(spark, at_least, tile_size):
    rng = random.Random(at_least)
    weights = [1 / (member + 1) for member in range(120)]
    groups = [
        set(rng.choices(range(120), weights, k=size))
        for size in [1, 3, 6] * 20 + [150] * 4
    ]
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(sorted(group), 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    ]

    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    memberships_df = df_from_tuples(spark, rows, "group int, member long")
    shared_groups = SharedGroups(
        memberships_df, at_least, small_group=2, tile_size=tile_size
    )
    pair_columns = [least("rare.id", "common.id"), greatest("rare.id", "common.id")]
    assert_same_rows(shared_groups.pairs().select(*pair_columns, "shared"), expected)
    assert_same_rows(
        shared_groups.occurrences().groupBy(*pair_columns).count(), expected
    )


def test_large_groups_are_not_expanded_into_all_pairs(spark):
    """Two groups of 100,000 share three members; expanding them would produce ten billion pairs."""
    members_df = spark.range(100_000).select(col("id").alias("member"))
    first_group_df = members_df.withColumn("group", lit(-1))
    second_group_df = members_df.select(col("member") + 99_997, lit(-2))
    singleton_groups_df = spark.range(200_000).select("id", "id")
    pairs_df = SharedGroups(
        first_group_df.union(second_group_df).union(singleton_groups_df)
    ).pairs()
    assert_same_rows(
        pairs_df.select("rare.id", "common.id", "shared"),
        [(*pair, 2) for pair in itertools.combinations(range(99_997, 100_000), 2)],
    )


def test_identical_large_groups_cost_no_more_than_self_join(spark):
    rows = itertools.product(range(56), range(100))
    shared_groups = SharedGroups(df_from_tuples(spark, rows, "group int, member long"))
    assert shared_groups.meetings().count() <= 56 * 4_950
    assert collect_sorted_rows(shared_groups.pairs().groupBy("shared").count()) == [
        (56, 4_950)
    ]


def test_popular_items_do_not_make_all_user_pairs_candidates(spark):
    """Users with equal-length histories overlap too little, but all match user 0's short history."""
    histories = {
        user: [*range(3), *range(100 * user, 100 * user + 4)] for user in range(1, 501)
    }
    histories |= {
        n: [*range(6), *range(100 * n, 100 * n + 14)] for n in range(501, 1_001)
    }
    histories[0] = range(6)
    rows = [
        make_silver_row(VIEWED, user, item)
        for user, items in histories.items()
        for item in items
    ]
    events_df = df_from_dicts(spark, rows, SILVER)
    prefix_search = affinity._build_prefix_search(
        affinity._rank_user_items_by_rarity(events_df, 5), 30, 5
    )
    assert prefix_search.meetings().count() <= 3 * 1_000
    similar_users_df = affinity.find_similar_users(events_df).select("user_a", "user_b")
    assert_same_rows(similar_users_df, [(0, user) for user in range(1, 1_001)])


def test_always_cooccurring_items_are_expanded_without_rescanning_baskets(
    spark, monkeypatch
):
    row_counts_per_level = []
    monkeypatch.setattr(
        affinity,
        "SharedGroups",
        lambda df, min_support: row_counts_per_level.append(df.count())
        or SharedGroups(df, min_support),
    )
    rows = [
        make_silver_row(SAVED, user, item) for user in range(50) for item in range(14)
    ]
    itemsets_df = affinity.find_frequent_itemsets(df_from_dicts(spark, rows, SILVER))
    assert_same_rows(
        itemsets_df.groupBy("set_size", "baskets").agg(
            F.count("*"), count_distinct("item_set")
        ),
        [(size, 50, math.comb(14, size), math.comb(14, size)) for size in range(1, 15)],
    )
    assert row_counts_per_level == [len(rows)]
