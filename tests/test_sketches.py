"""Compare estimates with exact results on inputs large enough to saturate the sketches."""

import bisect
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    get,
    lit,
    nullif,
    pmod,
    trunc,
    when,
    xxhash64,
)

from cartwheel.analytics import sketches
from cartwheel.schema import CATEGORIES, ORDERED, SILVER
from cartwheel.scratch import materialize
from tests.support import day, df_from_dicts, collect_sorted_rows, make_silver_row

ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def events(spark):
    """Generate orders for 100,000 users. Users -1, -2 and -3 place 30%, 0.5% and just under 0.4%."""
    row_id = col("id")

    def hash_to_bucket(seed: int, num_buckets: int):
        return pmod(xxhash64(row_id, lit(seed)), lit(num_buckets))

    skewed_user_id = (
        when(row_id < 90_000, -1).when(row_id < 91_500, -2).when(row_id < 92_699, -3)
    )
    orders_df = spark.range(ROW_COUNT).select(
        lit(ORDERED).alias("event_type"),
        skewed_user_id.otherwise(hash_to_bucket(1, 100_000)).alias("user_id"),
        row_id.alias("item_id"),
        get(lit(list(CATEGORIES[:5])), hash_to_bucket(2, 6).cast("int")).alias(
            "category"
        ),
        (hash_to_bucket(3, 10**6) / 100 - 50).cast("decimal(12,2)").alias("price"),
        nullif(hash_to_bucket(4, 5), lit(4)).cast("int").alias("quantity"),
        date_add(lit(day(0)), hash_to_bucket(5, 9).cast("int")).alias("date"),
    )
    return materialize(
        orders_df.repartition(8, "item_id").sortWithinPartitions("price")
    )


def test_reach_is_within_five_percent(events, lake):
    sketches.store_daily_reach(events.filter(col("date") == day(0)), lake)
    reach_df = sketches.estimate_user_reach(
        sketches.store_daily_reach(events, lake).read()
    )
    period_starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "all": lit(None),
    }
    exact_counts = {
        (period, start): (event_count, user_count)
        for period, column in period_starts.items()
        for start, event_count, user_count in events.groupBy(column)
        .agg(F.count("*"), count_distinct("user_id"))
        .collect()
    }
    estimates = {
        (period, start): counts
        for _, period, start, *counts in collect_sorted_rows(reach_df)
    }
    assert estimates.keys() == exact_counts.keys()
    for key, (event_count, user_count) in exact_counts.items():
        assert estimates[key] == [event_count, pytest.approx(user_count, rel=0.05)]


def test_quantiles_are_input_values_within_rank_tolerance(events):
    values = defaultdict(list)
    orders_df = events.select(
        "category", (col("price") * col("quantity")).alias("value")
    )
    for row in orders_df.dropna(subset="value").orderBy("value").toArrow().to_pylist():
        values[row["category"]].append(row["value"])

    quantiles = collect_sorted_rows(sketches.estimate_order_value_quantiles(events))
    assert len(quantiles) == 5 * len(values)
    for category, percentile, count, value in quantiles:
        lower_rank = bisect.bisect_left(values[category], value)
        upper_rank = bisect.bisect_right(values[category], value)
        assert count == len(values[category])
        assert lower_rank < upper_rank
        assert (
            lower_rank - count / 100
            <= count * percentile / 100
            <= upper_rank + count / 100
        )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    price = Decimal("9999999999.99")
    quantity = 2**31 - 1
    order_df = df_from_dicts(
        spark, [make_silver_row(ORDERED, 1, 1, price=price, quantity=quantity)], SILVER
    )
    assert {
        row[-1]
        for row in collect_sorted_rows(
            sketches.estimate_order_value_quantiles(order_df)
        )
    } == {price * quantity}


def test_heavy_hitters_respect_both_thresholds(events):
    assert collect_sorted_rows(sketches.find_heavy_hitters(events)) == [
        ("user", -1, pytest.approx(90_000, abs=ROW_COUNT / 1_000), ROW_COUNT),
        ("user", -2, pytest.approx(1_500, abs=ROW_COUNT / 1_000), ROW_COUNT),
    ]


def test_overlaps_are_within_tolerance_and_include_category_without_buyers(events):
    buyers = defaultdict(set)
    for row in events.select("category", "user_id").toArrow().to_pylist():
        buyers[row["category"]].add(row["user_id"])
    overlaps = collect_sorted_rows(sketches.estimate_audience_overlap(events))
    assert len(overlaps) == 15
    for a, b, union_size, intersection_size in overlaps:
        tolerance = 0.05 * len(buyers[a] | buyers[b])
        assert a < b
        assert union_size == pytest.approx(len(buyers[a] | buyers[b]), abs=tolerance)
        assert intersection_size == pytest.approx(
            len(buyers[a] & buyers[b]), abs=tolerance
        )


def test_overlaps_are_zero_for_empty_input(spark):
    overlaps = collect_sorted_rows(
        sketches.estimate_audience_overlap(df_from_dicts(spark, [], SILVER))
    )
    assert [row[2:] for row in overlaps] == [(0, 0)] * 15


def test_sample_keeps_all_events_for_deterministic_ten_percent_of_users(events):
    sampled_users_df = sketches.sample_users(events.select("user_id").distinct())
    user_count = events.select("user_id").distinct().count()
    assert sampled_users_df.count() == pytest.approx(
        user_count / 10, abs=1 + 1.2 * user_count**0.5
    )
    expected_df = events.join(sampled_users_df, "user_id", "left_semi").select(
        *events.columns
    )
    assert collect_sorted_rows(sketches.sample_users(events)) == collect_sorted_rows(
        expected_df
    )
