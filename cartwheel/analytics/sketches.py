"""Approximate aggregations using bounded-size sketches, and deterministic sampling."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from cartwheel.functions.money import is_order, order_value
from cartwheel.functions.times import week_start
from cartwheel.operators.joins import lookup
from cartwheel.schema import CATEGORIES, struct_of
from cartwheel.scratch import materialize
from cartwheel.sources.lake import Lake
from cartwheel.sources.tables import PartitionedTable

_DAILY_REACH_SCHEMA = struct_of(
    event_type=StringType(), events=LongType(), users=BinaryType(), date=DateType()
)
# Distinct-count sketches keep 2**14 entries, for a standard error below 1%.
_SKETCH_BITS = 14
_MAX_TRACKED_IDS = 10_000
_MERGE_FAN_IN = 256


def store_daily_reach(events: DataFrame, lake: Lake) -> PartitionedTable:
    """Write HyperLogLog user sketches per date and event type, overwriting matching partitions."""
    table = lake.table("marts", "daily_reach", _DAILY_REACH_SCHEMA, ["date"])
    sketches = events.groupBy("event_type", "date").agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
    )
    table.replace_partitions(sketches)
    return table


def estimate_user_reach(daily_reach: DataFrame) -> DataFrame:
    """Estimate distinct users per event type by day, week and overall by merging daily sketches."""
    starts = {
        "day": col("date"),
        "week": week_start("date"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    return (
        daily_reach.select("*", inline(array(*periods)))
        .groupBy("event_type", "period", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users"),
        )
    )


def estimate_order_value_quantiles(
    events: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate order value quantiles per category, with relative rank error <= 1 / `accuracy`."""
    orders = (
        events.filter(is_order())
        .select("category", order_value().alias("order_value"))
        .filter(isnotnull("order_value"))
        .withColumn("estimate", col("order_value").cast("double"))
    )
    estimates = percentile_approx(
        "estimate", [percent / 100 for percent in percents], accuracy
    )
    quantiles = (
        orders.groupBy("category")
        .agg(count("*").alias("orders"), estimates.alias("estimate"))
        .withColumn("percent", lit(list(percents)))
        .select("category", "orders", inline(arrays_zip("percent", "estimate")))
    )
    # The sketch stores doubles, so join back to the orders to recover each exact amount.
    return (
        lookup(orders, materialize(quantiles), ["category", "estimate"])
        .groupBy("category", "percent", "orders")
        .agg(F.min("order_value").alias("order_value"))
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Find the users and items with at least `min_share` of all events, in a single pass.

    The frequent-items sketch's error is less than `margin` of all events, so lowering the threshold
    by that much avoids false negatives. Sketches are merged in two levels, so that no task
    receives one from every input split.
    """
    threshold = min_share - margin
    ids = events.select(col("user_id").alias("user"), col("item_id").alias("item"))
    sketch = call_function("approx_top_k_accumulate", "id", lit(_MAX_TRACKED_IDS))
    merged = call_function("approx_top_k_combine", "sketch", lit(_MAX_TRACKED_IDS))
    top_k = call_function("approx_top_k_estimate", "sketch", lit(int(2 / threshold)))
    return (
        ids.unpivot([], ids.columns, "kind", "id")
        .withColumn("branch", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("kind", "branch")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("kind")
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_events"))
        .select("kind", inline(top_k).alias("id", "events"), "total_events")
        .filter(col("events") >= threshold * col("total_events"))
    )


def estimate_audience_overlap(
    events: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Estimate the union and intersection of buyers per category pair, using theta sketches."""

    def get_sketch(category: str) -> Column:
        category_sketch = when(col("category") == category, col("sketch"))
        return theta_union_agg(category_sketch, _SKETCH_BITS)

    def estimate_overlap(a: str, b: str) -> Column:
        union = theta_sketch_estimate(
            theta_union(get_sketch(a), get_sketch(b), _SKETCH_BITS)
        )
        intersection = theta_sketch_estimate(
            theta_intersection(get_sketch(a), get_sketch(b))
        )
        return struct(
            lit(a).alias("category_a"),
            lit(b).alias("category_b"),
            union.alias("either_users"),
            least(intersection, union).alias("both_users"),
        )

    pairs = [estimate_overlap(a, b) for a, b in combinations(sorted(categories), 2)]
    return (
        events.filter(is_order() & col("category").isin(*categories))
        .groupBy("category")
        .agg(theta_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
        .agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
    )


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a fraction of users, sampled deterministically by user ID hash."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), "user_id"), 11) / 2**53
    return events.filter(uniform < fraction)
