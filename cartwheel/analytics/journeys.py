"""User journey analysis: visits, transitions, conversion funnel, cart abandonment and attribution.

Events are never self-joined on user and item, which would be quadratic for a hot key.
They are either aggregated to one row per key first or merged into one ordered sequence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartwheel.functions.events import EVENT_ORDER, is_type
from cartwheel.functions.money import is_order, total_revenue
from cartwheel.functions.times import DAY, SECOND, WEEK, utc_date
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import latest, lowest, total, with_running_aggregates
from cartwheel.operators.tallies import count_rows_per_table
from cartwheel.operators.visits import with_previous_in_visit, with_visits
from cartwheel.schema import CLICKED, LIKED, ORDERED, SAVED, VIEWED
from cartwheel.scratch import materialize

CART_ABANDONMENT_TIMEOUT = DAY
_FUNNEL_STEPS = {"clicked": CLICKED, "saved": SAVED, "ordered": ORDERED}
_USER_ITEM_KEYS = ["user_id", "item_id"]


def visit_summaries(events: DataFrame) -> DataFrame:
    """Return one row per visit with its time span, events, distinct items, orders and revenue."""
    return (
        with_visits(events)
        .groupBy("user_id", col("visit_no").alias("session_no"))
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count("*").alias("events"),
            count_distinct("item_id").alias("distinct_items"),
            count_if(is_order()).alias("orders"),
            total_revenue().alias("revenue"),
        )
    )


def transitions(events: DataFrame) -> DataFrame:
    """Return the frequency and mean gap of event type transitions, including `start` and `end`."""
    step_counts = (
        with_previous_in_visit(events, "event_type")
        .groupBy("previous", "event_type")
        .agg(F.count("*").alias("steps"), F.sum(col("pause") / SECOND).alias("seconds"))
    )

    def build_edge(source: Column, target: Column, count: Column) -> Column:
        return struct(
            source.alias("from_type"), target.alias("to_type"), count.alias("moves")
        )

    # The number of visits ending on a type is its incoming minus its outgoing transitions.
    previous = col("previous")
    current = col("event_type")
    count = col("steps")
    edges = array(
        build_edge(coalesce(previous, lit("start")), current, count),
        build_edge(current, lit("end"), count),
        build_edge(previous, lit("end"), -count),
    )
    gap_stats = when(
        (col("index") == 0) & previous.isNotNull(), struct("seconds", "steps")
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        step_counts.select("*", posexplode(edges).alias("index", "move"))
        .groupBy("move.from_type", "move.to_type")
        .agg(
            F.sum("move.moves").alias("transitions"),
            (F.sum(gap_stats["seconds"]) / F.sum(gap_stats["steps"])).alias(
                "mean_gap_seconds"
            ),
        )
        .filter(col("transitions") > 0)
        .withColumn("share", col("transitions") / total_outgoing)
        .select("from_type", "to_type", "transitions", "share", "mean_gap_seconds")
    )


def funnel(events: DataFrame, horizon: int = WEEK) -> DataFrame:
    """Count the user-item pairs that reach view, click, save and order, by date of first view.

    The steps must occur in that order, and within `horizon` microseconds of the first view.
    """
    event_ts = col("event_ts")
    reached = (
        events.filter(is_type(VIEWED))
        .groupBy(*_USER_ITEM_KEYS)
        .agg(F.min(event_ts).alias("viewed_at"))
        .withColumn("reached_at", col("viewed_at"))
    )
    stages = {"viewed": reached}
    is_within_horizon = unix_micros(event_ts) - unix_micros("viewed_at") <= horizon
    for name, event_type in _FUNNEL_STEPS.items():
        reached = stages[name] = (
            lookup(events.filter(is_type(event_type)), reached, _USER_ITEM_KEYS)
            .filter((event_ts >= col("reached_at")) & is_within_horizon)
            .groupBy(*_USER_ITEM_KEYS, "viewed_at")
            .agg(F.min(event_ts).alias("reached_at"))
        )
    view_day = utc_date("viewed_at").alias("view_day")
    counts = count_rows_per_table(
        ["view_day"], **{name: pairs.select(view_day) for name, pairs in stages.items()}
    )
    return counts.withColumn("conversion", col("ordered") / col("viewed"))


def get_cart_outcomes(events: DataFrame) -> DataFrame:
    """Return saves at least a day old, with `next_order_at` and whether it fell within a day."""
    cart_events = events.filter(is_type(SAVED, ORDERED)).select(
        "event_id",
        "date",
        *_USER_ITEM_KEYS,
        "price",
        "event_ts",
        (-unix_micros("event_ts")).alias("backwards"),
        is_type(SAVED).alias("is_save"),
    )
    next_order = lowest(when(~col("is_save"), col("event_ts")))
    deadline = timestamp_micros(unix_micros("event_ts") + CART_ABANDONMENT_TIMEOUT)
    desc_order = ["backwards", "is_save", "event_id"]
    return (
        with_running_aggregates(
            cart_events, _USER_ITEM_KEYS, desc_order, next_order_at=next_order
        )
        .filter(
            col("is_save") & (deadline <= events.select(F.max("event_ts")).scalar())
        )
        .withColumn("converted", (col("next_order_at") <= deadline).eqNullSafe(True))
        .drop("backwards", "is_save")
    )


def find_abandoned_saves(events: DataFrame) -> DataFrame:
    """Return saves not followed by an order within a day, with the time of any later order."""
    return (
        get_cart_outcomes(events)
        .filter(~col("converted"))
        .withColumnsRenamed({"event_ts": "saved_at", "next_order_at": "recovered_at"})
        .drop("converted")
    )


def attribute_orders(events: DataFrame, lookback: int = WEEK) -> DataFrame:
    """Return each order with its user's recent touch count and last touch for the item.

    The running touch count is read twice per order: at the order's timestamp and `lookback`
    microseconds earlier. The order sorts before any touches at those timestamps.
    """
    ts_us = unix_micros("event_ts")
    probe_times = when(is_order(), array(ts_us - lookback, ts_us)).otherwise(
        array(ts_us)
    )
    # Most touches never lead to an order, so filter them out before sorting.
    purchased_pairs = materialize(
        events.filter(is_order()).select(*_USER_ITEM_KEYS).distinct()
    )
    touches_and_orders = events.filter(is_type(VIEWED, CLICKED, LIKED, SAVED, ORDERED))
    timeline = materialize(
        lookup(touches_and_orders, purchased_pairs, _USER_ITEM_KEYS).select(
            *EVENT_ORDER,
            *_USER_ITEM_KEYS,
            "event_type",
            (~is_order()).alias("is_touch"),
            explode(probe_times).alias("at"),
        )
    )
    is_touch = col("is_touch")
    probe_time = col("at")
    running_counts = with_running_aggregates(
        timeline,
        _USER_ITEM_KEYS,
        ["at", "is_touch", "event_id", "date"],
        so_far=total(is_touch.cast("int")),
        touch=latest(when(is_touch, struct("at", "event_id", "event_type"))),
    )
    is_within_lookback = (probe_time == ts_us) & (col("touch.at") >= ts_us - lookback)
    last_touch = F.max(when(is_within_lookback, col("touch")))
    return (
        running_counts.filter(~is_touch)
        .groupBy("event_id", "date", *_USER_ITEM_KEYS)
        .agg(
            (F.max("so_far") - F.min("so_far")).alias("touches"),
            last_touch["event_id"].alias("touch_id"),
            last_touch["event_type"].alias("touch_type"),
            (F.max(probe_time) - last_touch["at"]).alias("lag_us"),
        )
    )
