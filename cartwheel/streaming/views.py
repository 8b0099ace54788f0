"""Live views of the topics.

No view uses a watermark. Events arrive weeks late and some are timestamped years in the future, so
any watermark would drop valid events. The trade-off is state that grows with the number of keys.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    unix_micros,
    when,
    window,
)

from cartwheel.functions.money import order_value, sum_or_zero
from cartwheel.functions.times import HOUR, period_number
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import exact_quantiles
from cartwheel.operators.parsing import RECORD_POSITION_COLUMNS, parse_typed_events
from cartwheel.schema import (
    EVENT_TYPES,
    ITEM_TOPICS,
    ORDERED,
    REPORTED,
    REVENUE,
    SAVED,
    VIEWED,
)
from cartwheel.scratch import materialize
from cartwheel.streaming.jobs import AppendedView, JoinedView, UpdatedView

EVENT_TOPICS = "|".join(EVENT_TYPES)
CART_TOPICS = f"{SAVED}|{ORDERED}"
PRICE_CHECK = "checked_prices"


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key over the lifetime of the stream.

    Streaming deduplication has no map-side step, so a message resent repeatedly by a stuck producer
    would overload one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def log_progress(records: DataFrame) -> DataFrame:
    """Track the record count, bytes read and next offset for each log partition."""
    return records.groupBy("topic", "partition").agg(
        count("*").alias("records"),
        sum_or_zero(octet_length("value")).alias("bytes"),
        (F.max("offset") + 1).alias("next_offset"),
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """Return the log position of one record per event ID, however late its duplicates arrive."""
    events = parse_typed_events(records).filter(col("event_id") != "")
    return deduplicate_stream(
        events.select("event_id", *RECORD_POSITION_COLUMNS), ["event_id"]
    )


def window_counts(records: DataFrame) -> DataFrame:
    """Count records per topic in five-minute tumbling event-time windows."""
    return (
        parse_typed_events(records, "event_ts")
        .groupBy(
            "topic", window("event_ts", "5 minutes")["start"].alias("window_start")
        )
        .agg(count("*").alias("events"))
    )


def sliding_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate deduplicated orders, units and revenue per category and one-hour sliding window."""
    sales = (
        parse_typed_events(orders, "event_ts", "price")
        .filter((col("event_id") != "") & (col("quantity") > 0))
        .select("event_id", "event_ts", "category", "price", "quantity")
    )
    return (
        _explode_sliding_windows(deduplicate_stream(sales, sales.columns))
        .groupBy("window_start", "category")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(order_value()).cast(REVENUE).alias("revenue"),
        )
    )


def item_counters(records: DataFrame) -> DataFrame:
    """Compute running totals per item, counting every record once."""
    topic = col("topic")
    quantity = col("quantity")
    return (
        parse_typed_events(records, "item_id")
        .groupBy("item_id")
        .agg(
            count("*").alias("events"),
            count_if(topic == VIEWED).alias("views"),
            count_if(topic == SAVED).alias("saves"),
            count_if(topic == ORDERED).alias("orders"),
            sum_or_zero(when((topic == ORDERED) & (quantity > 0), quantity)).alias(
                "units"
            ),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def cart_states(records: DataFrame) -> DataFrame:
    """Return the latest save and order times per user and item, regardless of arrival order."""
    topic = col("topic")
    event_ts = col("event_ts")
    return (
        parse_typed_events(records, "user_id", "item_id", "event_ts")
        .groupBy("user_id", "item_id")
        .agg(
            F.max(when(topic == SAVED, event_ts)).alias("saved_at"),
            F.max(when(topic == ORDERED, event_ts)).alias("last_ordered_at"),
        )
    )


def has_left_cart() -> Column:
    """Match `cart_states` rows that have no save later than their last order."""
    return isnull("saved_at") | (col("saved_at") <= col("last_ordered_at"))


def complaint_alerts(reports: DataFrame, min_reporters: int = 3) -> DataFrame:
    """Find one-hour sliding windows where an item has `min_reporters` or more unique reporters."""
    keys = ["item_id", "window_start"]
    windowed = _explode_sliding_windows(
        parse_typed_events(reports, "user_id", "item_id", "event_ts")
    )
    # Streaming doesn't support distinct counts, and a set of users per item would be unbounded.
    # Instead, union in one row per new reporter; only those rows have a non-null user_id.
    new_reporters = deduplicate_stream(
        windowed.select(*keys, "user_id"), [*keys, "user_id"]
    )
    return (
        windowed.select(*keys, "event_ts")
        .unionByName(new_reporters, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("user_id").alias("reporters"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .filter(col("reporters") >= min_reporters)
    )


def cart_order_matches(records: DataFrame, salts: int = 8) -> DataFrame:
    """Join each save to every order for the same user and item that follows within an hour.

    The join key includes an hourly bucket, so a high-volume user's history is spread over many keys
    and events are compared only within the same or adjacent hours. To further reduce skew, each
    hour's saves are salted across `salts` keys, and orders are replicated to every salt.
    """
    events = parse_typed_events(records, "user_id", "item_id", "event_ts").filter(
        col("event_id") != ""
    )

    def prepare_join_side(topic: str, id_alias: str, timestamp_alias: str) -> DataFrame:
        topic_events = events.filter(col("topic") == topic).select(
            "user_id",
            "item_id",
            col("event_id").alias(id_alias),
            col("event_ts").alias(timestamp_alias),
        )
        deduplicated_df = deduplicate_stream(topic_events, topic_events.columns)
        return deduplicated_df.withColumn("hour", period_number(timestamp_alias, HOUR))

    candidate_hours = explode(array("hour", col("hour") + 1))
    saves = prepare_join_side(SAVED, "save_id", "saved_at").withColumn(
        "hour", candidate_hours
    )
    saves = saves.withColumn("salt", pmod(F.hash("save_id", "saved_at"), lit(salts)))
    all_salts = explode(lit(list(range(salts))))
    orders = prepare_join_side(ORDERED, "order_id", "ordered_at").withColumn(
        "salt", all_salts
    )
    delay_micros = unix_micros("ordered_at") - unix_micros("saved_at")
    return (
        saves.join(orders, ["user_id", "item_id", "hour", "salt"])
        .filter(delay_micros.between(0, HOUR))
        .drop("hour", "salt")
    )


def compute_median_prices(events: DataFrame) -> DataFrame:
    """Compute the lower median of each item's positive prices in the staged history."""
    priced_events = events.filter(col("price") > 0)
    return exact_quantiles(priced_events, ["item_id"], "price", {"usual_price": 50})


def checked_prices(orders: DataFrame, usual: DataFrame) -> DataFrame:
    """Classify each order's price: low if under half the usual price, high if over double."""
    price = col("price")
    usual_price = col("usual_price")
    verdict = (
        when(usual_price.isNull(), "unknown")
        .when(price * 2 < usual_price, "low")
        .when(price > usual_price * 2, "high")
        .otherwise("ok")
    )
    return lookup(
        parse_typed_events(orders, "item_id", "price"), usual, ["item_id"], "left"
    ).select(
        "partition",
        "offset",
        "item_id",
        "price",
        "usual_price",
        verdict.alias("verdict"),
    )


def build_price_check_job(history: DataFrame) -> AppendedView:
    """Build a job that checks live orders against median prices precomputed once from `history`."""
    median_prices = materialize(compute_median_prices(history))
    return AppendedView(
        PRICE_CHECK, ORDERED, partial(checked_prices, usual=median_prices)
    )


def _explode_sliding_windows(events: DataFrame) -> DataFrame:
    """Explode each event into its four one-hour windows (15-minute slide) by `window_start`."""
    return events.withColumn(
        "window_start", window("event_ts", "1 hour", "15 minutes")["start"]
    )


FIRST_DELIVERIES = AppendedView("first_deliveries", ITEM_TOPICS, first_deliveries)
CART_ORDER_MATCHES = JoinedView("cart_order_matches", CART_TOPICS, cart_order_matches)
LOG_PROGRESS = UpdatedView("log_progress", ".*", log_progress, ("topic", "partition"))
WINDOW_COUNTS = UpdatedView(
    "window_counts", ITEM_TOPICS, window_counts, ("topic", "window_start")
)
ITEM_COUNTERS = UpdatedView("item_counters", EVENT_TOPICS, item_counters, ("item_id",))
SLIDING_REVENUE = UpdatedView(
    "sliding_revenue", ORDERED, sliding_revenue, ("window_start", "category")
)
COMPLAINT_ALERTS = UpdatedView(
    "complaint_alerts", REPORTED, complaint_alerts, ("item_id", "window_start")
)
OPEN_CARTS = UpdatedView(
    "open_carts",
    CART_TOPICS,
    cart_states,
    ("user_id", "item_id"),
    delete_if=has_left_cart,
)

# Views whose only input is the topics.
ALL = (
    LOG_PROGRESS,
    FIRST_DELIVERIES,
    WINDOW_COUNTS,
    SLIDING_REVENUE,
    ITEM_COUNTERS,
    OPEN_CARTS,
    COMPLAINT_ALERTS,
    CART_ORDER_MATCHES,
)
