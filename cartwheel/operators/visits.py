"""Sessionize user events into visits, split by inactivity gaps of more than 30 minutes.

A user's events in the same half-hour bucket always belong to the same visit, so they are first
pre-aggregated map-side into one span per user and bucket. The window that merges spans into visits
then processes at most 48 rows per user and day, however many events a bot sends.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from cartwheel.functions.events import EVENT_ORDER
from cartwheel.functions.times import MINUTE, period_number
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import latest, with_running_aggregates

SESSION_GAP = 30 * MINUTE


def aggregate_half_hour_spans(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `start_ts`, `end_ts` and any extra aggregates per user and half-hour bucket."""
    return events.groupBy("user_id", _half_hour_bucket()).agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        *aggregates,
    )


def number_visits(spans: DataFrame) -> DataFrame:
    """Add a 1-based, per-user `visit_no` to activity spans. The spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    active_until = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_micros("start_ts") - unix_micros(active_until)
    return (
        spans.withColumn("opens", when(gap <= SESSION_GAP, 0).otherwise(1))
        .withColumn("visit_no", F.sum("opens").over(user_window))
        .drop("opens")
    )


def merge_visits(
    new_spans: DataFrame,
    existing_visits: DataFrame,
    **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Return the visits that new spans create or update, and the existing visits they absorb.

    Both inputs have user_id, start_ts, end_ts and the columns in `aggregations`, which maps each
    column to its aggregate function. The result has one row per user and start_ts, and
    `is_absorbed` flags visits that were merged into an earlier one.
    """
    spans = new_spans.withColumn("is_fresh", lit(True)).unionByName(
        existing_visits.withColumn("is_fresh", lit(False))
    )
    visit_window = Window.partitionBy("user_id", "visit_no")
    return (
        number_visits(spans)
        .select(
            "user_id",
            "start_ts",
            "is_fresh",
            F.max("end_ts").over(visit_window).alias("end_ts"),
            *(
                agg_fn(name).over(visit_window).alias(name)
                for name, agg_fn in aggregations.items()
            ),
            F.max("is_fresh").over(visit_window).alias("is_changed"),
            (col("start_ts") > F.min("start_ts").over(visit_window)).alias(
                "is_absorbed"
            ),
        )
        .filter(col("is_changed") & ~(col("is_fresh") & col("is_absorbed")))
        .dropDuplicates(["user_id", "start_ts"])
    )


def with_visits(events: DataFrame) -> DataFrame:
    """Add the per-user `visit_no` to each event."""
    keys = ["user_id", "half_hour"]
    visit_numbers = number_visits(aggregate_half_hour_spans(events)).select(
        *keys, "visit_no"
    )
    return lookup(events.select("*", _half_hour_bucket()), visit_numbers, keys).drop(
        "half_hour"
    )


def with_previous_in_visit(events: DataFrame, column: str) -> DataFrame:
    """Add `previous`, the value of `column` on the visit's previous event, and the gap `pause`.

    Both are null on the first event of a visit. `pause` is in microseconds.
    """
    projected = events.select("user_id", *EVENT_ORDER, column)
    prev_event = latest(struct("event_ts", column))
    gap = unix_micros("event_ts") - unix_micros("before.event_ts")
    return with_running_aggregates(
        projected, ["user_id"], EVENT_ORDER, before=prev_event
    ).select(
        *projected.columns,
        when(gap <= SESSION_GAP, col("before")[column]).alias("previous"),
        when(gap <= SESSION_GAP, gap).alias("pause"),
    )


def _half_hour_bucket() -> Column:
    return period_number("event_ts", SESSION_GAP).alias("half_hour")
