"""Incremental sessionization of user events from the live stream."""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import BooleanType, DateType, LongType, TimestampType
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.functions.times import utc_date
from cartwheel.operators.parsing import parse_typed_events
from cartwheel.operators.visits import (
    SESSION_GAP,
    aggregate_half_hour_spans,
    merge_visits,
)
from cartwheel.schema import ORDERED, struct_of
from cartwheel.sources.lake import Lake
from cartwheel.streaming.jobs import Pace, StreamJob, for_each_batch
from cartwheel.streaming.views import EVENT_TOPICS

SESSION_SCHEMA = struct_of(
    user_id=LongType(),
    start_ts=TimestampType(),
    end_ts=TimestampType(),
    events=LongType(),
    ordered=BooleanType(),
)
_KEYS = ("user_id", "start_ts")
_LAYOUT_SCHEMA = struct_of(start_day=DateType(), end_day=DateType())


@dataclass(frozen=True)
class LiveSessions(StreamJob):
    """Maintains one row per session, including open ones. Late events may extend or merge sessions.

    Spark's session windows either drop late events or emit all sessions in every batch, so this job
    uses its output table as state. The table is partitioned by each session's UTC start and end
    dates, so a batch reads only the partitions near its events, filtered to its own users.
    """

    name: str = "sessions"
    pattern: str = EVENT_TOPICS

    def writer(self, records: DataFrame, lake: Lake, trigger: Pace) -> DataStreamWriter:
        table = lake.live_table(self.name, _KEYS, SESSION_SCHEMA, _LAYOUT_SCHEMA)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            spans = aggregate_half_hour_spans(
                lake.without_erased(batch_df),
                count("*").alias("events"),
                bool_or(col("topic") == ORDERED).alias("ordered"),
            ).persist()
            try:
                # Read as of the previous batch so that a replay doesn't double-count events.
                existing_df = table.read(
                    batch_id,
                    spans.select("user_id"),
                    _overlaps_days(_collect_days_within_gap(spans)),
                )
                updates_df = merge_visits(
                    spans.drop("half_hour"), existing_df, events=F.sum, ordered=F.max
                )
                partition_cols = {
                    "start_day": utc_date("start_ts"),
                    "end_day": utc_date("end_ts"),
                }
                table.upsert(
                    updates_df.withColumns(partition_cols),
                    batch_id,
                    delete_if=col("is_absorbed"),
                )
            finally:
                spans.unpersist()

        events = parse_typed_events(records, "user_id", "event_ts")
        return for_each_batch(
            events.select("user_id", "event_ts", "topic"), trigger, merge_batch
        )

    def result(self, lake: Lake) -> DataFrame:
        return lake.live_rows(self.name)


def _collect_days_within_gap(spans: DataFrame) -> list[dt.date]:
    """Collect the UTC dates within `SESSION_GAP` of any span."""
    bounds = unix_micros("start_ts") - SESSION_GAP, unix_micros("end_ts") + SESSION_GAP
    days = [collect_set(utc_date(timestamp_micros(bound))) for bound in bounds]
    return spans.agg(array_union(*days)).first()[0]


def _overlaps_days(days: Collection[dt.date]) -> Column:
    """Match stored sessions overlapping any of `days`. Later versions only widen a session."""
    days_array = array(*map(lit, days)).cast("array<date>")
    return arrays_overlap(sequence("start_day", "end_day"), days_array)
