"""Queries that run a streaming job over a dataset's full topic log and return its output."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.parsing import is_subscribed
from cartwheel.operators.tallies import union_all
from cartwheel.plans.raw import count_rows_per_partition
from cartwheel.scratch import materialize
from cartwheel.sources.datasets import read_silver, read_table, stream_table
from cartwheel.sources.lake import Lake
from cartwheel.streaming import views
from cartwheel.streaming.jobs import UNTIL_CAUGHT_UP, StreamJob
from cartwheel.streaming.rehearsal import StreamSimulator, split_by_arrival_time
from cartwheel.streaming.sessions import LiveSessions


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and return the record count, bytes and next offset per log partition."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "topic_log")
    views.LOG_PROGRESS.start(records, lake, UNTIL_CAUGHT_UP).awaitTermination()
    return views.LOG_PROGRESS.result(lake)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per topic in five-minute tumbling event-time windows."""
    return _run_simulation(spark, data_dir, views.WINDOW_COUNTS)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue per category in one-hour windows sliding every 15 minutes."""
    return _run_simulation(spark, data_dir, views.SLIDING_REVENUE)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by ID, returning the log position of one record for each."""
    return _run_simulation(spark, data_dir, views.FIRST_DELIVERIES)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events, extending and merging sessions as late events arrive."""
    return _run_simulation(spark, data_dir, LiveSessions())


def stream_cart_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cart saves to the orders that follow within an hour."""
    return _run_simulation(spark, data_dir, views.CART_ORDER_MATCHES)


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items remaining in each user's cart at the end of the log."""
    return _run_simulation(spark, data_dir, views.OPEN_CARTS)


def stream_item_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counters per item, which stay exact despite one replayed batch."""
    return _run_simulation(spark, data_dir, views.ITEM_COUNTERS, crash_in=2)


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour windows in which three or more users reported the same item."""
    return _run_simulation(spark, data_dir, views.COMPLAINT_ALERTS)


def stream_order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check live orders against each item's median price in the staged history."""
    return _run_simulation(
        spark, data_dir, views.build_price_check_job(read_silver(spark, data_dir))
    )


def _run_simulation(
    spark: SparkSession, data_dir: str, job: StreamJob, crash_in: int | None = None
) -> DataFrame:
    topic_log = read_table(spark, data_dir, "topic_log")
    return StreamSimulator(job, Lake.scratch(spark)).play(
        split_by_arrival_time(topic_log), crash_in
    )
