"""Queries that apply each row-level operator to a table in a dataset directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cartwheel.operators import envelope, parsing
from cartwheel.operators.parsing import RECORD_POSITION_COLUMNS
from cartwheel.sources.datasets import read_table

_FLAT_EVENT_COLUMNS = ("event_id", "event_type", "timestamp", "payload.*")


def topic_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each topic that matches the default subscription."""
    records = parsing.filter_subscribed(read_table(spark, data_dir, "topic_log"))
    return records.groupBy("topic").agg(count("*").alias("records"))


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the topic log as text."""
    text = parsing.decode_value(col("value")).alias("message")
    return read_table(spark, data_dir, "topic_log").select(
        *RECORD_POSITION_COLUMNS, text
    )


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message in the topic log. Missing or malformed fields are null."""
    parsed = parsing.parse_events(read_table(spark, data_dir, "topic_log"))
    return parsing.flatten_envelope(parsed, keep=RECORD_POSITION_COLUMNS).select(
        *RECORD_POSITION_COLUMNS, *_FLAT_EVENT_COLUMNS
    )


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's four envelope fields and its topic. The payload stays nested."""
    return parsing.flatten_envelope(
        parsing.parse_events(read_table(spark, data_dir, "topic_log"))
    )


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw event's partition date from its timestamp."""
    events = read_table(spark, data_dir, "raw_events").select("event_id", "timestamp")
    return parsing.with_event_date(events)


def fallback_date(
    spark: SparkSession, data_dir: str, *, today: dt.date = dt.date(2025, 3, 17)
) -> DataFrame:
    """Use the processing date as the partition date for events without a timestamp column."""
    events = read_table(spark, data_dir, "bare_events")
    return parsing.with_event_date(events, today).drop("payload")


def default_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the default topic to events without a topic column."""
    return parsing.with_default_topic(read_table(spark, data_dir, "bare_events")).drop(
        "payload"
    )


def build_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert shop activity to event envelopes with wire-format timestamp strings."""
    return envelope.to_envelope(read_table(spark, data_dir, "shop_activity")).select(
        *_FLAT_EVENT_COLUMNS
    )


def shape_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert shop activity to envelopes, keeping only the payload fields for each event's type."""
    events = envelope.to_envelope(read_table(spark, data_dir, "shop_activity"))
    return envelope.shape_payload(events).select(*_FLAT_EVENT_COLUMNS)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize shop activity to messages and return each message's topic and JSON text."""
    messages = envelope.activity_to_messages(
        read_table(spark, data_dir, "shop_activity")
    )
    return messages.select("topic", parsing.decode_value(col("value")).alias("message"))
