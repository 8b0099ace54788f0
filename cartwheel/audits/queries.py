"""Query entry points that run each audit on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwheel.audits import delivery, messages, raw_rows
from cartwheel.operators.parsing import (
    RECORD_POSITION_COLUMNS,
    decode_value,
    filter_subscribed,
)
from cartwheel.sources.datasets import read_table
from cartwheel.sources.lake import Lake


def batch_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each non-empty consumer batch."""
    batch_offsets = read_table(spark, data_dir, "checkpoint_offsets")
    return delivery.compute_batch_sizes(
        read_table(spark, data_dir, "topic_log"), batch_offsets
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets in the log, which indicate lost messages."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, "topic_log"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event-to-broker delays for each item topic."""
    return delivery.summarize_arrival_delays(
        filter_subscribed(read_table(spark, data_dir, "topic_log"))
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the item topics' malformed messages and return their text and failure reason."""
    text = decode_value(col("value")).alias("message")
    return _store_and_read_dead_letters(spark, data_dir).select(
        *RECORD_POSITION_COLUMNS, "problem", text, "event_id"
    )


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that can be fully recovered from the item topics' malformed messages."""
    repaired = messages.repair_messages(_store_and_read_dead_letters(spark, data_dir))
    return repaired.select(
        *RECORD_POSITION_COLUMNS, "event_id", "event_type", "timestamp", "payload.*"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types on each item topic, and whether each key is in the schema."""
    return messages.detect_schema_drift(
        filter_subscribed(read_table(spark, data_dir, "topic_log"))
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and range of every payload field, per topic."""
    return raw_rows.profile_fields(read_table(spark, data_dir, "raw_events"))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids, both harmless replays and conflicting versions."""
    return raw_rows.find_duplicate_ids(read_table(spark, data_dir, "raw_events"))


def reconcile_report_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each complaint's reason code from whichever field contains it."""
    return raw_rows.extract_complaint_codes(read_table(spark, data_dir, "raw_events"))


def _store_and_read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.scratch(spark)
    messages.store_dead_letters(
        filter_subscribed(read_table(spark, data_dir, "topic_log")), lake
    )
    return lake.dead_letters.read()
