"""Queries that run each batch job on a dataset folder in a scratch lake and return its output."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    from_json,
    get_json_object,
    inline,
    json_object_keys,
    lit,
)
from cartwheel.operators.parsing import decode_value
from cartwheel.operators.tallies import union_all
from cartwheel.plans import maintenance, publishing, raw, release
from cartwheel.schema import EVENT, ITEM_TOPICS, SILVER, WIDE_PAYLOAD, struct_of
from cartwheel.scratch import ScratchFolder, materialize
from cartwheel.sources.datasets import read_silver, read_table, stream_table
from cartwheel.sources.lake import BULK_ROWS_PER_FILE, STREAMED_ROWS_PER_FILE, Lake
from cartwheel.sources.topics import FolderTopics, RecordedLog
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.jobs import UNTIL_CAUGHT_UP


def raw_table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the raw table, rerun the creation, and count rows per partition."""
    lake = _create_lake_with_raw(spark, data_dir)
    lake.namespace("raw")
    return raw.count_rows_per_partition(lake.raw.create().read())


def daily_topic_counts(
    spark: SparkSession, data_dir: str, *, pattern: str = ITEM_TOPICS
) -> DataFrame:
    """Load the retained log into the raw table as one batch; count events per topic and day."""
    lake = _create_bulk_lake(spark)
    raw.load_log(read_table(spark, data_dir, "topic_log"), lake.raw, pattern)
    return raw.count_rows_per_partition(lake.raw.read())


def partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a raw table that already has some of its events, keeping duplicates."""
    lake = _create_lake_with_raw(spark, data_dir)
    raw.load_log(read_table(spark, data_dir, "topic_log"), lake.raw)
    return raw.count_rows_per_partition(lake.raw.read())


def bounded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw events with the default rows-per-file limit; report the file layout."""
    lake = Lake.scratch(spark)
    lake.raw.append(read_table(spark, data_dir, "raw_events"))
    return maintenance.summarize_file_layout(lake.raw)


def append_bare_batch(
    spark: SparkSession, data_dir: str, *, today: dt.date = dt.date(2025, 3, 17)
) -> DataFrame:
    """Append a batch without timestamps and topics and one with both; count the stored rows."""
    lake = _create_bulk_lake(spark)
    raw.append_raw(read_table(spark, data_dir, "bare_events"), lake.raw, today)
    raw.append_raw(
        read_table(spark, data_dir, "raw_events").drop("date"), lake.raw, today
    )
    stored = lake.raw.read()
    return stored.groupBy("topic", "date", "event_type").agg(
        count("*").alias("row_count")
    )


def resume_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up from a crashed consumer's committed offsets; report each partition's backlog."""
    log = RecordedLog(read_table(spark, data_dir, "topic_log"))
    return raw.catch_up(
        log, read_table(spark, data_dir, "checkpoint_offsets"), _create_bulk_lake(spark)
    )


def backfill_raw_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from the log twice; count existing and added rows."""
    lake = _create_lake_with_raw(spark, data_dir)
    before = _snapshot_counts(lake.raw.read(), ["topic", "date"])
    for _ in range(2):
        raw.backfill_from_log(read_table(spark, data_dir, "topic_log"), lake.raw)
    added = col("rows_after") - col("rows_before")
    return (
        _compare_counts(before, lake.raw.read())
        .withColumn("rows_added", added)
        .drop("rows_after")
    )


def publish_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish shop activity; return each message's fields and payload keys."""
    text = decode_value(col("value"))
    wire_schema = struct_of(*EVENT[:-1], payload=WIDE_PAYLOAD)
    keys = array_join(json_object_keys(get_json_object(text, "$.payload")), ",")
    return (
        _publish_to_scratch_topics(spark, data_dir)
        .read()
        .select(
            "topic",
            inline(array(from_json(text, wire_schema))),
            keys.alias("payload_keys"),
        )
        .select(
            "topic", "event_id", "event_type", "timestamp", "payload.*", "payload_keys"
        )
    )


def publish_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish shop activity and count the messages per topic."""
    records = _publish_to_scratch_topics(spark, data_dir).read()
    return records.groupBy("topic").agg(count("*").alias("messages"))


def replay_raw_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw events to their topics and return the parsed messages."""
    topics = FolderTopics(spark, ScratchFolder(spark, "topics").path)
    publishing.replay_raw(read_table(spark, data_dir, "raw_events"), topics)
    event = from_json(decode_value(col("value")), EVENT)
    return (
        topics.read()
        .select("topic", inline(array(event)))
        .select("topic", "event_id", "event_type", "timestamp", "payload.*")
    )


def compact_raw_table(
    spark: SparkSession,
    data_dir: str,
    *,
    appends: int = 3,
    max_rows_per_file: int = STREAMED_ROWS_PER_FILE,
) -> DataFrame:
    """Append the raw events in several batches, compact the table, and report the file layout."""
    lake = Lake.scratch(spark)
    for batch in read_table(spark, data_dir, "raw_events").randomSplit(
        [1.0] * appends, seed=0
    ):
        lake.raw.append(batch)
    maintenance.compact(lake.raw, max_rows_per_file)
    return maintenance.summarize_file_layout(lake.raw)


def expire_raw_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = dt.date(2025, 3, 17),
    retention_days: int = 10,
) -> DataFrame:
    """Apply the retention period to the raw table; count rows per partition before and after."""
    lake = _create_lake_with_raw(spark, data_dir, managed=True)
    before = _snapshot_counts(lake.raw.read(), ["topic", "date"])
    maintenance.expire(lake.raw, run_date, retention_days)
    return _compare_counts(before, lake.raw.read())


def erase_user_events(
    spark: SparkSession, data_dir: str, *, user_ids: Collection[int] = (77, 1003, 1012)
) -> DataFrame:
    """Erase users from raw and silver; count the erased and remaining rows per layer and date."""
    lake = _create_lake_with_raw(spark, data_dir)
    lake.silver.append(read_silver(spark, data_dir))

    def read_layers() -> DataFrame:
        layers = {"raw": lake.raw, "silver": lake.silver}
        return union_all(
            table.read().select(lit(name).alias("layer"), "date")
            for name, table in layers.items()
        )

    before = _snapshot_counts(read_layers(), ["layer", "date"])
    maintenance.erase_users(lake, user_ids)
    return _compare_counts(before, read_layers()).select(
        "layer",
        "date",
        (col("rows_before") - col("rows_after")).alias("erased"),
        col("rows_after").alias("remaining"),
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, *, table: str = "events"
) -> DataFrame:
    """Load silver into the warehouse twice and read the table back."""
    warehouse = Warehouse.for_session(spark)
    for _ in range(2):
        warehouse.replace(table, read_silver(spark, data_dir))
    return warehouse.read(table)


def _create_bulk_lake(spark: SparkSession, managed: bool = False) -> Lake:
    return Lake.scratch(spark, raw_rows_per_file=BULK_ROWS_PER_FILE, managed=managed)


def _create_lake_with_raw(
    spark: SparkSession, data_dir: str, managed: bool = False
) -> Lake:
    lake = _create_bulk_lake(spark, managed)
    lake.raw.append(read_table(spark, data_dir, "raw_events"))
    return lake


def _publish_to_scratch_topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    topics = FolderTopics(spark, ScratchFolder(spark, "topics").path)
    publishing.send_activity(read_table(spark, data_dir, "shop_activity"), topics)
    return topics


def _snapshot_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize row counts per key so they remain readable after the table changes."""
    return materialize(rows.groupBy(*keys).agg(count("*").alias("rows_before")))


def _compare_counts(before: DataFrame, rows: DataFrame) -> DataFrame:
    """Combine the `before` counts with the counts of `rows`, using 0 for missing keys."""
    keys = before.drop("rows_before").columns
    return (
        union_all([before, rows.select(*keys, lit(1).alias("rows_after"))])
        .groupBy(*keys)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
        .fillna(0, ["rows_before", "rows_after"])
    )
