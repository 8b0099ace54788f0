"""Raw table ingestion: batch appends, backfills from the retained log, and crash recovery."""

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when
from pyspark.sql.types import StructType

from cartwheel.operators.joins import lookup
from cartwheel.operators.parsing import (
    RECORD_POSITION_COLUMNS,
    flatten_envelope,
    parse_events,
    filter_subscribed,
    with_default_topic,
    with_event_date,
)
from cartwheel.operators.ranking import first_per_group
from cartwheel.schema import ITEM_TOPICS, POSITION
from cartwheel.scratch import materialize
from cartwheel.sources.lake import Lake
from cartwheel.sources.tables import PartitionedTable
from cartwheel.sources.topics import Log

BatchCallback = Callable[[int, int], None]

_LOG = logging.getLogger(__name__)
_LOG_PARTITION_COLUMNS = ["topic", "partition"]


def log_batch(batch_id: int, rows: int) -> None:
    """Log the number of rows a batch appended. This is the default batch callback."""
    _LOG.info("batch %d appended %d rows", batch_id, rows)


def event_schema(table: PartitionedTable) -> StructType:
    """Return a raw table's schema without its partition columns."""
    return table.schema[: -len(table.partition_by)]


def append_raw(
    events: DataFrame,
    table: PartitionedTable,
    today: dt.date | None = None,
    batch: tuple[str, int] | None = None,
) -> int:
    """Append events partitioned by topic and event date, and return the row count.

    Events are not validated or deduplicated, and late events go to their event date's partition.
    `today` is used when there is no timestamp column and defaults to the current date. Missing
    fields are null.
    """
    with_partition_columns = with_default_topic(with_event_date(events, today))
    return table.append(with_partition_columns.to(table.schema), batch)


def write_batch(
    batch: DataFrame,
    batch_id: int,
    table: PartitionedTable,
    report: BatchCallback = log_batch,
    writer_id: str | None = None,
) -> int:
    """Append a micro-batch and report its row count. Empty batches are not written or reported.

    Transactional formats use `writer_id` to detect replayed batches.
    """
    if batch.isEmpty():
        return 0
    row_count = append_raw(
        batch, table, batch=(writer_id, batch_id) if writer_id else None
    )
    report(batch_id, row_count)
    return row_count


def load_log(
    records: DataFrame, table: PartitionedTable, pattern: str = ITEM_TOPICS
) -> int:
    """Parse and append the matching topics' records as one bounded batch."""
    parsed = parse_events(
        filter_subscribed(records, pattern), schema=event_schema(table)
    )
    return append_raw(flatten_envelope(parsed), table)


def backfill_from_log(
    records: DataFrame, table: PartitionedTable, pattern: str = ITEM_TOPICS
) -> int:
    """Append the first delivery of each event ID missing from the table; return the row count."""
    arrival_order = ("broker_ts", *RECORD_POSITION_COLUMNS)
    parsed = parse_events(
        filter_subscribed(records, pattern), schema=event_schema(table)
    )
    events = flatten_envelope(parsed, keep=arrival_order)
    first_deliveries = first_per_group(
        events.filter(col("event_id") != ""), ["event_id"], arrival_order
    )
    table.recover()
    existing_ids = table.read().select("event_id").distinct()
    return append_raw(
        first_deliveries.join(existing_ids, "event_id", "left_anti"), table
    )


def catch_up(
    log: Log, positions: DataFrame, lake: Lake, pattern: str = ITEM_TOPICS
) -> DataFrame:
    """Resume ingestion from a crashed consumer's last committed offsets in `positions`.

    The log is read once from those offsets. New offsets are committed to the lake after the rows
    are written, and later calls resume from them. Returns one row per log partition with the resume
    offset, the number of records ingested, how many of those the crashed run may already have
    written, and the next offset.
    """
    offsets_table = lake.table("raw", "positions", POSITION, ["batch_id"])
    committed = col("committed")
    offset = col("offset")
    checkpoints = materialize(
        positions.unionByName(offsets_table.read())
        .groupBy(*_LOG_PARTITION_COLUMNS)
        .agg(
            max_by("end_offset", when(committed, col("batch_id"))).alias(
                "resume_offset"
            ),
            F.max(when(~committed, col("end_offset"))).alias("attempted_offset"),
            F.max("batch_id").alias("last_batch"),
        )
    )
    checkpoint_rows = checkpoints.collect()
    resume_offsets = {
        (row.topic, row.partition): row.resume_offset for row in checkpoint_rows
    }
    start_offsets = {
        partition: resume_offsets.get(partition)
        for partition in log.partitions(pattern)
    }

    # Materialize so the report matches the table even as new records arrive.
    backlog = materialize(log.read_from(start_offsets))
    counts = (
        lookup(backlog, checkpoints, _LOG_PARTITION_COLUMNS, "left")
        .groupBy(*_LOG_PARTITION_COLUMNS)
        .agg(
            count("*").alias("ingested"),
            count_if(offset < col("attempted_offset")).alias("redelivered"),
            (F.max(offset) + 1).alias("next_offset"),
        )
    )
    partitions = lake.spark.createDataFrame(
        [(*partition, start) for partition, start in start_offsets.items()],
        "topic string, partition int, resume_offset long",
    )
    report = materialize(
        partitions.join(counts, _LOG_PARTITION_COLUMNS, "left")
        .fillna(0, ["ingested", "redelivered"])
        .withColumn("next_offset", coalesce("next_offset", "resume_offset"))
    )

    load_log(backlog, lake.raw, pattern)
    commit_columns = {
        "end_offset": col("next_offset"),
        "committed": lit(True),
        "batch_id": lit(
            max((row.last_batch + 1 for row in checkpoint_rows), default=0)
        ),
    }
    offsets_table.append(report.withColumns(commit_columns))
    return report


def count_rows_per_partition(raw: DataFrame, name: str = "row_count") -> DataFrame:
    """Count raw rows per topic and date."""
    return raw.groupBy("topic", "date").agg(count("*").alias(name))
