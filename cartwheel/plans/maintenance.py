"""Table maintenance: compaction, retention, user erasure and schema evolution."""

import datetime as dt
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_date, floor
from pyspark.sql.types import StructType

from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import total, with_running_aggregates
from cartwheel.plans import marts
from cartwheel.schema import EVENT, EXTENDED_EVENT, QUARANTINE, RAW, struct_of
from cartwheel.scratch import materialize
from cartwheel.sources.lake import Lake
from cartwheel.sources.merging import delete_where
from cartwheel.sources.tables import FILE_GROUP, Partition, PartitionedTable


def summarize_file_layout(table: PartitionedTable) -> DataFrame:
    """Return the row count, data file count and maximum rows per file for each partition."""
    return _aggregate_file_stats(_count_rows_per_file(table), table)


def compact(table: PartitionedTable, max_rows_per_file: int) -> set[Partition]:
    """Compact each partition into full files and at most one partial file.

    Returns the rewritten partitions, skipping those that are already compact. A row's offset in its
    partition is derived from the row counts of the preceding files, so each output file can be
    assigned to a different task without sorting the partition.
    """
    table.recover()
    files = materialize(_count_rows_per_file(table))
    irregular_stats = _aggregate_file_stats(
        files.filter(col("rows") != max_rows_per_file), table
    )
    needs_compaction = (col("files") > 1) | (col("largest_file") > max_rows_per_file)
    partitions_to_compact = table.partitions_of(
        irregular_stats.filter(needs_compaction)
    )
    if not partitions_to_compact:
        return partitions_to_compact

    file_offsets = with_running_aggregates(
        files.filter(table.within(partitions_to_compact)),
        table.partition_by,
        ["file"],
        first_row=total(col("rows")),
    )
    rows = table.read(partitions_to_compact).select(
        "*", col("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    with_offsets = lookup(
        rows, materialize(file_offsets.select("file", "first_row")), ["file"]
    )
    file_group = floor((col("first_row") + col("row_index")) / max_rows_per_file)
    replace(table, max_rows_per_file=max_rows_per_file).rewrite_partitions(
        with_offsets.select(*table.schema.names, file_group.alias(FILE_GROUP)),
        partitions_to_compact,
    )
    return partitions_to_compact


def expire(
    table: PartitionedTable, run_date: dt.date, retention_days: int
) -> set[Partition]:
    """Drop and return the partitions dated more than `retention_days` before `run_date`.

    Partitions with a null date are kept because their age is unknown. No data is read.
    """
    if retention_days < 0:
        raise ValueError(f"retention_days must not be negative: {retention_days}")
    cutoff_date = (run_date - dt.timedelta(days=retention_days)).isoformat()
    date_index = table.partition_by.index("date")
    table.recover()
    expired = {
        p for p in table.partitions() if p[date_index] and p[date_index] < cutoff_date
    }
    table.drop_partitions(expired)
    return expired


def erase_users(lake: Lake, user_ids: Collection[int]) -> None:
    """Delete the given users from the lake's tables and marts, and exclude them from future loads.

    Users are added to the erasure list first, and deleted from silver only after it has been used
    to correct the item totals, so an interrupted call can be retried. Streaming checkpoints and
    append-mode views are managed by Spark and can't be edited; rebuild those from scratch.
    """
    user_ids = list(user_ids)
    requests = lake.spark.createDataFrame(
        [(uid,) for uid in set(user_ids)], "erased_id long"
    )
    new_requests = requests.join(lake.erasures.read(), "erased_id", "left_anti")
    lake.erasures.append(new_requests.withColumn("requested", current_date()))

    should_erase = col("user_id").isin(user_ids)
    versions = lake.mart_versions()
    if marts.ITEM_SALES in versions:
        lake.silver.recover()
        marts.withdraw_orders(lake, should_erase)
    for table in (*versions.values(), lake.silver, lake.dead_letters):
        if "user_id" in table.schema.names:
            delete_where(table, should_erase)
    for table in (lake.raw, lake.quarantine, lake.stream_quarantine):
        delete_where(table, col("payload.user_id").isin(user_ids))


def widen_event_schema(lake: Lake, event: StructType = EXTENDED_EVENT) -> Lake:
    """Widen the event schema of the raw and quarantine tables, and return the updated lake.

    Existing rows are not rewritten and read as null in the new fields. Stop ingestion while this
    runs.
    """
    for table, base_schema in ((lake.quarantine, QUARANTINE), (lake.raw, RAW)):
        table.widen(struct_of(*event, *base_schema[len(EVENT) :]))
    return replace(lake)


def _count_rows_per_file(table: PartitionedTable) -> DataFrame:
    file_path = col("_metadata.file_path").alias("file")
    return (
        table.read()
        .groupBy(*table.partition_by, file_path)
        .agg(count("*").alias("rows"))
    )


def _aggregate_file_stats(files: DataFrame, table: PartitionedTable) -> DataFrame:
    return files.groupBy(*table.partition_by).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("files"),
        F.max("rows").alias("largest_file"),
    )
