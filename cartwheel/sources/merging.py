"""Row-level upserts and deletes for partitioned tables whose format doesn't support MERGE."""

from collections.abc import Callable, Collection, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from cartwheel.scratch import snapshot
from cartwheel.sources.tables import Partition, PartitionedTable


def differs(incoming: Column, stored: Column) -> Column:
    """Check whether two row structs differ in any field. Field comparisons are null-safe."""
    return incoming != stored


def upsert(
    table: PartitionedTable,
    df: DataFrame,
    keys: Sequence[str],
    should_update: Callable[[Column, Column], Column] = differs,
) -> DataFrame:
    """Insert rows with new keys, and update matched rows where `should_update(incoming, stored)`.

    `df` must be unique by `keys`, and a key must never move between partitions. Only partitions
    (or buckets, for a bucketed table) with updates are rewritten; other inserts are appended.
    The operation is idempotent and safe to retry after an interruption. Returns the rows
    written, with `action` set to "inserted" or "updated".
    """
    table.recover()
    output_columns = [*table.schema.names, "action"]
    table, df = table.finest(df)
    columns = table.schema.names
    action = when(isnull("stored"), "inserted").when(
        should_update(struct(*columns), col("stored")), "updated"
    )
    # Deduplication leaves rows partitioned and sorted by key. Unlike a Parquet copy, persisting
    # preserves that layout, which avoids another shuffle and sort in the two joins.
    incoming_df = df.persist(StorageLevel.DISK_ONLY)
    try:
        matched_df = _read_matching_rows(
            table, table.partitions_of(incoming_df), incoming_df, keys
        )
        stored_df = matched_df.select(*keys, struct(*columns).alias("stored"))
        changes = snapshot(
            incoming_df.join(stored_df, list(keys), "left")
            .select(*columns, action.alias("action"))
            .filter(isnotnull("action")),
            touched=table.partition_set(),
            updated=table.partition_set(col("action") == "updated"),
        )
    finally:
        incoming_df.unpersist()

    updated_partitions = set(map(tuple, changes.measures["updated"]))
    insert_only_partitions = (
        set(map(tuple, changes.measures["touched"])) - updated_partitions
    )
    if updated_partitions:
        changed_df = changes.rows.filter(table.within(updated_partitions)).drop(
            "action"
        )
        unchanged_df = table.read(updated_partitions).join(
            changed_df, list(keys), "left_anti"
        )
        table.rewrite_partitions(
            unchanged_df.unionByName(changed_df), updated_partitions
        )
    if insert_only_partitions:
        table.append(changes.rows.filter(table.within(insert_only_partitions)))
    return changes.rows.select(*output_columns)


def insert_missing(table: PartitionedTable, df: DataFrame, keys: Sequence[str]) -> int:
    """Append rows whose keys aren't yet in their partition, and return the inserted row count."""
    table.recover()
    table, df = table.finest(df)
    incoming = snapshot(df, partitions=table.partition_set())
    stored_df = _read_matching_rows(
        table, incoming.measures["partitions"], incoming.rows, keys
    )
    inserted_count = table.append(
        incoming.rows.join(stored_df, list(keys), "left_anti")
    )
    incoming.folder.remove()
    return inserted_count


def delete_where(table: PartitionedTable, condition: Column) -> None:
    """Delete rows that match `condition`, rewriting only the affected partitions."""
    table.recover()
    affected_partitions = table.partitions_of(table.read().filter(condition))
    remaining_df = table.read(affected_partitions).filter(~condition.eqNullSafe(True))
    table.rewrite_partitions(remaining_df, affected_partitions, regroup=False)


def _read_matching_rows(
    table: PartitionedTable,
    partitions: Collection[Partition],
    incoming: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Read the rows in `partitions` whose keys appear in `incoming`.

    A semi-join lets Spark broadcast the batch if its measured size is small, which an outer join
    from the batch wouldn't allow. The stored partitions are then scanned without a shuffle.
    """
    return table.read(partitions).join(incoming, list(keys), "left_semi")
