"""Keyed merge-on-read tables that a stream updates after every batch."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cartwheel.operators.ranking import first_per_group
from cartwheel.schema import struct_of
from cartwheel.sources.tables import PartitionedTable

GENERATION = "generation"


def build_versioned_schema(
    schema: StructType, partition_fields: Sequence[StructField] = ()
) -> StructType:
    """Return a live table's storage schema: `schema` plus version metadata and partition fields."""
    metadata_fields = struct_of(
        is_deleted=BooleanType(), batch_id=LongType(), **{GENERATION: LongType()}
    )
    return struct_of(*schema, *metadata_fields, *partition_fields)


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one current row per key, written by one job in numbered batches.

    Rewriting a large table every few seconds is too expensive, so each batch appends only its
    inserts, updates and deletes, tagged with the batch id, and readers select the latest version
    of each key. Replays are idempotent for readers because they append identical versions.
    Compaction removes superseded versions every `batches_per_generation` batches.

    Additional partition columns may follow the generation. The first must depend only on the key,
    and compaction covers only the values of that column that are still receiving writes.
    """

    versions: PartitionedTable
    keys: Sequence[str]
    batches_per_generation: int = 360

    @property
    def columns(self) -> list[str]:
        names = self.versions.schema.names
        return names[: names.index("is_deleted")]

    def create_view(self, name: str) -> None:
        """Create a catalog view of the current rows if it doesn't exist."""
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY batch_id DESC"
        self.versions.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join(self.columns)} "
            f"FROM (SELECT *, row_number() OVER ({window_spec}) AS age FROM {self.versions.name}) "
            "WHERE age = 1 AND NOT is_deleted"
        )

    def read(
        self,
        before_batch: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, or the table's state before `before_batch`.

        `among` filters by a semi-join on a subset of the key columns. `where` prunes the scan;
        if it matches one version of a key, it must also match all later versions.
        """
        versions_df = self.versions.read()
        if before_batch is not None:
            versions_df = versions_df.filter(col("batch_id") < before_batch)
        if where is not None:
            versions_df = versions_df.filter(where)
        if among is not None:
            versions_df = versions_df.join(among, among.columns, "left_semi")
        return (
            self._newest(versions_df).filter(~col("is_deleted")).select(*self.columns)
        )

    def upsert(
        self, df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Upsert a batch of changes, one row per key, deleting those that match `delete_if`."""
        generation = batch_id // self.batches_per_generation
        metadata_columns = {
            "is_deleted": (
                lit(False) if delete_if is None else delete_if.eqNullSafe(True)
            ),
            "batch_id": lit(batch_id),
            GENERATION: lit(generation),
        }
        self.versions.append(df.withColumns(metadata_columns))
        self._clear_superseded(generation)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_group(versions_df, self.keys, [desc("batch_id")])

    def _clear_superseded(self, generation: int) -> None:
        """Compact older generations: copy their latest versions to `generation`, then drop them."""
        partitions_by_generation = defaultdict(set)
        for partition in self.versions.partitions():
            partitions_by_generation[int(partition[0])].add(partition)
        active_subpartitions = {
            partition[1:2] for partition in partitions_by_generation[generation]
        }
        older_generations = [
            {
                partition
                for partition in partitions
                if partition[1:2] in active_subpartitions
            }
            for generation_id, partitions in sorted(partitions_by_generation.items())
            if generation_id < generation
        ]
        if not any(older_generations):
            return
        # Retain tombstones for one compaction so that a partial drop can't restore deleted rows.
        was_compacted = col("batch_id") < col(GENERATION) * self.batches_per_generation
        compacted_df = self._newest(
            self.versions.read(set().union(*older_generations))
        ).filter(~(col("is_deleted") & was_compacted))
        self.versions.append(compacted_df.withColumn(GENERATION, lit(generation)))
        for partitions in older_generations:
            self.versions.drop_partitions(partitions)
