"""Tables with hash-bucketed partitions, which reduce the data rewritten by an upsert."""

from collections.abc import Collection
from dataclasses import dataclass, fields, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructType

from cartwheel.schema import struct_of
from cartwheel.sources.tables import Partition, PartitionedTable

BUCKET = "bucket"


@dataclass(frozen=True, kw_only=True)
class BucketedTable(PartitionedTable):
    """A table that splits each partition into up to `buckets` folders by the hash of `bucket_by`.

    Callers still read and write whole partitions. Buckets are only exposed to upserts via `finest`.
    """

    bucket_by: str
    buckets: int

    def create(self) -> Self:
        return replace(self, schema=self._stored.create().schema[:-1])

    def widen(self, schema: StructType) -> Self:
        self._stored.widen(replace(self, schema=schema)._stored.schema)
        return self.create()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return super().read(partitions).drop(BUCKET)

    def finest(self, rows: DataFrame) -> tuple[PartitionedTable, DataFrame]:
        return self._stored.finest(self._bucketed(rows))

    def partitions(self) -> set[Partition]:
        return {bucket[:-1] for bucket in self._stored.partitions()}

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> int:
        return self._stored.append(self._bucketed(rows), batch)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] = (),
        regroup: bool = True,
    ) -> set[Partition]:
        written_buckets = self._stored.replace_partitions(self._bucketed(rows))
        replaced = {bucket[:-1] for bucket in written_buckets}
        self._stored.drop_partitions(
            self._buckets_of({*partitions, *replaced}) - written_buckets
        )
        return replaced

    def rewrite_partitions(
        self, rows: DataFrame, partitions: Collection[Partition], regroup: bool = True
    ) -> None:
        self._stored.rewrite_partitions(
            self._bucketed(rows), self._buckets_of(partitions), regroup
        )

    def recover(self) -> None:
        self._stored.recover()

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        self._stored.drop_partitions(self._buckets_of(partitions))

    @cached_property
    def _stored(self) -> PartitionedTable:
        settings = {
            field.name: getattr(self, field.name) for field in fields(PartitionedTable)
        }
        return replace(
            PartitionedTable(**settings),
            schema=struct_of(*self.schema, **{BUCKET: IntegerType()}),
            partition_by=(*self.partition_by, BUCKET),
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(self.bucket_by), lit(self.buckets))
        return rows.withColumn(BUCKET, bucket.cast("int"))

    def _buckets_of(self, partitions: Collection[Partition]) -> set[Partition]:
        return {
            bucket for bucket in self._stored.partitions() if bucket[:-1] in partitions
        }
