"""Data lake layout: table definitions, names and storage locations."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from cartwheel.files import (
    to_absolute_uri,
    list_matching_names,
    path_exists,
    read_text_line,
    write_text_line,
)
from cartwheel.schema import (
    DEAD_LETTER,
    ERASURE,
    QUARANTINE,
    RAW,
    SILVER,
    STREAM_QUARANTINE,
)
from cartwheel.scratch import ScratchFolder, register_cleanup
from cartwheel.sources.buckets import BucketedTable
from cartwheel.sources.daily_marts import COMMIT_LOG_SCHEMA, DailyMart
from cartwheel.sources.live_tables import GENERATION, LiveTable, build_versioned_schema
from cartwheel.sources.tables import PartitionedTable, to_sql_literal

LAYERS = ("raw", "silver", "marts")

# The default raw file size suits a ten-second micro-batch. Bulk loads use a higher limit.
STREAMED_ROWS_PER_FILE = 1_000
BULK_ROWS_PER_FILE = 5_000_000

_MERGES_PER_GENERATION = 30


@dataclass(frozen=True)
class Lake:
    """A data lake with three catalog namespaces under `root`, which may be any Hadoop URI.

    `raw` holds events as ingested, `silver` validated and deduplicated events, and `marts` derived
    tables. Tables and namespaces are created on first use. `prefix` is prepended to namespace
    names so that several lakes can share a catalog. Tables are external unless `managed` is set.

    `silver_buckets` is the number of hash buckets on event id per date in a new silver table.
    Bucketing suits continuous staging. The bucket count is fixed when the table is created.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    format: str = "parquet"
    managed: bool = False
    raw_rows_per_file: int = STREAMED_ROWS_PER_FILE
    silver_buckets: int = 1

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> "Lake":
        """Create an empty temporary lake in the cluster's shared directory."""
        root = ScratchFolder(spark, "lake").path
        lake = cls(spark, root, prefix=f"scratch_{uuid.uuid4().hex[:12]}_", **options)

        def drop_namespaces() -> None:
            for layer in LAYERS:
                spark.sql(f"DROP DATABASE IF EXISTS {lake.prefix}{layer} CASCADE")

        register_cleanup(drop_namespaces)
        return lake

    @cached_property
    def raw(self) -> PartitionedTable:
        """All ingested events, including duplicate and invalid ones, by topic and date."""
        return self.table(
            "raw", "events", RAW, ["topic", "date"], self.raw_rows_per_file
        )

    @cached_property
    def silver(self) -> PartitionedTable:
        """Flattened, typed and validated events, deduplicated within each date."""
        bucket_count_path = self.path("silver", "_event_buckets")
        if not path_exists(self.spark, self.path("silver", "events")):
            write_text_line(self.spark, bucket_count_path, str(self.silver_buckets))
        num_buckets = int(read_text_line(self.spark, bucket_count_path) or 1)
        bucket_options = (
            {"bucket_by": "event_id", "buckets": num_buckets} if num_buckets > 1 else {}
        )
        return self.table("silver", "events", SILVER, ["date"], **bucket_options)

    @cached_property
    def quarantine(self) -> PartitionedTable:
        """Raw rows rejected by staging, with the validation rules they failed."""
        return self.table("silver", "quarantine", QUARANTINE, ["date"])

    @cached_property
    def stream_quarantine(self) -> PartitionedTable:
        """Records rejected by continuous staging, with the validation rules they failed."""
        return self.table(
            "silver", "stream_quarantine", STREAM_QUARANTINE, ["arrival_date"]
        )

    @cached_property
    def dead_letters(self) -> PartitionedTable:
        """The original bytes of messages that had parse errors."""
        return self.table("raw", "dead_letters", DEAD_LETTER, ["arrival_date"])

    @cached_property
    def erasures(self) -> PartitionedTable:
        """The suppression list of erased users, whose data must not be reintroduced."""
        return self.table("silver", "erasures", ERASURE, ["requested"])

    def without_erased(self, df: DataFrame, user_column: str = "user_id") -> DataFrame:
        """Filter out rows that belong to erased users."""
        if not path_exists(self.spark, self.path("silver", "erasures")):
            return df
        is_erased = col(user_column) == col("erased_id")
        return df.join(self.erasures.read(), is_erased, "left_anti")

    def namespace(self, layer: str) -> str:
        """Create a layer's namespace if needed, verify that it is listed, and return its name."""
        name = f"{self.prefix}{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {to_sql_literal(self.path(layer))}"
        )
        if not self.spark.sql(f"SHOW DATABASES LIKE {to_sql_literal(name)}").collect():
            raise RuntimeError(
                f"The catalog doesn't list the namespace {name} after creating it."
            )
        return name

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        max_rows_per_file: int = BULK_ROWS_PER_FILE,
        **bucket_options: str | int,
    ) -> PartitionedTable:
        """Get or create a partitioned table in the given layer."""
        return (BucketedTable if bucket_options else PartitionedTable)(
            self.spark,
            f"{self.namespace(layer)}.{name}",
            schema,
            tuple(partition_by),
            location=None if self.managed else self.path(layer, name),
            format=self.format,
            max_rows_per_file=max_rows_per_file,
            **bucket_options,
        ).create()

    def live_table(
        self,
        name: str,
        keys: Sequence[str],
        schema: StructType,
        partition_fields: Sequence[StructField] = (),
    ) -> LiveTable:
        """Get or create an incrementally updated mart, partitioned by `partition_fields`.

        Its current rows are exposed to SQL users through the view `marts.NAME`.
        """
        versioned_schema = build_versioned_schema(schema, partition_fields)
        schema_path = self.path("marts", "_schemas", name)
        if not read_text_line(self.spark, schema_path):
            write_text_line(self.spark, schema_path, versioned_schema.json())
        table = LiveTable(self._versions(name, versioned_schema), keys)
        table.create_view(f"{self.prefix}marts.{name}")
        return table

    def daily_mart(
        self, name: str, keys: Sequence[str], schema: StructType
    ) -> DailyMart:
        """Get or create a mart that each day's staged data is merged into."""
        live_table = self.live_table(name, keys, schema)
        commit_log = self.table(
            "marts", f"{name}_ledger", COMMIT_LOG_SCHEMA, ["batch_id"]
        )
        return DailyMart(
            replace(live_table, batches_per_generation=_MERGES_PER_GENERATION),
            commit_log,
        )

    def mart_versions(self) -> dict[str, PartitionedTable]:
        """Return the versions table of every live table and daily mart, across all jobs."""
        schemas_dir = self.path("marts", "_schemas")
        return {
            name: self._versions(name, StructType.fromJson(json.loads(schema_json)))
            for name in list_matching_names(self.spark, f"{schemas_dir}/*")
            if (schema_json := read_text_line(self.spark, f"{schemas_dir}/{name}"))
        }

    def live_rows(self, name: str) -> DataFrame:
        """Refresh a live table and return its current rows."""
        self.spark.catalog.refreshTable(f"{self.prefix}marts.{name}_versions")
        return self.spark.table(f"{self.prefix}marts.{name}")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return self.path("checkpoints", job_name)

    def path(self, *parts: str) -> str:
        """Build a URI under the lake root."""
        return "/".join([self._root_uri, *parts])

    def _versions(self, name: str, versioned_schema: StructType) -> PartitionedTable:
        partition_by = versioned_schema.names[
            versioned_schema.names.index(GENERATION) :
        ]
        return self.table("marts", f"{name}_versions", versioned_schema, partition_by)

    @cached_property
    def _root_uri(self) -> str:
        return to_absolute_uri(self.spark, self.root).rstrip("/")
