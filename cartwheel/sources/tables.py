"""Partitioned catalog tables: create, append, and overwrite or drop whole partitions."""

import json
import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegerType, LongType, StructType

from cartwheel.files import (
    ensure_folder,
    list_matching_names,
    path_exists,
    read_text_line,
    write_text_line,
)
from cartwheel.scratch import snapshot
from cartwheel.session import SMALL_FILE_SCANS, configured, filter_unset_settings

# A partition's values as strings, in the order of the table's partition columns.
Partition = tuple[str | None, ...]

# Optional repartitioning column whose value determines which rows are written by the same task.
FILE_GROUP = "_file_group"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REWRITE_MARKER = "_pending_rewrite"
_SCHEMA_FILE_PREFIX = "_schema_"

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table whose partition columns come last in `schema`.

    The table is external if `location` is set, and managed otherwise. Empty strings in partition
    columns are stored as null. A `max_rows_per_file` of 0 means no limit.
    """

    spark: SparkSession
    name: str
    schema: StructType
    partition_by: tuple[str, ...]
    location: str | None = None
    format: str = "parquet"
    compression: str = "snappy"
    max_rows_per_file: int = 0

    def create(self) -> Self:
        """Create the table if it doesn't exist, registering any partitions at its location.

        Returns the table with its current schema, including any changes made by `widen`.
        """
        widened_schema = self.location and _read_widened_schema(
            self.spark, self.location
        )
        table = replace(self, schema=widened_schema) if widened_schema else self
        if not self.spark.catalog.tableExists(self.name):
            table._register(self.name)
        elif (
            widened_schema
            and self.spark.table(self.name).schema.toDDL() != widened_schema.toDDL()
        ):
            # Fully register the new table before the swap so a crash can't leave partitions out.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_widened")
            table._register(f"{self.name}_widened")
            self.spark.sql(f"DROP TABLE {self.name}")
            self.spark.sql(f"ALTER TABLE {self.name}_widened RENAME TO {self.name}")
        return table

    def widen(self, schema: StructType) -> Self:
        """Evolve the schema (new fields at any depth, int to long) and return the updated table.

        No data is rewritten, since Spark reads old Parquet files with the wider schema. The schema
        is saved to a sidecar file first, so `create` can finish an interrupted call in any catalog.
        """
        if not self.location or self.format != "parquet":
            raise ValueError(
                f"Only external Parquet tables can be widened, not {self.name}."
            )
        current_table = self.create()
        if not _is_widening(current_table.schema, schema):
            raise ValueError(
                f"The new schema of {self.name} would lose fields or values."
            )
        if schema != current_table.schema:
            schema_path_prefix = f"{self.location}/{_SCHEMA_FILE_PREFIX}"
            version = len(list_matching_names(self.spark, f"{schema_path_prefix}*"))
            write_text_line(
                self.spark, f"{schema_path_prefix}{version:06d}", schema.json()
            )
        return self.create()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read all or selected partitions, refreshing first to pick up other sessions' writes."""
        _check_no_pending_rewrite(self.spark, self.folder)
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(self.within(partitions))

    def finest(self, df: DataFrame) -> tuple["PartitionedTable", DataFrame]:
        """Return the table at its finest rewrite granularity, and `df` projected to its columns."""
        return self, df.select(*self.schema.names)

    def file_marks(self, column: str) -> dict[str | None, str]:
        """Map each value of a partition column to a fingerprint that changes with its files.

        The files are only listed, never opened.
        """
        _check_no_pending_rewrite(self.spark, self.folder)
        files_df = self.spark.read.format("binaryFile").load(
            self.folder, recursiveFileLookup=True
        )
        partition_dir = regexp_extract("path", f".*/({column}=[^/]*)/", 1)
        listing_hash = bit_xor(xxhash64(substring_index("path", "/", -1), "length"))
        fingerprints_df = (
            files_df.filter(partition_dir != "")
            .groupBy(partition_dir)
            .agg(concat_ws(":", count("*"), listing_hash))
        )
        return {
            _parse_partition_value(folder): fingerprint
            for folder, fingerprint in fingerprints_df.collect()
        }

    @cached_property
    def folder(self) -> str:
        """The table's storage location."""
        if self.location:
            return self.location
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()
        return json.loads(description)["location"]

    def partitions(self) -> set[Partition]:
        """List partitions from the catalog, or from the data for a transactional table."""
        if self._is_transactional:
            return self.partitions_of(self.read())
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            tuple(map(_parse_partition_value, path.split("/")))
            for (path,) in partition_rows
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions that the rows of `df` belong to."""
        return set(map(tuple, df.agg(self.partition_set()).first()[0]))

    def partition_set(self, condition: Column | None = None) -> Column:
        """Build an aggregate that collects the distinct partitions of rows matching `condition`."""
        values = (
            nullif(col(name).cast("string"), lit("")) for name in self.partition_by
        )
        partition = array(*values)
        return collect_set(
            partition if condition is None else when(condition, partition)
        )

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that selects `partitions` and allows partition pruning."""
        *outer_names, inner_name = self.partition_by
        inner_values = defaultdict(set)
        for *outer, inner in partitions:
            inner_values[tuple(outer)].add(inner)

        predicate = lit(False)
        for outer, values in inner_values.items():
            condition = col(inner_name).isin(sorted(values - {None}))
            if None in values:
                condition |= isnull(inner_name)
            for name, value in zip(outer_names, outer):
                condition &= isnull(name) if value is None else col(name) == value
            predicate |= condition
        return predicate

    def append(self, df: DataFrame, batch: tuple[str, int] | None = None) -> int:
        """Append `df` and return its row count.

        `batch` is a (writer id, batch id) pair. Transactional formats skip batches that are
        already committed; non-transactional formats append them again.
        """
        self.recover()
        if batch and self._is_transactional:
            self._write(
                self._laid_out(df), False, txnAppId=batch[0], txnVersion=batch[1]
            )
            return df.count()
        return self._insert(self._laid_out(df), overwrite=False, measure=count("*"))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        regroup: bool = True,
    ) -> set[Partition]:
        """Overwrite and return the partitions present in `df`; drop any others in `partitions`.

        `df` must come from another source, so that an interrupted call is safe to retry.
        Set `regroup=False` to skip rebalancing and avoid a shuffle.
        """
        df = self._laid_out(df, regroup)
        if self._is_transactional:
            written_partitions = self.partitions_of(df)
            df.writeTo(self.name).overwrite(
                self.within({*partitions, *written_partitions})
            )
            return written_partitions
        self.recover()
        written_partitions = set(
            map(tuple, self._insert(df, overwrite=True, measure=self.partition_set()))
        )
        self.drop_partitions(set(partitions) - written_partitions)
        return written_partitions

    def rewrite_partitions(
        self, df: DataFrame, partitions: Collection[Partition], regroup: bool = True
    ) -> None:
        """Like `replace_partitions`, but for data derived from the partitions being overwritten.

        Non-transactional overwrites aren't atomic, and a failure midway would destroy the only
        copy. The new rows are therefore staged next to the table, with the same durability, and a
        marker file in the table directory lets `recover` complete the rewrite. Call `recover`
        before reading the rows to be rewritten.
        """
        if not partitions:
            return
        if self._is_transactional:
            self.replace_partitions(df, partitions, regroup)
            return
        staging_dir = f"{self.folder.rpartition('/')[0]}/_rewrites"
        staged = snapshot(df, staging_dir, partitions=self.partition_set())
        empty_partitions = set(partitions) - set(
            map(tuple, staged.measures["partitions"])
        )
        marker_json = json.dumps(
            {"rows": staged.folder.path, "emptied": list(empty_partitions)}
        )
        write_text_line(self.spark, f"{self.folder}/{_REWRITE_MARKER}", marker_json)
        self._finish_rewrite(staged.rows, empty_partitions, regroup)
        staged.folder.remove()

    def recover(self) -> None:
        """Complete an interrupted rewrite, if there is one."""
        if marker_json := read_text_line(
            self.spark, f"{self.folder}/{_REWRITE_MARKER}"
        ):
            pending = json.loads(marker_json)
            staged_df = self.spark.read.parquet(pending["rows"])
            self._finish_rewrite(staged_df, set(map(tuple, pending["emptied"])))
            _LOG.warning(
                "%s is whole again. You can delete %s.", self.name, pending["rows"]
            )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions from the catalog and delete their data through Spark."""
        existing_partitions = (
            set(partitions) & self.partitions() if partitions else set()
        )
        if not existing_partitions:
            return
        if self._is_transactional:
            self.replace_partitions(self.read([]), existing_partitions)
            return
        clauses = [
            self._partition_clause(partition) for partition in existing_partitions
        ]
        if self.spark.catalog.getTable(self.name).tableType != "MANAGED":
            # Dropping an external partition doesn't delete its files, so truncate it first.
            nulls = ", ".join(["NULL"] * (len(self.schema) - len(self.partition_by)))
            for clause in clauses:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false"
                )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}")

    @property
    def _is_transactional(self) -> bool:
        """Whether the format has a transaction log, and so overwrites partitions atomically."""
        return self.format == "delta"

    def _register(self, name: str) -> None:
        if self.location:
            ensure_folder(self.spark, self.location)
        options = (
            ""
            if self._is_transactional
            else "OPTIONS (partitionOverwriteMode 'dynamic')"
        )
        location = f"LOCATION {to_sql_literal(self.location)}" if self.location else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING {self.format} "
            f"{options} PARTITIONED BY ({', '.join(self.partition_by)}) {location}"
        )
        if self.location and not self._is_transactional:
            self.spark.catalog.recoverPartitions(name)

    def _finish_rewrite(
        self,
        staged_df: DataFrame,
        empty_partitions: Collection[Partition],
        regroup: bool = True,
    ) -> None:
        self._insert(
            self._laid_out(staged_df, regroup), overwrite=True, measure=count("*")
        )
        self.drop_partitions(empty_partitions)
        write_text_line(self.spark, f"{self.folder}/{_REWRITE_MARKER}", "")

    def _laid_out(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Cluster rows by partition so that tasks don't each write a file to every partition."""
        if FILE_GROUP in df.columns:
            return df.repartition(*self.partition_by, FILE_GROUP).select(
                *self.schema.names
            )
        df = df.select(*self.schema.names)
        # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        return df.hint("rebalance", *self.partition_by) if regroup else df

    def _insert(self, df: DataFrame, overwrite: bool, measure: Column) -> Any:
        """Write `df` and return the `measure` aggregate observed during the write."""
        observation = Observation()
        self._write(df.observe(observation, measure.alias("measure")), overwrite)
        return observation.get["measure"]

    def _write(self, df: DataFrame, overwrite: bool, **options: Any) -> None:
        # Inserts into file-based tables ignore writer options and use the session config instead.
        settings = {
            **filter_unset_settings(df.sparkSession, SMALL_FILE_SCANS),
            "spark.sql.files.maxRecordsPerFile": str(self.max_rows_per_file),
            "spark.sql.parquet.compression.codec": self.compression,
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
            # File-open overhead dominates small batches, so parallelize those across cores too.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        }
        with configured(df.sparkSession, settings):
            df.write.options(**options).insertInto(self.name, overwrite=overwrite)

    def _partition_clause(self, partition: Partition) -> str:
        pairs = (
            f"{name} = {to_sql_literal(value)}"
            for name, value in zip(self.partition_by, partition)
        )
        return f"PARTITION ({', '.join(pairs)})"


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table by path, with the same safeguards as `PartitionedTable.read`."""
    if path_exists(spark, f"{folder}/_delta_log"):
        return spark.read.load(folder, format="delta").select(*schema.names)
    _check_no_pending_rewrite(spark, folder)
    schema = _read_widened_schema(spark, folder) or schema
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def to_sql_literal(value: str | None) -> str:
    """Format a string or None as a Spark SQL literal."""
    if value is None:
        return "NULL"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _check_no_pending_rewrite(spark: SparkSession, folder: str) -> None:
    if read_text_line(spark, f"{folder}/{_REWRITE_MARKER}"):
        raise RuntimeError(
            f"The table at {folder} is in the middle of a rewrite and may lack rows. "
            "Wait for that job or, if it has failed, run it again."
        )


def _read_widened_schema(spark: SparkSession, folder: str) -> StructType | None:
    for name in sorted(
        list_matching_names(spark, f"{folder}/{_SCHEMA_FILE_PREFIX}*"), reverse=True
    ):
        if schema_json := read_text_line(spark, f"{folder}/{name}"):
            return StructType.fromJson(json.loads(schema_json))
    return None


def _is_widening(old_type: DataType, new_type: DataType) -> bool:
    if isinstance(old_type, StructType) and isinstance(new_type, StructType):
        return all(
            field.name in new_type.names
            and _is_widening(field.dataType, new_type[field.name].dataType)
            for field in old_type
        )
    return old_type == new_type or (old_type, new_type) == (IntegerType(), LongType())


def _parse_partition_value(folder: str) -> str | None:
    value = folder.split("=", 1)[1]
    return None if value == _NULL_PARTITION else unquote(value)
