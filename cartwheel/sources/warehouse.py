"""Load a relational warehouse over JDBC with exactly-once semantics.

Executors write in parallel to private staging tables, one validated chunk at a time. A single
transaction then moves the chunks into the target, so readers never see a partial load, a failed
load leaves the target unchanged, and the target keeps its indexes, grants and views. The SQL is
compatible with PostgreSQL 15 and later and with the Derby version bundled with Spark.
"""

import datetime as dt
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count, timestamp_micros, unix_micros
from pyspark.sql.types import DecimalType, StringType, TimestampType

from cartwheel.scratch import ScratchFolder, snapshot
from cartwheel.session import configured, is_single_process

URL_SETTING = "spark.cartwheel.warehouse.url"
CONNECTIONS_SETTING = "spark.cartwheel.warehouse.connections"

# The highest decimal precision available in all supported databases.
WAREHOUSE_MONEY = DecimalType(31, 2)

# JDBC sends timestamps as local wall-clock time, which is ambiguous when DST ends. Each timestamp
# column therefore gets a companion column with this suffix that stores epoch microseconds.
_EPOCH_MICROS_SUFFIX = "_epoch_us"
_STRING_KEY_TYPE = "VARCHAR(1024)"
_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Warehouse:
    """A JDBC database, loaded in chunks of `connections` tasks of up to `rows_per_task` rows."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5_000
    rows_per_task: int = 1_000_000

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        """Return the configured warehouse, defaulting to a new embedded database in local mode."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            scratch_uri = urlparse(ScratchFolder(spark, "warehouse").path)
            if not is_single_process(spark) or scratch_uri.scheme not in ("", "file"):
                raise ValueError(
                    f"An in-process database needs a local folder. Set {URL_SETTING}."
                )
            # Prevent Derby from writing its log file to the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.Writer.nullWriter"
            )
            url = f"jdbc:derby:directory:{scratch_uri.path};create=true"
        connections = spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))
        return cls(spark, url, connections=int(connections))

    def has_table(self, table: str) -> bool:
        with self._transaction() as txn:
            return txn.has_table(table)

    def replace(
        self, table: str, df: DataFrame, dates: Collection[dt.date] | None = None
    ) -> None:
        """Overwrite a table, or only the given `dates`, with `df`. Create the table if missing."""
        self.replace_all({table: df}, dates)

    def replace_all(
        self, tables: Mapping[str, DataFrame], dates: Collection[dt.date] | None = None
    ) -> None:
        """Like `replace`, for several tables atomically. Each may reference earlier tables."""
        with ExitStack() as stack:
            staged = {
                table: stack.enter_context(self._staged(df, keys=()))
                for table, df in tables.items()
            }
            with self._transaction() as txn:
                for table in filter(txn.has_table, reversed(staged)):
                    txn.run(
                        f"DELETE FROM {_quote_identifier(table)}{_build_date_filter(dates)}"
                    )
                for table, staging_tables in staged.items():
                    if not txn.has_table(table):
                        txn.rename(staging_tables.pop(), table)
                    columns = ", ".join(
                        map(
                            _quote_identifier, _with_epoch_micros(tables[table]).columns
                        )
                    )
                    for staging_table in staging_tables:
                        txn.run(
                            f"INSERT INTO {_quote_identifier(table)} ({columns}) "
                            f"SELECT {columns} FROM {_quote_identifier(staging_table)}"
                        )

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Update rows that match on `keys` and insert the rest. Create the table if missing."""
        columns = [_quote_identifier(name) for name in _with_epoch_micros(df).columns]
        key_columns = [_quote_identifier(key) for key in keys]
        merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in key_columns)
        set_clause = ", ".join(
            f"{name} = s.{name}" for name in columns if name not in key_columns
        )
        with self._staged(df, keys) as staging_tables, self._transaction() as txn:
            if not txn.has_table(table):
                txn.rename(staging_tables.pop(), table)
                txn.run(
                    f"CREATE UNIQUE INDEX {_quote_identifier(f'{table}_key')} "
                    f"ON {_quote_identifier(table)} ({', '.join(key_columns)})"
                )
            for staging_table in staging_tables:
                txn.run(
                    f"MERGE INTO {_quote_identifier(table)} t USING {_quote_identifier(staging_table)} s ON {merge_condition} "
                    f"WHEN MATCHED THEN UPDATE SET {set_clause} "
                    f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
                    f"VALUES ({', '.join(f's.{name}' for name in columns)})"
                )

    def read(self, table: str, partition_column: str = "date") -> DataFrame:
        """Read a table in parallel, range-partitioned on a date or numeric column."""
        column = _quote_identifier(partition_column)
        lower_bound, upper_bound = self._summary(
            table, f"MIN({column}) AS low, MAX({column}) AS high"
        )
        reader = self.spark.read.option("fetchsize", self.batch_size)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        df = reader.jdbc(
            self.url, _quote_identifier(table), properties=dict(self.properties)
        )
        epoch_cols = [
            name for name in df.columns if name.endswith(_EPOCH_MICROS_SUFFIX)
        ]
        timestamps = {
            name.removesuffix(_EPOCH_MICROS_SUFFIX): timestamp_micros(name)
            for name in epoch_cols
        }
        return df.withColumns(timestamps).drop(*epoch_cols)

    @contextmanager
    def _staged(self, df: DataFrame, keys: Sequence[str]) -> Iterator[list[str]]:
        """Write `df` to one or more staging tables, yield their names and drop them on exit.

        If an executor is lost just after committing, its task is retried and writes duplicates.
        The staging table's row count then exceeds Spark's, and the chunk is rewritten.
        """
        file_size_settings = {
            "spark.sql.files.maxRecordsPerFile": str(self.rows_per_task),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        }
        with configured(self.spark, file_size_settings):
            source_snapshot = snapshot(df.hint("rebalance"))
        files = sorted(source_snapshot.rows.inputFiles())
        staging_tables = []
        try:
            for start in range(0, len(files), self.connections):
                chunk_files = files[start : start + self.connections]
                chunk_df = self.spark.read.schema(df.schema).parquet(*chunk_files)
                staging_tables.append(staging_table := f"staging_{uuid.uuid4().hex}")
                for _ in range(_MAX_STAGING_ATTEMPTS):
                    if (
                        self._send(chunk_df, staging_table, keys)
                        == self._summary(staging_table, "COUNT(*) AS n")[0]
                    ):
                        break
                else:
                    raise RuntimeError(
                        "The warehouse keeps holding other rows than it was sent."
                    )
            yield list(staging_tables)
        finally:
            source_snapshot.folder.remove()
            with self._transaction() as txn:
                for staging_table in filter(txn.has_table, staging_tables):
                    txn.run(f"DROP TABLE {_quote_identifier(staging_table)}")

    def _send(self, df: DataFrame, table: str, keys: Sequence[str]) -> int:
        observation = Observation()
        writer = (
            _with_epoch_micros(df)
            .coalesce(self.connections)
            .observe(observation, count("*").alias("rows"))
            .write.option("batchsize", self.batch_size)
        )
        string_keys = [key for key in keys if df.schema[key].dataType == StringType()]
        if string_keys:
            column_types = ", ".join(f"{key} {_STRING_KEY_TYPE}" for key in string_keys)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(
            self.url,
            _quote_identifier(table),
            mode="overwrite",
            properties=dict(self.properties),
        )
        return observation.get["rows"]

    def _summary(self, table: str, aggregates: str) -> Row:
        """Compute table-level aggregates, pushing the query down to the database."""
        query = f"(SELECT {aggregates} FROM {_quote_identifier(table)}) summary"
        return self.spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()

    @contextmanager
    def _transaction(self) -> Iterator["_Transaction"]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@dataclass(frozen=True)
class _Transaction:
    """Runs control statements on an open JDBC connection. Does not transfer event data."""

    connection: Any

    def run(self, sql: str) -> None:
        with closing(self.connection.createStatement()) as statement:
            statement.execute(sql)

    def has_table(self, table: str) -> bool:
        metadata = self.connection.getMetaData()
        with closing(
            metadata.getTables(None, self.connection.getSchema(), table, None)
        ) as result_set:
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
        return False

    def rename(self, table: str, new_name: str) -> None:
        if "Derby" in self.connection.getMetaData().getDatabaseProductName():
            self.run(
                f"RENAME TABLE {_quote_identifier(table)} TO {_quote_identifier(new_name)}"
            )
        else:
            self.run(
                f"ALTER TABLE {_quote_identifier(table)} RENAME TO {_quote_identifier(new_name)}"
            )


def _with_epoch_micros(df: DataFrame) -> DataFrame:
    timestamp_cols = [
        column.name for column in df.schema if column.dataType == TimestampType()
    ]
    return df.withColumns(
        {f"{name}{_EPOCH_MICROS_SUFFIX}": unix_micros(name) for name in timestamp_cols}
    )


def _build_date_filter(dates: Collection[dt.date] | None) -> str:
    if dates is None:
        return ""
    literals = ", ".join(f"CAST('{date.isoformat()}' AS DATE)" for date in dates)
    return f' WHERE "date" IN ({literals or "CAST(NULL AS DATE)"})'


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
