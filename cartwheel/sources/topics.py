"""Topics backed by a Kafka cluster or by Parquet files with the same record schema."""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartwheel.files import ensure_folder, path_exists
from cartwheel.operators.parsing import filter_subscribed
from cartwheel.schema import ITEM_TOPICS, RECORD

STARTING_POSITIONS = ("latest", "earliest")

# A (topic, partition number) pair.
LogPartition = tuple[str, int]

# The Kafka connector's sentinel for the earliest offset of a partition.
_KAFKA_EARLIEST = -2


@dataclass(frozen=True)
class Subscription:
    """A consumer's topic pattern, and its starting position when there is no checkpoint."""

    pattern: str = ITEM_TOPICS
    starting: str = "latest"

    def __post_init__(self) -> None:
        if self.starting not in STARTING_POSITIONS:
            raise ValueError(
                f"starting must be one of {STARTING_POSITIONS}: {self.starting!r}"
            )


class Log(Protocol):
    """A record log that can seek to given offsets without scanning earlier records."""

    def partitions(self, pattern: str = ITEM_TOPICS) -> list[LogPartition]:
        """List the partitions of the topics that match `pattern`."""

    def read_from(self, start_offsets: Mapping[LogPartition, int | None]) -> DataFrame:
        """Read each given partition from its start offset, or from the earliest offset if None."""


@dataclass(frozen=True)
class RecordedLog:
    """A log backed by a DataFrame of records."""

    records: DataFrame

    def partitions(self, pattern: str = ITEM_TOPICS) -> list[LogPartition]:
        partitions_df = filter_subscribed(
            self.records.select("topic", "partition").distinct(), pattern
        )
        return sorted(map(tuple, partitions_df.collect()))

    def read_from(self, start_offsets: Mapping[LogPartition, int | None]) -> DataFrame:
        """Filter on literal start offsets so that predicate pushdown skips earlier row groups."""
        conditions = []
        for (topic, partition), offset in start_offsets.items():
            in_partition = (col("topic") == topic) & (col("partition") == partition)
            conditions.append(
                in_partition
                if offset is None
                else in_partition & (col("offset") >= offset)
            )
        return self.records.filter(_any_of(conditions))


class Topics(Log, Protocol):
    """A log of records with the columns of `schema.RECORD`."""

    def read(self, pattern: str = ITEM_TOPICS) -> DataFrame:
        """Read all retained records of the matching topics as a batch."""

    def stream(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        """Read the subscribed topics as one stream, for the consumer that owns `checkpoint_dir`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each (topic, value) row to its topic, without a message key."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, e.g. security settings, `maxOffsetsPerTrigger`
    to limit micro-batch size, or `minPartitions` to read a hot partition with several tasks.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, pattern: str = ITEM_TOPICS) -> DataFrame:
        return self._load(
            self.spark.read, subscribePattern=pattern, startingOffsets="earliest"
        )

    def stream(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        pattern = subscription.pattern
        starting_position = subscription.starting
        return self._load(
            self.spark.readStream,
            subscribePattern=pattern,
            startingOffsets=starting_position,
        )

    def partitions(self, pattern: str = ITEM_TOPICS) -> list[LogPartition]:
        """Fetch partitions from the brokers using the admin client bundled with the connector."""
        client_config = {
            key.removeprefix("kafka."): value
            for key, value in self._connection().items()
            if key.startswith("kafka.")
        }
        client_class = self.spark._jvm.org.apache.kafka.clients.admin.AdminClient
        with closing(client_class.create(client_config)) as admin:
            names = list(
                filter(re.compile(pattern).fullmatch, admin.listTopics().names().get())
            )
            topics = admin.describeTopics(names).allTopicNames().get()
            return [
                (name, partition_info.partition())
                for name in names
                for partition_info in topics[name].partitions()
            ]

    def read_from(self, start_offsets: Mapping[LogPartition, int | None]) -> DataFrame:
        if not start_offsets:
            return self.spark.createDataFrame([], RECORD)
        offsets = defaultdict(dict)
        for (topic, partition), offset in start_offsets.items():
            offsets[topic][partition] = _KAFKA_EARLIEST if offset is None else offset
        assignment = json.dumps(
            {topic: list(partitions) for topic, partitions in offsets.items()}
        )
        return self._load(
            self.spark.read, assign=assignment, startingOffsets=json.dumps(offsets)
        )

    def publish(self, messages_df: DataFrame) -> None:
        writer = messages_df.select("topic", "value").write.mode("append")
        writer.save(format="kafka", **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, **read_options: str) -> DataFrame:
        records_df = reader.load(format="kafka", **read_options, **self._connection())
        return records_df.withColumnRenamed("timestamp", "broker_ts").select(
            *RECORD.names
        )


@dataclass(frozen=True)
class FolderTopics:
    """One Parquet directory per topic, for archives, test runs and deployments without a broker.

    `options` are passed through to the file stream source, e.g. `maxFilesPerTrigger`.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, pattern: str = ITEM_TOPICS) -> DataFrame:
        return filter_subscribed(self._all_records(), pattern)

    def partitions(self, pattern: str = ITEM_TOPICS) -> list[LogPartition]:
        return RecordedLog(self.read(pattern)).partitions(pattern)

    def read_from(self, start_offsets: Mapping[LogPartition, int | None]) -> DataFrame:
        return RecordedLog(self._all_records()).read_from(start_offsets)

    def stream(self, subscription: Subscription, checkpoint_dir: str) -> DataFrame:
        ensure_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(RECORD).options(**self.options)
        records_df = filter_subscribed(reader.parquet(self.path), subscription.pattern)
        skipped_offsets_df = self._skipped_backlog(subscription, checkpoint_dir)
        if skipped_offsets_df is None:
            return records_df
        return (
            records_df.join(skipped_offsets_df, ["topic", "partition"], "left")
            .filter(isnull("last_skipped") | (col("offset") > col("last_skipped")))
            .select(*RECORD.names)
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish to one partition per write task. Offsets increase, with gaps between calls."""
        max_offset = self._all_records().agg(F.max("offset")).first()[0]
        # The low 33 bits of a monotonically increasing id hold the row index within its task.
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        metadata_columns = {
            "partition": spark_partition_id(),
            "offset": row_index + (0 if max_offset is None else max_offset + 1),
            "broker_ts": current_timestamp(),
        }
        self.append(
            messages_df.sortWithinPartitions("topic").withColumns(metadata_columns)
        )

    def append(self, records_df: DataFrame) -> None:
        """Append records that already have a partition and offset."""
        # Small row groups let several tasks parse a high-volume topic's file in parallel.
        writer = records_df.select(*RECORD.names).write.option(
            "parquet.block.size", 2**20
        )
        writer.parquet(self.path, mode="append", partitionBy="topic")

    def _all_records(self) -> DataFrame:
        ensure_folder(self.spark, self.path)
        return self.spark.read.schema(RECORD).parquet(self.path)

    def _skipped_backlog(
        self, subscription: Subscription, checkpoint_dir: str
    ) -> DataFrame | None:
        """Return each partition's last offset at first startup, or None if nothing is skipped."""
        offsets_path = f"{checkpoint_dir}/skipped_backlog"
        if not path_exists(self.spark, f"{offsets_path}/_SUCCESS"):
            has_started = path_exists(self.spark, f"{checkpoint_dir}/metadata")
            if has_started or subscription.starting == "earliest":
                return None
            _get_max_offsets(self.read(subscription.pattern)).write.parquet(
                offsets_path, mode="append"
            )
        # Aggregate again, since an interrupted first startup may have left extra rows.
        max_offsets_df = _get_max_offsets(
            self.spark.read.schema(RECORD).parquet(offsets_path)
        )
        return max_offsets_df.withColumnRenamed("offset", "last_skipped")


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which stays shallow for thousands of them."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def _get_max_offsets(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
