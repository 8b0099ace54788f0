"""Shared streaming job components: subscription, trigger, checkpoint, state settings and sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwheel.operators.parsing import filter_subscribed
from cartwheel.schema import RECORD
from cartwheel.scratch import scratch_scope
from cartwheel.session import (
    SHUFFLE_PARTITIONS,
    configured,
    filter_unset_settings,
    get_task_count,
)
from cartwheel.sources.lake import Lake
from cartwheel.sources.topics import Subscription, Topics

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: a micro-batch every `interval`, or `availableNow` if `interval` is None.

    `before_commit` is called with the batch ID after the handler has written the batch and before
    its offsets are committed.
    """

    interval: str | None = "10 seconds"
    before_commit: Callable[[int], None] | None = None


UNTIL_STOPPED = Pace()
UNTIL_CAUGHT_UP = Pace(interval=None)


class StreamJob(ABC):
    """A consumer of the topics that match `pattern`, with a checkpoint in the lake under `name`."""

    name: str
    pattern: str

    @abstractmethod
    def writer(self, records: DataFrame, lake: Lake, trigger: Pace) -> DataStreamWriter:
        """Build the job's query plan and sink for a stream of subscribed records."""

    @abstractmethod
    def result(self, lake: Lake) -> DataFrame:
        """Return the output the job has written so far."""

    def follow(
        self,
        topics: Topics,
        lake: Lake,
        trigger: Pace = UNTIL_STOPPED,
        starting: str = "latest",
    ) -> StreamingQuery:
        """Subscribe and start the query. `starting` is ignored once a checkpoint exists."""
        records = topics.stream(
            Subscription(self.pattern, starting), lake.checkpoint(self.name)
        )
        return self.start(records, lake, trigger)

    def start(
        self, records: DataFrame, lake: Lake, trigger: Pace = UNTIL_STOPPED
    ) -> StreamingQuery:
        """Start the query on a stream of records, resuming from the checkpoint if one exists."""
        spark = records.sparkSession
        trigger_kwargs = (
            {"processingTime": trigger.interval}
            if trigger.interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(filter_subscribed(records, self.pattern), lake, trigger)
            .queryName(f"{lake.prefix}{self.name}")
            .option("checkpointLocation", lake.checkpoint(self.name))
            .trigger(**trigger_kwargs)
        )
        # No job drops late events, so state is unbounded and must be kept on disk, not on the heap.
        state_settings = {
            SHUFFLE_PARTITIONS: str(get_task_count(spark)),
            _STATE_PROVIDER: _ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        with configured(spark, filter_unset_settings(spark, state_settings)):
            return writer.start()


def for_each_batch(
    df: DataFrame, trigger: Pace, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a sink that calls `handler` on each micro-batch, then cleans up its scratch data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but handlers need it to mitigate skew.
        aqe_context = configured(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, scratch_scope():
            handler(batch_df, batch_id)
        if trigger.before_commit:
            trigger.before_commit(batch_id)

    return df.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True)
class AppendedView(StreamJob):
    """An append-only job. Spark's file sink writes each row exactly once."""

    name: str
    pattern: str
    transform: Callable[[DataFrame], DataFrame]

    def writer(self, records: DataFrame, lake: Lake, trigger: Pace) -> DataStreamWriter:
        writer = self.transform(records).writeStream.format("parquet")
        return writer.option("path", lake.path("marts", self.name))

    def result(self, lake: Lake) -> DataFrame:
        # Until the first row is written, there is no file to infer the schema from.
        schema = self.transform(lake.spark.createDataFrame([], RECORD)).schema
        return lake.spark.read.schema(schema).parquet(lake.path("marts", self.name))


@dataclass(frozen=True)
class JoinedView(AppendedView):
    """An append-only stream-stream join. State store writes for both sides dominate its cost."""

    def start(
        self, records: DataFrame, lake: Lake, trigger: Pace = UNTIL_STOPPED
    ) -> StreamingQuery:
        spark = records.sparkSession
        rocksdb_settings = {
            # One state store per partition instead of four. Existing checkpoints keep their format.
            "spark.sql.streaming.join.stateFormatVersion": "3",
            # Tracking the state row count for progress metrics costs a read before every write.
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            # Otherwise every store preallocates megabytes of local disk, regardless of its size.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        }
        is_rocksdb = spark.conf.get(_STATE_PROVIDER, _ROCKSDB) == _ROCKSDB
        with configured(
            spark, filter_unset_settings(spark, rocksdb_settings) if is_rocksdb else {}
        ):
            return super().start(records, lake, trigger)


@dataclass(frozen=True)
class UpdatedView(StreamJob):
    """A streaming aggregation whose changed groups are upserted into a table after each batch."""

    name: str
    pattern: str
    transform: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    delete_if: Callable[[], Column] | None = None

    def writer(self, records: DataFrame, lake: Lake, trigger: Pace) -> DataStreamWriter:
        aggregated_df = self.transform(records)
        table = lake.live_table(self.name, self.keys, aggregated_df.schema.toNullable())
        delete_condition = self.delete_if() if self.delete_if else None

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = (
                lake.without_erased(batch_df) if "user_id" in self.keys else batch_df
            )
            table.upsert(updates_df, batch_id, delete_condition)

        return for_each_batch(aggregated_df, trigger, upsert_batch).outputMode("update")

    def result(self, lake: Lake) -> DataFrame:
        return lake.live_rows(self.name)
