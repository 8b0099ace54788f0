"""Replay a recorded log through a streaming job in chunks, with real stops and restarts.

Used to backfill a live view from an archived log and to test failure recovery.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros

from cartwheel.operators.parsing import filter_subscribed
from cartwheel.session import SMALL_FILE_SCANS, configured, filter_unset_settings
from cartwheel.sources.lake import Lake
from cartwheel.sources.topics import FolderTopics
from cartwheel.streaming.jobs import UNTIL_CAUGHT_UP, Pace, StreamJob


def split_by_arrival_time(records: DataFrame, num_chunks: int = 3) -> list[DataFrame]:
    """Split records by arrival time into `num_chunks` chunks of roughly equal size."""
    arrival_micros = unix_micros("broker_ts")
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    cutoffs = records.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[0]
    chunks = []
    for cutoff in cutoffs or []:
        chunks.append(records.filter(arrival_micros <= cutoff))
        records = records.filter(arrival_micros > cutoff)
    return [*chunks, records]


@dataclass(frozen=True)
class StreamSimulator:
    """Runs a job against a topic directory in `lake` that the caller appends records to."""

    job: StreamJob
    lake: Lake
    starting: str = "earliest"

    @property
    def topics(self) -> FolderTopics:
        return FolderTopics(self.lake.spark, self.lake.path("topics", self.job.name))

    def deliver(self, records: DataFrame) -> None:
        """Append records to the topics while the job is stopped."""
        self.topics.append(records)

    def catch_up(self, trigger: Pace = UNTIL_CAUGHT_UP) -> None:
        """Resume the job from its checkpoint, process all available records and stop."""
        spark = self.lake.spark
        with configured(spark, filter_unset_settings(spark, SMALL_FILE_SCANS)):
            self.job.follow(
                self.topics, self.lake, trigger, self.starting
            ).awaitTermination()

    def crash_before_commit(self) -> None:
        """Run the job and inject a failure after a batch is written but before it is committed."""
        failed_batch_ids = []

        def inject_failure(batch_id: int) -> None:
            failed_batch_ids.append(batch_id)
            raise RuntimeError(
                f"Rehearsed crash before the commit of batch {batch_id}."
            )

        try:
            self.catch_up(Pace(interval=None, before_commit=inject_failure))
        except StreamingQueryException:
            if not failed_batch_ids:
                raise

    def play(
        self, chunks: Iterable[DataFrame], crash_in: int | None = None
    ) -> DataFrame:
        """Restart the job for each chunk, injecting one crash in chunk `crash_in` (1-based)."""
        for chunk_number, records in enumerate(chunks, start=1):
            self.deliver(filter_subscribed(records, self.job.pattern))
            if chunk_number == crash_in:
                self.crash_before_commit()
            self.catch_up()
        return self.job.result(self.lake)
