"""Keyed tables built incrementally by merging each full day of events exactly once."""

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, lit
from pyspark.sql.types import ArrayType, DateType, LongType

from cartwheel.schema import struct_of
from cartwheel.sources.live_tables import LiveTable
from cartwheel.sources.merging import delete_where
from cartwheel.sources.tables import PartitionedTable

COMMIT_LOG_SCHEMA = struct_of(dates=ArrayType(DateType()), batch_id=LongType())


def collect_event_dates(events: DataFrame) -> list[dt.date]:
    """Return the distinct values of the events' `date` column."""
    return events.agg(collect_set("date")).first()[0]


@dataclass(frozen=True)
class DailyMart:
    """A mart whose merges append changed rows, visible once recorded in the `ledger` commit log."""

    rows: LiveTable
    ledger: PartitionedTable

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current committed rows, optionally filtered to the keys in `among`."""
        return self.rows.read(before_batch=self._progress()[0], among=among)

    def dates(self) -> list[dt.date]:
        """Return the dates that have been merged."""
        return self._progress()[1]

    def merge_days(
        self,
        events: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        delete_if: Column | None = None,
        dates: Collection[dt.date] | None = None,
    ) -> None:
        """Apply `transform` to the events of dates not yet merged, and upsert the result.

        Date ranges may therefore arrive out of order, overlap, or be retried. Pass the events'
        `dates`, if known, to avoid a scan.
        """
        new_dates = set(collect_event_dates(events) if dates is None else dates) - set(
            self.dates()
        )
        if new_dates:
            self.commit(
                transform(events.filter(col("date").isin(new_dates))),
                new_dates,
                delete_if,
            )

    def commit(
        self,
        updates: DataFrame,
        dates: Collection[dt.date] = (),
        delete_if: Column | None = None,
    ) -> None:
        """Atomically upsert rows, first deleting uncommitted rows left by an interrupted call."""
        batch_id = self._progress()[0]
        delete_where(self.rows.versions, col("batch_id") >= batch_id)
        self.rows.upsert(updates, batch_id, delete_if)
        entry = array(*map(lit, sorted(dates))).cast("array<date>"), lit(batch_id)
        self.ledger.append(
            updates.sparkSession.range(1).select(*entry).toDF(*COMMIT_LOG_SCHEMA.names)
        )

    def _progress(self) -> tuple[int, list[dt.date]]:
        """Return the next batch ID and the dates merged so far."""
        entries = self.ledger.read().collect()
        next_batch_id = max((entry.batch_id + 1 for entry in entries), default=0)
        return next_batch_id, [date for entry in entries for date in entry.dates]
