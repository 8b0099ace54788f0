"""Test nightly staging, late-data merges, catch-up and quarantine releases, including reruns."""

import pytest

from cartwheel.plans import raw
from cartwheel.schema import ORDERED, POSITION, RAW, RECORD, SILVER, VIEWED
from cartwheel.sources.topics import RecordedLog
from tests.support import (
    at,
    event,
    df_from_dicts,
    record,
    collect_sorted_rows,
)


def test_catch_up_resumes_from_committed_offsets(spark, lake):
    log = [record(event(f"e{offset}"), offset=offset) for offset in range(6)]
    topic_partition = {"topic": VIEWED, "partition": 0}
    offsets_at_crash = [
        topic_partition | {"batch_id": 0, "end_offset": 2, "committed": True},
        topic_partition | {"batch_id": 1, "end_offset": 3, "committed": False},
    ]

    def run_catch_up(records: list[dict]) -> list[tuple]:
        retained_log = RecordedLog(df_from_dicts(spark, records, RECORD))
        return collect_sorted_rows(
            raw.catch_up(
                retained_log, df_from_dicts(spark, offsets_at_crash, POSITION), lake
            ).drop(*topic_partition)
        )

    assert run_catch_up(log[:5]) == [(2, 3, 1, 5)]
    assert run_catch_up(log) == [(5, 1, 0, 6)]
    assert run_catch_up(log) == [(6, 0, 0, 6)]
    assert collect_sorted_rows(lake.raw.read().select("event_id")) == [
        ("e2",),
        ("e3",),
        ("e4",),
        ("e5",),
    ]
