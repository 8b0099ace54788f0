"""Test lake table creation, file layout, interrupted partition rewrites and upserts."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import IntegerType, StringType

from cartwheel.audits.messages import store_dead_letters
from cartwheel.plans import maintenance, queries, raw
from cartwheel.schema import LIKED, RAW, RECORD, SAVED, SILVER, VIEWED, struct_of
from cartwheel.scratch import materialize, scratch_scope, get_shared_folder, snapshot
from cartwheel.session import configured
from cartwheel.sources.datasets import read_table
from cartwheel.sources.lake import Lake
from cartwheel.sources.merging import upsert
from cartwheel.sources.tables import PartitionedTable
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    day,
    df_from_dicts,
    make_raw_row,
    record,
    collect_sorted_rows,
    make_silver_row,
    df_from_tuples,
)

COUNTER_SCHEMA = struct_of(key=StringType(), value=IntegerType())


class SimulatedFailure(Exception):
    pass


def test_files_are_row_limited_snappy_and_partitioned_by_topic_then_date(spark, lake):
    assert (
        lake.raw.append(df_from_dicts(spark, [make_raw_row("a")] * 2_500, RAW)) == 2_500
    )
    files = list_data_files(lake.raw.location)
    footers = [pq.read_metadata(file) for file in files]
    assert {file.parts[-3:-1] for file in files} == {
        ("topic=item_viewed", "date=2025-03-03")
    }
    assert sorted(footer.num_rows for footer in footers) == [500, 1_000, 1_000]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }
    assert collect_sorted_rows(maintenance.summarize_file_layout(lake.raw)) == [
        (VIEWED, day(0), 2_500, 3, 1_000)
    ]


def test_file_report_counts_every_raw_row(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    totals_df = queries.bounded_files(spark, data_dir).agg(
        F.sum("row_count"), F.max("largest_file")
    )
    assert collect_sorted_rows(totals_df) == [
        (read_table(spark, data_dir, "raw_events").count(), 1_000)
    ]


def test_new_catalog_registers_existing_lake_files(spark, lake):
    lake.raw.append(df_from_dicts(spark, [make_raw_row("a"), {}], RAW))
    assert spark.catalog.getTable(lake.raw.name).tableType == "EXTERNAL"
    reopened_lake = Lake(spark, lake.root, prefix=f"other_{lake.prefix}")
    assert collect_sorted_rows(reopened_lake.raw.read()) == collect_sorted_rows(
        lake.raw.read()
    )
    assert reopened_lake.raw.partitions() == {(VIEWED, "2025-03-03"), (None, None)}


def test_write_leaves_session_config_unchanged(spark, lake):
    original_conf = spark.conf.getAll
    lake.raw.replace_partitions(df_from_dicts(spark, [make_raw_row("a")], RAW))
    assert spark.conf.getAll == original_conf


def test_compaction_merges_small_files_and_skips_compact_partitions(spark, lake):
    lake.raw.append(df_from_dicts(spark, [make_raw_row("tidy", SAVED)], RAW))
    already_compact_files = list_data_files(lake.raw.location)
    for batch in range(4):
        lake.raw.append(
            df_from_dicts(
                spark, [make_raw_row(f"{batch}-{n}") for n in range(13)] + [{}], RAW
            )
        )
    for _ in range(2):
        lake.raw.append(
            df_from_dicts(spark, [make_raw_row("half full", LIKED)] * 6, RAW)
        )
    rows_before = collect_sorted_rows(lake.raw.read())

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rewritten_partitions = maintenance.compact(lake.raw, 10)
    assert rewritten_partitions == {
        (VIEWED, "2025-03-03"),
        (LIKED, "2025-03-03"),
        (None, None),
    }
    assert_same_rows(
        maintenance.summarize_file_layout(lake.raw),
        [
            (VIEWED, day(0), 52, 6, 10),
            (LIKED, day(0), 12, 2, 10),
            (SAVED, day(0), 1, 1, 1),
            (None, None, 4, 1, 4),
        ],
    )
    assert collect_sorted_rows(lake.raw.read()) == rows_before
    assert already_compact_files < list_data_files(lake.raw.location)
    assert maintenance.compact(lake.raw, 10) == set()


def test_recovers_rewrite_interrupted_after_deleting_old_files(
    spark, lake, monkeypatch
):
    for event_id in "ab":
        lake.raw.append(df_from_dicts(spark, [make_raw_row(event_id)], RAW))

    def drop_partitions_and_fail(table: PartitionedTable, df, **kwargs) -> None:
        table.drop_partitions(table.partitions())
        raise SimulatedFailure

    # The scope exits normally, so the failed run's scratch data is deleted before recovery.
    with scratch_scope(), monkeypatch.context() as patch, pytest.raises(
        SimulatedFailure
    ):
        patch.setattr(PartitionedTable, "_insert", drop_partitions_and_fail)
        maintenance.compact(lake.raw, 10)
    assert not list_data_files(lake.raw.location)

    restarted_lake = Lake(spark, lake.root, prefix=f"restarted_{lake.prefix}")
    with pytest.raises(RuntimeError, match="middle of a rewrite"):
        restarted_lake.raw.read()
    with pytest.raises(RuntimeError, match="middle of a rewrite"):
        read_table(spark, lake.root, "raw_events")
    assert list_data_files(lake.path("raw", "_rewrites"))
    restarted_lake.raw.append(df_from_dicts(spark, [make_raw_row("c")], RAW))
    restarted_lake.raw.recover()
    assert collect_sorted_rows(restarted_lake.raw.read().select("event_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


@pytest.mark.parametrize("managed", [False, True])
def test_expiry_removes_partitions_from_catalog_and_storage(spark, managed):
    lake = Lake.scratch(spark, managed=managed)
    lake.raw.append(
        df_from_dicts(spark, [make_raw_row("kept", instant=at(days=1)), {}], RAW)
    )
    retained_files = list_data_files(lake.root)
    retained_partitions = lake.raw.partitions()
    expired_rows = [
        make_raw_row("old") | {"topic": topic} for topic in (VIEWED, None, "it's/odd=1")
    ]
    lake.raw.append(df_from_dicts(spark, expired_rows, RAW))

    assert len(maintenance.expire(lake.raw, day(11), retention_days=10)) == 3
    assert (list_data_files(lake.root), lake.raw.partitions()) == (
        retained_files,
        retained_partitions,
    )
    assert maintenance.expire(lake.raw, day(11), retention_days=10) == set()


def test_user_erasure_clears_emptied_partitions_and_skips_unaffected_ones(spark, lake):
    lake.silver.append(
        df_from_dicts(spark, [make_silver_row(VIEWED, 1, 1, at(days=2))], SILVER)
    )
    unaffected_files = list_data_files(lake.silver.location)
    lake.silver.append(df_from_dicts(spark, [make_silver_row(VIEWED, 7, 1)], SILVER))
    events_df = df_from_dicts(
        spark,
        [make_raw_row("gone", user_id=7), make_raw_row("kept", user_id=None)],
        RAW,
    )
    lake.raw.append(events_df)
    lake.quarantine.append(events_df.withColumn("violations", array(lit("bad_rating"))))

    # Synthetic malformed messages.
    malformed_messages = [
        b'{"payload": {"user_id": "7"}}',
        b'{"payload": "{\\"user_id\\": 7}"}',
        b"oops",
    ]
    store_dead_letters(
        df_from_dicts(
            spark, [record(value, VIEWED) for value in malformed_messages], RECORD
        ),
        lake,
    )

    maintenance.erase_users(lake, [7, 2**40])
    assert collect_sorted_rows(lake.dead_letters.read().select("value")) == [(b"oops",)]
    assert list_data_files(lake.silver.location) == unaffected_files
    for table in (lake.raw, lake.quarantine):
        assert collect_sorted_rows(table.read().select("event_id")) == [("kept",)]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, lake):
    existing_rows = [
        make_silver_row(VIEWED, 1, 1, at(days=day_offset)) for day_offset in range(3)
    ]
    lake.silver.append(df_from_dicts(spark, existing_rows, SILVER))
    files_before = list_data_files(lake.silver.location)
    updated_row = existing_rows[0] | {"category": None}
    new_row = make_silver_row(VIEWED, 2, 2, at(days=1))
    incoming_df = df_from_dicts(spark, [updated_row, new_row, existing_rows[2]], SILVER)

    changes_df = upsert(lake.silver, incoming_df, ["event_id", "date"])
    assert collect_sorted_rows(changes_df.select("date", "action")) == [
        (day(0), "updated"),
        (day(1), "inserted"),
    ]
    expected_df = df_from_dicts(
        spark, [updated_row, new_row, *existing_rows[1:]], SILVER
    )
    assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(expected_df)
    files_after = list_data_files(lake.silver.location)
    assert [file.parent.name for file in files_before - files_after] == [
        "date=2025-03-03"
    ]

    assert upsert(lake.silver, incoming_df, ["event_id", "date"]).isEmpty()
    assert list_data_files(lake.silver.location) == files_after


def test_upsert_touches_one_bucket_and_partition_overwrite_replaces_whole_day(spark):
    original_lake = Lake.scratch(spark, silver_buckets=8)
    existing_rows = [make_silver_row(VIEWED, user, 1) for user in range(400)]
    original_lake.silver.append(df_from_dicts(spark, existing_rows, SILVER))
    lake = Lake(spark, original_lake.root, prefix=f"other_{original_lake.prefix}")
    files_before = list_data_files(lake.silver.location)

    correction_df = df_from_dicts(
        spark, [existing_rows[0] | {"category": "toys"}], SILVER
    )
    bucketed_table, bucketed_df = lake.silver.finest(correction_df)
    ((_, bucket),) = bucketed_table.partitions_of(bucketed_df)
    other_bucket_files = {
        file: file.read_bytes()
        for file in files_before
        if file.parent.name != f"bucket={bucket}"
    }
    # Temporarily corrupt these files so that any scan of them fails.
    for file, contents in other_bucket_files.items():
        file.write_bytes(bytes(len(contents)))
    upsert(lake.silver, correction_df, ["event_id", "date"])
    assert len(other_bucket_files) == 7 and list_data_files(
        lake.silver.location
    ) & files_before == set(other_bucket_files)
    for file, contents in other_bucket_files.items():
        file.write_bytes(contents)
    silver_df = read_table(spark, lake.root, "silver_events")
    assert silver_df.columns == lake.silver.read().columns == SILVER.names
    assert collect_sorted_rows(silver_df.groupBy("category").count()) == [
        ("books", 399),
        ("toys", 1),
    ]

    maintenance.erase_users(lake, range(3, 400))
    assert lake.silver.read().count() == 3
    lake.silver.replace_partitions(correction_df)
    assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(correction_df)


def test_live_table_upsert_is_idempotent_and_removes_old_versions(spark, lake):
    table = replace(
        lake.live_table("counters", ["key"], COUNTER_SCHEMA), batches_per_generation=2
    )
    batches = [{"a": 1, "b": 1, None: 1}, {"a": 2, "b": 0}, {"c": 3}, {}, {"a": 5}]
    expected = {}
    for batch_id, changes in enumerate(batches):
        previous_state = expected
        expected = {
            key: value for key, value in (previous_state | changes).items() if value
        }
        batch_df = df_from_tuples(spark, changes.items(), "key string, value int")
        for _ in range(2):
            table.upsert(batch_df, batch_id, delete_if=col("value") == 0)
        assert dict(collect_sorted_rows(lake.live_rows("counters"))) == expected
        assert (
            dict(collect_sorted_rows(table.read(before_batch=batch_id)))
            == previous_state
        )
    assert table.versions.partitions() == {("2",)}
    assert table.versions.read().filter("key = 'b'").isEmpty()


def test_scratch_data_is_stored_in_shared_folder_and_deleted_on_scope_exit(
    spark, tmp_path
):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_snapshot = snapshot(spark.range(3), total=F.sum("id"))
        lake = Lake.scratch(spark)
        namespace = lake.namespace("raw")
        assert scoped_snapshot.measures == {"total": 3}
        assert Path(scoped_snapshot.folder.path).parent == Path(
            get_shared_folder(spark)
        )
    assert not list_data_files(scoped_snapshot.folder.path)
    assert not spark.catalog.databaseExists(namespace)
    assert outer_df.count() == 2
