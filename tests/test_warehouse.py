"""Test warehouse loads against the in-process database."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error
from cartwheel.schema import RECORD, SILVER, VIEWED
from cartwheel.sources.warehouse import Warehouse
from tests.support import (
    at,
    df_from_dicts,
    collect_sorted_rows,
    make_silver_row,
    df_from_tuples,
)

STOCK_SCHEMA = "id int, shelf string, units int"


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse.for_session(spark)


@pytest.fixture
def jvm_in_new_york(spark):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_time_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    yield
    time_zone_class.setDefault(original_time_zone)


def test_values_round_trip_during_ambiguous_dst_hour(spark, warehouse, jvm_in_new_york):
    timestamps = [
        dt.datetime(2025, 11, 2, hour, 30, 0, 123456, dt.UTC) for hour in (5, 6)
    ]
    rows = [
        make_silver_row(
            VIEWED,
            2**62,
            1,
            timestamp,
            category=category,
            price=Decimal("-9999999999.99"),
        )
        for timestamp in timestamps
        for category in (None, "", " a ", "🎁" * 40_000)
    ]
    events_df = df_from_dicts(spark, rows, SILVER)
    warehouse.replace("exact", events_df)
    assert collect_sorted_rows(warehouse.read("exact")) == collect_sorted_rows(
        events_df
    )


def test_upsert_updates_and_inserts(spark, warehouse):
    warehouse.upsert(
        "stock",
        df_from_tuples(spark, [(1, "a", 1), (1, "b", 1)], STOCK_SCHEMA),
        ["id", "shelf"],
    )
    warehouse.upsert(
        "stock",
        df_from_tuples(spark, [(1, "a", None), (2, "a", 5)], STOCK_SCHEMA),
        ["id", "shelf"],
    )
    assert collect_sorted_rows(warehouse.read("stock", "id")) == [
        (1, "a", None),
        (1, "b", 1),
        (2, "a", 5),
    ]


def test_failed_load_leaves_table_unchanged(spark, warehouse):
    stock_df = df_from_tuples(spark, [(1, "a", 1)], STOCK_SCHEMA)
    warehouse.replace("kept", stock_df)
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        warehouse.replace(
            "kept", spark.range(3).filter(raise_error("unreadable").isNull())
        )
    assert collect_sorted_rows(warehouse.read("kept", "id")) == collect_sorted_rows(
        stock_df
    )


def test_resends_only_the_chunk_duplicated_by_task_retry(spark, warehouse, monkeypatch):
    original_send = Warehouse._send
    sent_row_counts = []

    def send_first_chunk_twice(self, df, table, keys) -> int:
        sent_row_counts.append(original_send(self, df, table, keys))
        if len(sent_row_counts) == 1:
            df.write.jdbc(self.url, f'"{table}"', mode="append")
        return sent_row_counts[-1]

    monkeypatch.setattr(Warehouse, "_send", send_first_chunk_twice)
    stock_df = df_from_tuples(
        spark, [(row_id, "a", 1) for row_id in range(12)], STOCK_SCHEMA
    )
    replace(warehouse, connections=2, rows_per_task=2).replace("once", stock_df)
    assert sent_row_counts == [4] * 4
    assert collect_sorted_rows(warehouse.read("once", "id")) == collect_sorted_rows(
        stock_df
    )


def test_subsequent_loads_preserve_indexes_and_views(spark, warehouse):
    warehouse.replace("served", df_from_tuples(spark, [(1, "a", 1)], STOCK_SCHEMA))
    with warehouse._transaction() as transaction:
        transaction.run('CREATE UNIQUE INDEX "served_id" ON "served" ("id")')
        transaction.run('CREATE VIEW "served_ids" AS SELECT "id" FROM "served"')
    for row_id in (2, 3):
        warehouse.replace(
            "served", df_from_tuples(spark, [(row_id, "a", 1)], STOCK_SCHEMA)
        )
    with pytest.raises(Py4JJavaError, match="served_id"):
        warehouse.replace(
            "served", df_from_tuples(spark, [(4, "a", 1), (4, "b", 1)], STOCK_SCHEMA)
        )
    assert collect_sorted_rows(warehouse.read("served_ids", "id")) == [(3,)]


def test_empty_load_clears_table(spark, warehouse):
    warehouse.replace("emptied", df_from_tuples(spark, [(1, "a", 1)], STOCK_SCHEMA))
    warehouse.replace("emptied", df_from_tuples(spark, [], STOCK_SCHEMA))
    assert collect_sorted_rows(warehouse.read("emptied", "id")) == []
