"""Tests for calls to the Kafka and Delta connectors, using mocks in place of their JARs."""

import json
from dataclasses import replace
from unittest.mock import MagicMock

from pyspark.sql import DataFrameReader, DataFrameWriterV2

from cartwheel.schema import RAW, RECORD, SILVER, VIEWED
from cartwheel.sources.datasets import read_silver
from cartwheel.sources.tables import PartitionedTable
from cartwheel.sources.topics import KafkaTopics, Subscription
from tests.support import (
    START,
    at,
    list_data_files,
    df_from_dicts,
    make_raw_row,
    collect_sorted_rows,
    df_from_tuples,
)

# The schema of Spark's Kafka source.
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int"
)


def test_kafka_subscription_is_passed_as_connector_options():
    spark, messages_df = MagicMock(), MagicMock()
    options = {"minPartitions": "64"}
    topics = KafkaTopics(spark, "broker:9092", options)
    connection_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        **options,
    }

    topics.stream(Subscription(), "unused")
    spark.readStream.load.assert_called_once_with(
        subscribePattern="item_.*", startingOffsets="latest", **connection_options
    )
    topics.read("item_rated")
    spark.read.load.assert_called_once_with(
        subscribePattern="item_rated", startingOffsets="earliest", **connection_options
    )
    topics.publish(messages_df)
    messages_df.select.assert_called_once_with("topic", "value")
    messages_df.select().write.mode().save.assert_called_once_with(**connection_options)


def test_kafka_rows_are_mapped_to_record_schema(spark):
    mock_spark = MagicMock()
    row = (b"key", b"{}", VIEWED, 3, 2**40, START, 1)
    mock_spark.read.load.return_value = df_from_tuples(
        spark, [row], KAFKA_RECORD_SCHEMA
    )
    records_df = KafkaTopics(mock_spark, "broker:9092").read()
    assert records_df.schema == RECORD
    assert collect_sorted_rows(records_df) == [(3, 2**40, START, b"{}", VIEWED)]


def test_kafka_resumes_from_saved_offsets_and_reads_new_partition_from_earliest():
    spark = MagicMock()
    create_admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create
    admin = create_admin.return_value
    topic = MagicMock()
    admin.listTopics().names().get.return_value = [VIEWED, "audit_item_viewed"]
    admin.describeTopics().allTopicNames().get.return_value = {VIEWED: topic}
    topic.partitions.return_value = [
        MagicMock(**{"partition.return_value": n}) for n in (0, 1)
    ]

    topics = KafkaTopics(spark, "broker:9092", {"minPartitions": "64"})
    topics.read_from(dict(zip(topics.partitions(), [70, None], strict=True)))
    options = spark.read.load.call_args.kwargs
    create_admin.assert_called_once_with({"bootstrap.servers": "broker:9092"})
    assert json.loads(options["assign"]) == {VIEWED: [0, 1]}
    assert json.loads(options["startingOffsets"]) == {VIEWED: {"0": 70, "1": -2}}


def test_delta_table_creation_skips_partition_recovery():
    spark = MagicMock()
    spark.catalog.tableExists.return_value = False
    schema = MagicMock(**{"toDDL.return_value": "id INT, date DATE"})
    PartitionedTable(
        spark, "raw.events", schema, ("date",), "s3a://lake/raw", "delta"
    ).create()
    assert " ".join(spark.sql.call_args.args[0].split()) == (
        "CREATE TABLE IF NOT EXISTS raw.events (id INT, date DATE) USING delta "
        "PARTITIONED BY (date) LOCATION 's3a://lake/raw'"
    )
    spark.catalog.recoverPartitions.assert_not_called()


def test_delta_rewrites_and_drops_partitions_with_one_overwrite_each(
    spark, lake, monkeypatch
):
    lake.raw.append(
        df_from_dicts(
            spark, [make_raw_row(str(n), instant=at(days=n)) for n in range(3)], RAW
        )
    )
    table = replace(lake.raw, format="delta")
    files_before = list_data_files(lake.root)
    conditions = []
    monkeypatch.setattr(
        DataFrameWriterV2,
        "overwrite",
        lambda _, condition: conditions.append(condition),
    )

    first, second, third = sorted(table.partitions())
    table.rewrite_partitions(table.read([first]), [second])
    table.drop_partitions([third, (VIEWED, "1999-01-01")])
    overwritten_rows = [
        collect_sorted_rows(table.read().filter(condition).select("event_id"))
        for condition in conditions
    ]
    assert overwritten_rows == [[("0",), ("1",)], [("2",)]]
    assert list_data_files(lake.root) == files_before


def test_read_silver_uses_delta_format_when_delta_log_exists(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "silver/events/_delta_log").mkdir(parents=True)
    mock_load = MagicMock(return_value=df_from_dicts(spark, [], SILVER))
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    read_silver(spark, str(tmp_path))
    mock_load.assert_called_once_with(f"{tmp_path}/silver/events", format="delta")
