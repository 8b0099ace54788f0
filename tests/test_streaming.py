"""Test streaming jobs across stops, restarts and crashes. Malformed messages are synthetic."""

from collections import Counter
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from cartwheel.plans.raw import write_batch
from cartwheel.registry import load_expected_sql
from cartwheel.schema import EVENT, ORDERED, RECORD, SAVED, SILVER, VIEWED
from cartwheel.session import configured
from cartwheel.sources.topics import FolderTopics, Subscription
from cartwheel.streaming import queries, views
from cartwheel.streaming.jobs import UNTIL_CAUGHT_UP, AppendedView
from cartwheel.streaming.rehearsal import StreamSimulator
from cartwheel.streaming.sessions import LiveSessions
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    day,
    event,
    get_executed_plan,
    df_from_dicts,
    record,
    collect_sorted_rows,
    run_sql,
    make_silver_row,
    df_from_tuples,
)


def create_event_log_df(spark, *events: dict):
    return df_from_dicts(spark, map(record, events), RECORD)


def test_empty_batch_is_neither_written_nor_reported(spark, lake):
    report_callback = MagicMock()
    assert (
        write_batch(df_from_dicts(spark, [], EVENT), 0, lake.raw, report_callback) == 0
    )
    assert not list_data_files(lake.root)
    assert (
        write_batch(
            df_from_dicts(spark, [event("a")] * 2, EVENT), 1, lake.raw, report_callback
        )
        == 2
    )
    report_callback.assert_called_once_with(1, 2)


def test_dedup_emits_each_event_id_once_across_restarts(spark, odd_dir):
    source_records = collect_sorted_rows(
        run_sql(
            odd_dir,
            'SELECT event_id, topic, partition, "offset" '
            f"FROM ({load_expected_sql('item_records')}) WHERE event_id <> ''",
        )
    )
    emitted_records = collect_sorted_rows(
        queries.stream_dedup_events(spark, str(odd_dir))
    )
    assert set(emitted_records) <= set(source_records)
    assert Counter(row[0] for row in emitted_records) == {
        row[0]: 1 for row in source_records
    }


def test_late_event_merges_two_sessions_even_when_batch_is_replayed(spark, lake):
    simulator = StreamSimulator(LiveSessions(), lake)
    initial_df = create_event_log_df(
        spark, event("a"), event("b", ORDERED, at(minutes=60)), event("c", user_id=2)
    )
    assert simulator.play([initial_df]).count() == 3
    late_df = create_event_log_df(
        spark, event("d", instant=at(minutes=30)), event("e", instant=at(minutes=-1))
    )
    assert_same_rows(
        simulator.play([late_df], crash_in=1),
        [(1, at(minutes=-1), at(minutes=60), 4, True), (2, at(), at(), 1, False)],
    )


def test_cart_opens_on_save_closes_on_order_and_ignores_stale_save(spark, lake):
    simulator = StreamSimulator(views.OPEN_CARTS, lake)

    def process_event(event_type: str, hour: int) -> list[tuple]:
        return collect_sorted_rows(
            simulator.play(
                [create_event_log_df(spark, event("a", event_type, at(hours=hour)))]
            )
        )

    assert process_event(SAVED, 1) == [(1, 2, at(hours=1), None)]
    assert process_event(ORDERED, 3) == []
    assert process_event(SAVED, 2) == []
    assert process_event(SAVED, 4) == [(1, 2, at(hours=4), at(hours=3))]


def test_cart_matches_use_one_state_store_per_partition_without_row_count_tracking(
    spark, lake
):
    topics = FolderTopics(spark, lake.path("topics"))
    topics.append(
        create_event_log_df(spark, event("save", SAVED), event("order", ORDERED))
    )
    query = views.CART_ORDER_MATCHES.follow(
        topics, lake, UNTIL_CAUGHT_UP, starting="earliest"
    )
    query.awaitTermination()
    (join_metrics,) = (
        operator
        for operator in query.lastProgress.stateOperators
        if "Join" in operator.operatorName
    )
    assert join_metrics.numStateStoreInstances == join_metrics.numShufflePartitions
    assert join_metrics.numRowsUpdated > 0 and join_metrics.numRowsTotal == 0
    assert spark.conf.get("spark.sql.streaming.join.stateFormatVersion", None) is None


@pytest.mark.parametrize("first_start", ["usual", "four_stores", "on_heap"])
def test_cart_matches_tolerate_bad_records_and_resume_from_any_checkpoint_format(
    spark, lake, first_start
):
    job = views.CART_ORDER_MATCHES
    initial_job, initial_conf = job, {}
    if first_start == "four_stores":
        initial_job = AppendedView(job.name, job.pattern, job.transform)
    if first_start == "on_heap":
        provider = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        initial_conf = {"spark.sql.streaming.stateStore.providerClass": provider}
    save = event("save", SAVED)
    order = event("order", ORDERED, at(hours=1))
    invalid_events = [event("", SAVED), event(None, ORDERED)]
    invalid_events += [
        event("no_user", event_type, user_id=None) for event_type in (SAVED, ORDERED)
    ]
    malformed_df = df_from_dicts(
        spark, [record(b"oops", SAVED), record(None, ORDERED)], RECORD
    )

    with configured(spark, initial_conf):
        StreamSimulator(initial_job, lake).play(
            [
                create_event_log_df(spark, order, order, *invalid_events).union(
                    malformed_df
                )
            ]
        )
    out_of_window_order = event("too_late", ORDERED, at(hours=1, microseconds=1))
    matches_df = StreamSimulator(job, lake).play(
        [
            create_event_log_df(
                spark, save, save, order, out_of_window_order, *invalid_events
            )
        ]
    )
    assert collect_sorted_rows(matches_df) == [
        (1, 2, "save", at(), "order", at(hours=1))
    ]


def test_published_messages_get_increasing_offsets(spark, lake):
    topics = FolderTopics(spark, lake.path("topics"))
    for value in (b"first", b"second"):
        topics.publish(
            df_from_tuples(spark, [(VIEWED, value)] * 20, "topic string, value binary")
        )
    offset_ranges_df = (
        topics.read().groupBy("value").agg(F.min("offset"), F.max("offset"))
    )
    first_range, second_range = collect_sorted_rows(offset_ranges_df)
    assert first_range[2] < second_range[1]
    assert topics.read().select("partition", "offset").distinct().count() == 40


def test_saved_offsets_are_pushed_down_to_topic_folder_scan(spark, lake):
    topics = FolderTopics(spark, lake.path("topics"))
    log = [
        record(event("a"), partition=offset // 5, offset=offset) for offset in range(10)
    ]
    topics.append(df_from_dicts(spark, log, RECORD))
    unread_df = topics.read_from({(VIEWED, 0): 3, (VIEWED, 1): None}).select("offset")
    assert topics.partitions() == [(VIEWED, 0), (VIEWED, 1)]
    assert (
        "GreaterThanOrEqual(offset,3)"
        in get_executed_plan(unread_df).split("PushedFilters")[1]
    )
    assert collect_sorted_rows(unread_df) == [(offset,) for offset in range(3, 10)]


def test_session_batch_reads_only_date_partitions_near_its_events(spark, lake):
    simulator = StreamSimulator(LiveSessions(), lake)
    evening_events = [
        event("a", instant=at(days=day_offset, minutes=-10)) for day_offset in (0, 5, 9)
    ]
    simulator.play([create_event_log_df(spark, *evening_events)])
    files = list_data_files(lake.path("marts"))
    other_day_files = {
        file: file.read_bytes() for file in files if f"={day(4)}" not in str(file)
    }
    # Temporarily corrupt these files so that any scan of them fails.
    for file, contents in other_day_files.items():
        file.write_bytes(bytes(len(contents)))
    sessions_df = simulator.play(
        [create_event_log_df(spark, event("b", instant=at(days=5, minutes=10)))]
    )
    for file, contents in other_day_files.items():
        file.write_bytes(contents)
    assert len(other_day_files) == 2
    assert collect_sorted_rows(sessions_df.select("events")) == [(1,), (1,), (2,)]


def test_price_check_uses_skew_join_for_hot_item(spark, lake):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    topics = FolderTopics(spark, lake.path("topics"))
    topics.append(
        create_event_log_df(spark, *[event("a", ORDERED)] * 3_000).repartition(4)
    )
    job = views.build_price_check_job(
        df_from_dicts(spark, [make_silver_row(VIEWED, 1, 2)], SILVER)
    )
    with configured(spark, skew_join_conf):
        query = job.follow(topics, lake, UNTIL_CAUGHT_UP, starting="earliest")
        query.awaitTermination()
    assert "skew=true" in query._jsq.explainInternal(False)
    assert collect_sorted_rows(job.result(lake).groupBy("verdict").count()) == [
        ("ok", 3_000)
    ]


def test_unknown_starting_position_is_rejected():
    with pytest.raises(ValueError, match="starting"):
        Subscription(starting="newest")
