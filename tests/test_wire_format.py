"""Tests for message parsing and encoding. The malformed messages are synthetic test data."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_date, isnull

from cartwheel import schema
from cartwheel.audits import queries as audit_queries
from cartwheel.audits.messages import (
    store_dead_letters,
    repair_messages,
    detect_schema_drift,
)
from cartwheel.functions.money import to_cents
from cartwheel.functions.times import (
    format_timestamp,
    parse_timestamp,
    parse_local_date,
)
from cartwheel.operators import envelope, parsing
from tests.support import (
    START,
    assert_same_rows,
    get_executed_plan,
    df_from_dicts,
    record,
    collect_sorted_rows,
    df_from_tuples,
)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


# message: (event_id, user_id, item_id, price, problem)
MESSAGE_CASES = {
    b'{"event_id":"a","extra":1}': ("a", None, None, None, None),
    b'{"event_id":7}': ("7", None, None, None, None),
    b'{"EVENT_ID":"a"}': (None, None, None, None, None),
    b' {"event_id":"a",\n"payload":{"price":5}}\n': ("a", None, None, 5.0, None),
    b'{"event_id":"a","rejected":"x","values":1}': ("a", None, None, None, None),
    b'{"payload":{"price":1e39,"item_id":2}}': (None, None, 2, None, None),
    b'{"payload":{"user_id":"1","item_id":2}}': (None, None, 2, None, "bad_field"),
    b'{"payload":{"user_id":2147483648,"item_id":2}}': (
        None,
        None,
        2,
        None,
        "bad_field",
    ),
    b'{"payload":{"user_id":[1],"item_id":2}}': (None, None, 2, None, "bad_field"),
    b'{"payload":{"price":"NaN","item_id":2}}': (None, None, 2, None, "bad_field"),
    b'{"payload":"","event_id":"a"}': ("a", None, None, None, "bad_field"),
    b'{"event_id":"a","payload":{"price":NaN}}': (None, None, None, None, "not_object"),
    b'{"event_id":"a","payload":{"user_id":1}': (None, None, None, None, "not_object"),
    b'{"event_id":"a"},{"event_id":"b"}': (None, None, None, None, "not_object"),
    b'{"event_id":"a"}}': (None, None, None, None, "not_object"),
    b'{"event_id":"a"}]}': (None, None, None, None, "not_object"),
    b'{"event_id":"a"}]} junk': (None, None, None, None, "not_object"),
    b'{"event_id":"a"},{}]}': (None, None, None, None, "not_object"),
    b'{"event_id":"a"}],"x":[1': (None, None, None, None, "not_object"),
    b'1],"values":[{"event_id":"a"}': (None, None, None, None, "not_object"),
    b'{}],"values":[{},{"event_id":"a"}': (None, None, None, None, "not_object"),
    b'[{"event_id":"a"}]': (None, None, None, None, "not_object"),
    b"null": (None, None, None, None, "not_object"),
    b'{"event_id":"\xff"}': (None, None, None, None, "not_utf8"),
    b" \t\r\n": (None, None, None, None, "empty"),
    None: (None, None, None, None, "empty"),
}

# input string: (local date, UTC timestamp)
TIMESTAMP_CASES = {
    "2024-03-01T12:00:00Z": ("2024-03-01", "2024-03-01T12:00"),
    "2024-03-01T23:59:59.999999+00:00": ("2024-03-01", "2024-03-01T23:59:59.999999"),
    "2024-03-01T23:30:00-05:00": ("2024-03-01", "2024-03-02T04:30"),
    "2024-03-10 02:30:00.25": ("2024-03-10", "2024-03-10T02:30:00.25"),
    "2024-03-01T12:30+0300": ("2024-03-01", "2024-03-01T09:30"),
    "2024-03-01T12-02": ("2024-03-01", "2024-03-01T14:00"),
    "2024-03-01T12:30Z": ("2024-03-01", "2024-03-01T12:30"),
    "2024-03-01": ("2024-03-01", "2024-03-01"),
    "2024-03": ("2024-03-01", "2024-03-01"),
    "2024": ("2024-01-01", "2024-01-01"),
    "2024-03-01T25:61:00Z": ("2024-03-01", None),
    "2024-03-01T12:00:00 Europe/Paris": ("2024-03-01", None),
    "2024-02-30T00:00:00Z": (None, None),
    "12:00:00": (None, None),
    "01.03.2024": (None, None),
    "1709294": (None, None),
    "": (None, None),
    None: (None, None),
}


def test_parse_events_returns_one_row_per_message_with_recoverable_fields(spark):
    records = df_from_dicts(
        spark, [record(value, "item_viewed") for value in MESSAGE_CASES], schema.RECORD
    )
    payload_columns = [
        f"event.payload.{name}" for name in ("user_id", "item_id", "price")
    ]
    parsed = parsing.parse_events(records, keep_corrupt=True)
    assert_same_rows(
        parsed.select("value", "event.event_id", *payload_columns, "problem"),
        [(value, *fields) for value, fields in MESSAGE_CASES.items()],
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    records = df_from_dicts(spark, [record(b"{}", "item_viewed")], schema.RECORD)
    unfiltered_plan = get_executed_plan(parsing.parse_events(records))
    filtered_plan = get_executed_plan(
        parsing.parse_typed_events(records, "user_id", "item_id", "event_ts")
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")


def test_parses_local_dates_and_timestamps_from_strings(spark):
    text_col = col("text")
    df = df_from_tuples(spark, [(text,) for text in TIMESTAMP_CASES], "text string")
    assert_same_rows(
        df.select(text_col, parse_local_date(text_col), parse_timestamp(text_col)),
        [
            (text, local_date and dt.date.fromisoformat(local_date), ts and utc(ts))
            for text, (local_date, ts) in TIMESTAMP_CASES.items()
        ],
    )


def test_formats_timestamps_in_utc_across_dst_transitions(spark):
    timestamps = [
        *map(
            utc, ["2025-03-09T02:30", "2025-11-02T04:00:00.25", "1969-12-31T23:59:59.9"]
        )
    ]
    df = df_from_tuples(spark, [(ts,) for ts in [*timestamps, None]], "ts timestamp")
    assert_same_rows(
        df.select(format_timestamp(col("ts"))),
        [(ts.isoformat(timespec="microseconds"),) for ts in timestamps] + [(None,)],
    )


def test_rounds_float_prices_to_cents(spark):
    expected_by_price = {
        1299.99: "1299.99",
        0.125: "0.13",
        -0.125: "-0.13",
        1e10: None,
        float("inf"): None,
    }
    prices = df_from_tuples(spark, enumerate(expected_by_price), "id int, price float")
    assert_same_rows(
        prices.select("id", to_cents(col("price"))),
        enumerate(text and Decimal(text) for text in expected_by_price.values()),
    )


def test_subscription_pattern_must_match_full_topic_name(spark):
    names = [
        "item_a",
        "item_",
        "audit_item_a",
        "items",
        "ITEM_A",
        "item_a\n",
        "b",
        "bb",
    ]
    topics = df_from_tuples(spark, [(name,) for name in names], "topic string")
    assert_same_rows(parsing.filter_subscribed(topics), [("item_a",), ("item_",)])
    assert_same_rows(parsing.filter_subscribed(topics, "items|b"), [("items",), ("b",)])


def test_defaults_apply_to_missing_columns_but_not_to_nulls(spark):
    nulls = df_from_tuples(
        spark, [("a", None, None)], "event_id string, timestamp string, topic string"
    )
    null_result = parsing.with_default_topic(parsing.with_event_date(nulls))
    assert collect_sorted_rows(null_result.select("topic", "date")) == [(None, None)]

    missing_result = parsing.with_default_topic(
        parsing.with_event_date(nulls.select("event_id"))
    )
    assert collect_sorted_rows(
        missing_result.select("topic", col("date") == current_date())
    ) == [("unknown", True)]


def test_message_contains_only_fields_for_its_event_type_in_order(spark):
    row = {"event_id": "a", "ts": START, "user_id": 2**40, "price": Decimal("9.90")}
    row |= {"event_type": schema.ORDERED, "quantity": 2, "rating": 5, "reason": "spam"}
    activity = df_from_dicts(
        spark, [row, row | {"event_type": "item_ordered "}], schema.ACTIVITY
    )
    assert collect_sorted_rows(envelope.activity_to_messages(activity)) == [
        (
            "item_ordered",
            b'{"event_id":"a","event_type":"item_ordered",'
            b'"timestamp":"2025-03-03T00:00:00.000000+00:00",'
            b'"payload":{"user_id":1099511627776,"price":9.90,"quantity":2}}',
        )
    ]


def test_dead_letter_storage_is_idempotent_and_repairs_are_lossless(spark, lake):
    expected_repairs = {
        b'[{"event_id":"a","payload":{"user_id":1}},{"event_id":"b","payload":{}}]': [
            ("a", 1, None),
            ("b", None, None),
        ],
        b'{"event_id":"c","payload":"{\\"user_id\\":2,\\"price\\":1.5}"}': [
            ("c", 2, 1.5)
        ],
        b'{"event_id":"d","payload":{"user_id":"3","price":"329,5"}}': [
            ("d", 3, 329.5)
        ],
        b'{"event_id":"j}{","payload":{}}\n{"event_id":"k","payload":{"user_id":4}}': [
            ("j}{", None, None),
            ("k", 4, None),
        ],
        b'{"event_id":"l","payload":{}}\n{"event_id":"m","payload":{"quantity":1.5}}': [],
        b'{"event_id":"n","payload":{}} {"event_id":"o","pay': [],
        b'{"event_id":"p","payload":"{}{\\"user_id\\":5}"}': [],
        b'{"event_id":"e","payload":{"price":"1,299"}}': [],
        b'{"event_id":"f","payload":{"quantity":1.5}}': [],
        b'{"event_id":"g","payload":{"user_id":3000000000}}': [],
        b'{"event_id":"h","payload":"oops"}': [],
        b'{"event_id":"i","payload":{"user_id":': [],
        b"\xff": [],
        None: [],
    }
    records = df_from_dicts(
        spark,
        [record(value, "item_a") for value in [*expected_repairs, b"{}"]],
        schema.RECORD,
    )
    assert [store_dead_letters(records, lake) for _ in range(2)] == [
        len(expected_repairs),
        0,
    ]
    assert_same_rows(
        lake.dead_letters.read().select("value"),
        [(value,) for value in expected_repairs],
    )

    repaired_messages = envelope.encode_events(
        repair_messages(lake.dead_letters.read())
    )
    events = parsing.flatten_envelope(parsing.parse_events(repaired_messages))
    assert_same_rows(
        events.select("event_id", "payload.user_id", "payload.price"),
        [row for rows in expected_repairs.values() for row in rows],
    )


def test_repaired_log_events_originate_from_dead_letters(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    position_columns = list(parsing.RECORD_POSITION_COLUMNS)
    repaired = audit_queries.repair_dead_letters(spark, data_dir)
    dead_letter_positions = collect_sorted_rows(
        audit_queries.dead_letter_messages(spark, data_dir).select(position_columns)
    )
    assert (
        set()
        < set(collect_sorted_rows(repaired.select(position_columns)))
        < set(dead_letter_positions)
    )
    assert repaired.filter(isnull("event_id")).isEmpty()


def test_schema_drift_report_handles_duplicate_keys_and_numeric_formats(spark):
    message = (
        b'{"a": "x", "a": 1, "b": 1.0, "c": 1e2, "d": 123456789012345678901234567890,'
        b' "q\\"": "{", "payload": 5, "payload": {"price": "\\\\", "e": {"deep": 1}, "f": null}}'
    )
    long_message = json.dumps({"a": '\\"' * 50_000}).encode()
    records = df_from_dicts(
        spark,
        [record(value, "item_a") for value in (message, long_message)],
        schema.RECORD,
    )
    assert_same_rows(
        detect_schema_drift(records).select(
            "path", "json_type", "messages", "in_schema"
        ),
        [
            ("a", "integer", 1, False),
            ("a", "string", 1, False),
            ("b", "decimal", 1, False),
            ("c", "decimal", 1, False),
            ("d", "integer", 1, False),
            ('q"', "string", 1, False),
            ("payload", "object", 1, True),
            ("payload.price", "string", 1, True),
            ("payload.e", "object", 1, False),
            ("payload.f", "null", 1, False),
        ],
    )


NULLABLE_TEXT = st.none() | st.text()
NULLABLE_INTEGER = st.none() | st.integers(-(2**31), 2**31 - 1)
PAYLOADS = st.fixed_dictionaries(
    {
        "user_id": NULLABLE_INTEGER,
        "item_id": NULLABLE_INTEGER,
        "category": NULLABLE_TEXT,
        "price": st.none() | st.floats(width=32, allow_nan=False, allow_infinity=False),
        "quantity": NULLABLE_INTEGER,
        "rating": NULLABLE_INTEGER,
        "reason": NULLABLE_TEXT,
    }
)
EVENTS = st.fixed_dictionaries(
    {
        "event_id": NULLABLE_TEXT,
        "event_type": NULLABLE_TEXT,
        "timestamp": NULLABLE_TEXT,
        "payload": st.none() | PAYLOADS,
    }
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(events=st.lists(EVENTS, min_size=5, max_size=20))
def test_events_round_trip_through_encoding_and_parsing(spark, events):
    df = df_from_dicts(spark, events, schema.EVENT)
    messages = envelope.encode_events(parsing.with_default_topic(df))
    assert collect_sorted_rows(
        parsing.parse_events(messages).select("event.*")
    ) == collect_sorted_rows(df)
