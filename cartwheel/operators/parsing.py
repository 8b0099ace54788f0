"""Parse broker records into raw table rows. All functions support batch and streaming input."""

import datetime as dt
import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_date,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from cartwheel.functions.money import to_cents
from cartwheel.functions.times import parse_timestamp, parse_local_date
from cartwheel.schema import EVENT, ITEM_TOPICS, UNKNOWN_TOPIC, struct_of

RECORD_POSITION_COLUMNS = ("topic", "partition", "offset")

_LENIENT_JSON_OPTIONS = {"columnNameOfCorruptRecord": "rejected"}
_STRICT_JSON_OPTIONS = {
    **_LENIENT_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_SYNTAX_CHECK_SCHEMA = struct_of(rejected=StringType())
# Randomly generated so that no message can spoof the JSON wrapper it is parsed in.
_SENTINEL = secrets.token_hex(8)


def is_subscribed(pattern: str = ITEM_TOPICS) -> Column:
    """Return whether a row's topic name fully matches the regular expression `pattern`."""
    return col("topic").rlike(rf"\A(?:{pattern})\z")


def filter_subscribed(records: DataFrame, pattern: str = ITEM_TOPICS) -> DataFrame:
    """Keep the records whose topic matches the subscription `pattern`."""
    return records.filter(is_subscribed(pattern))


def decode_value(value: Column) -> Column:
    """Decode message bytes as UTF-8, returning null for null or invalid input."""
    return try_validate_utf8(value.cast("string"))


def parse_json_objects(text: Column, schema: StructType, strict: bool = True) -> Column:
    """Parse all of `text` as comma-separated JSON objects. The first schema field must be a string.

    Returns a struct of `objects`, which is null for any other input, and `is_clean`, which is false
    if a value has the wrong type. Single quotes and NaN are accepted unless `strict` is set.

    from_json stops after the first value, so the text is wrapped in an array between two sentinel
    objects. Trailing text then causes a syntax error, and closing the array early drops a sentinel.
    """
    options = _STRICT_JSON_OPTIONS if strict else _LENIENT_JSON_OPTIONS
    sentinel_json = json.dumps({schema.names[0]: _SENTINEL})
    wrapped = concat(
        lit(f'{{"values":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
    )

    def validate_and_unwrap(wrapper: Column) -> Column:
        values = wrapper["values"]
        is_clean = wrapper["rejected"].isNull()
        first, last = (
            try_element_at(values, lit(index))[schema.names[0]] for index in (1, -1)
        )
        # Reparse only rejected messages, to distinguish malformed JSON from a type mismatch.
        is_json = (
            is_clean
            | from_json(wrapped, _SYNTAX_CHECK_SCHEMA, options)["rejected"].isNull()
        )
        is_complete = (
            (first == _SENTINEL) & (last == _SENTINEL) & (size(values) > 2) & is_json
        )
        objects = when(is_complete, F.slice(values, 2, size(values) - 2))
        return struct(objects.alias("objects"), is_clean.alias("is_clean"))

    wrapper_schema = struct_of(*_SYNTAX_CHECK_SCHEMA, values=ArrayType(schema))
    # Transforming a one-element array binds the result to a variable, so it is parsed only once.
    return get(
        transform(
            array(from_json(wrapped, wrapper_schema, options)), validate_and_unwrap
        ),
        0,
    )


def parse_events(
    records: DataFrame, keep_corrupt: bool = False, schema: StructType = EVENT
) -> DataFrame:
    """Parse each record's JSON `value` into an `event` struct using the event schema.

    No record is dropped. Missing or mistyped fields become null without affecting other fields,
    unknown keys are ignored, and anything other than a single JSON object gives a null event.

    With `keep_corrupt`, `message` holds the decoded text and `problem` holds the parse error:
    empty, not_utf8, not_object, bad_field, or null on success.
    """
    value = col("value")
    text = decode_value(value)

    def extract_event(result: Column) -> Column:
        event = when(size(result["objects"]) == 1, get(result["objects"], 0))
        return struct(event.alias("event"), result["is_clean"].alias("_is_clean"))

    # A one-row generator stops the optimizer from duplicating the JSON parse in downstream filters.
    parsed = records.select(
        "*", inline(transform(array(parse_json_objects(text, schema)), extract_event))
    )

    new_columns = {"event": _nullify_infinite_price(col("event"))}
    if keep_corrupt:
        new_columns["message"] = text
        new_columns["problem"] = (
            when(isnotnull("event"), when(~col("_is_clean"), "bad_field"))
            .when(value.isNull() | text.rlike(r"\A\s*\z"), "empty")
            .when(text.isNull(), "not_utf8")
            .otherwise("not_object")
        )
    return parsed.withColumns(new_columns).drop("_is_clean")


def flatten_envelope(parsed: DataFrame, keep: Sequence[str] = ("topic",)) -> DataFrame:
    """Select the envelope fields as top-level columns, plus `keep`. The payload stays nested."""
    return parsed.select("event.*", *keep)


def with_event_date(
    batch: DataFrame, processing_date: dt.date | None = None
) -> DataFrame:
    """Add the `date` partition column, using the local date in each event's timestamp.

    A batch without a timestamp column falls back to the processing date. A null or unparseable
    timestamp gives a null date instead, so that the event isn't counted as today's traffic.
    """
    if "timestamp" in batch.columns:
        return batch.withColumn("date", parse_local_date(col("timestamp")))
    return batch.withColumn(
        "date", lit(processing_date) if processing_date else current_date()
    )


def with_default_topic(batch: DataFrame) -> DataFrame:
    """Default `topic` to `unknown` if the column is missing. Null topics stay null."""
    return (
        batch
        if "topic" in batch.columns
        else batch.withColumn("topic", lit(UNKNOWN_TOPIC))
    )


def typed_fields() -> list[Column]:
    """Return the event timestamp and payload as flat columns, with 64-bit ids and price in cents."""
    payload = col("payload")
    return [
        parse_timestamp(col("timestamp")).alias("event_ts"),
        payload["user_id"].cast("bigint").alias("user_id"),
        payload["item_id"].cast("bigint").alias("item_id"),
        payload["category"].alias("category"),
        to_cents(payload["price"]).alias("price"),
        *(payload[name].alias(name) for name in ("quantity", "rating", "reason")),
    ]


def parse_typed_events(records: DataFrame, *required: str) -> DataFrame:
    """Parse records into flat, typed, unvalidated events, dropping any missing a `required` field."""
    metadata_columns = (*RECORD_POSITION_COLUMNS, "broker_ts")
    envelopes = flatten_envelope(parse_events(records), keep=metadata_columns)
    return envelopes.select(*metadata_columns, "event_id", *typed_fields()).dropna(
        subset=required
    )


def _nullify_infinite_price(event: Column) -> Column:
    """Set the price to null if it overflows a float, which the JSON reader parses as infinity."""
    price = event["payload"]["price"]
    return event.withField("payload.price", when(F.abs(price) < float("inf"), price))
