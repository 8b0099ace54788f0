"""Message audits: dead-letter storage and repair, and schema drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    count,
    explode,
    flatten,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from cartwheel.functions.times import utc_date
from cartwheel.operators.parsing import (
    RECORD_POSITION_COLUMNS,
    decode_value,
    parse_json_objects,
    parse_events,
)
from cartwheel.schema import EVENT, PAYLOAD, struct_of
from cartwheel.sources.lake import Lake
from cartwheel.sources.merging import insert_missing

_SCHEMA_PATHS = (*EVENT.names, *(f"payload.{name}" for name in PAYLOAD.names))

# These patterns resume at the end of the previous match, so they never start inside a string.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G(?<skipped>(?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}'
)
_NEXT_DIGITS_PATTERN = rf'\G(?<skipped>(?:[^"1-9]++|{_JSON_STRING_PATTERN})*+)[1-9]\d*+'
_NEXT_OBJECT_BOUNDARY_PATTERN = (
    rf'\G(?<skipped>(?:[^"}}]++|{_JSON_STRING_PATTERN}|\}}(?!\s*+\{{))*+)\}}'
)

_JSON_TYPE_BY_FIRST_CHAR = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def store_dead_letters(records: DataFrame, lake: Lake) -> int:
    """Store malformed records with their original bytes and return the number of rows inserted.

    The raw table keeps only the parseable part of a malformed message, so the dead-letter table is
    the only source for repairing and republishing it. The first user id in each message is
    extracted on a best-effort basis and stored with it, so that user erasure can find the row.
    """
    text = make_valid_utf8(col("value").cast("string"))
    user_id = regexp_extract(text, r'user_id[\\"\'\s]*:[\\"\'\s]*(-?\d+)', 1)
    dead_letters = (
        parse_events(records, keep_corrupt=True)
        .filter(isnotnull("problem"))
        .select(
            *RECORD_POSITION_COLUMNS,
            "problem",
            "value",
            "event.event_id",
            user_id.try_cast("bigint").alias("user_id"),
            utc_date("broker_ts").alias("arrival_date"),
        )
    )
    return insert_missing(lake.dead_letters, dead_letters, RECORD_POSITION_COLUMNS)


def repair_messages(dead_letters: DataFrame) -> DataFrame:
    """Return the unambiguously recoverable events in dead letters, with their log positions.

    Handles array-wrapped or concatenated events, payloads encoded as JSON strings, quoted numbers
    and decimal commas. A message is skipped unless all its events are recovered without losing a
    value. Once republished, a repaired event replaces its malformed version in silver, because
    staging prefers non-null values.
    """
    unwrapped = regexp_replace(
        decode_value(col("value")), r"(?s)\A\s*\[(.*)\]\s*\z", "$1"
    )
    comma_separated = regexp_replace(
        unwrapped, _NEXT_OBJECT_BOUNDARY_PATTERN, "${skipped}},"
    )
    envelopes = parse_json_objects(
        comma_separated, _to_string_schema(EVENT), strict=False
    )["objects"]

    def parse_payloads(envelope: Column) -> Column:
        parsed = parse_json_objects(
            envelope["payload"], _to_string_schema(PAYLOAD), strict=False
        )
        return envelope.withField("payload", parsed["objects"])

    def repair_event(envelope: Column) -> Column:
        fields = []
        is_valid = (envelope["event_id"] != "") & (size(envelope["payload"]) == 1)
        raw_payload = get(envelope["payload"], 0)
        for field in PAYLOAD:
            value = _parse_leniently(raw_payload[field.name], field.dataType)
            fields.append(value.alias(field.name))
            is_valid &= raw_payload[field.name].isNull() | value.isNotNull()
        event = envelope.withField("payload", struct(*fields))
        return when(is_valid & raw_payload.isNotNull(), event)

    events = transform(transform(envelopes, parse_payloads), repair_event)
    return (
        dead_letters.select(
            *RECORD_POSITION_COLUMNS, explode(array(events)).alias("events")
        )
        .filter(forall("events", isnotnull))
        .select(*RECORD_POSITION_COLUMNS, inline("events"))
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report each top-level or payload key and JSON type observed, per topic.

    Billions of messages share only a handful of JSON shapes. Values are masked so that messages
    can be counted by shape map-side, and only the distinct shapes are parsed and exploded.
    """
    shape_counts = records.groupBy(
        "topic", _mask_json_values(decode_value(col("value"))).alias("value")
    ).agg(count("*").alias("messages"), F.min("broker_ts").alias("first_seen"))
    payload = get(F.filter("top", lambda member: member["path"] == "payload"), 0)[
        "text"
    ]
    return (
        parse_events(shape_counts)
        .filter(isnotnull("event"))
        .withColumn("top", _extract_json_members(col("value"), ""))
        .select("*", inline(concat("top", _extract_json_members(payload, "payload."))))
        .groupBy("topic", "path", _infer_json_type(col("text")).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
        .withColumn("in_schema", col("path").isin(*_SCHEMA_PATHS))
    )


def _to_string_schema(schema: StructType) -> StructType:
    return struct_of(**dict.fromkeys(schema.names, StringType()))


def _parse_leniently(text: Column, data_type: DataType) -> Column:
    """Cast a string to a payload field's type, returning null if it is invalid or ambiguous."""
    if data_type == StringType():
        return text
    # A comma before three digits may be a thousands separator, so allow at most two after it.
    number = regexp_extract(text, r"\A-?\d{1,18}(\.\d+|,\d\d?)?\z", 0)
    return translate(number, ",", ".").try_cast(data_type)


def _mask_json_values(text: Column) -> Column:
    """Mask string values as "" and digit runs as 1, preserving keys, types and syntax errors."""
    strings_masked = regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '${skipped}""')
    return regexp_replace(strings_masked, _NEXT_DIGITS_PATTERN, "${skipped}1")


def _extract_json_members(json_text: Column, prefix: str) -> Column:
    """Extract a JSON object's members as (path, text) structs.

    Duplicate keys keep their last value. Input that is not a JSON object yields an empty array.
    """

    def to_members(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return transform(
            deduplicated,
            lambda entry: struct(
                concat(lit(prefix), entry["key"]).alias("path"),
                entry["value"].alias("text"),
            ),
        )

    reversed_entries = reverse(map_entries(from_json(json_text, "map<string,string>")))
    # A one-element array binds the parsed object to a lambda variable, so it is parsed only once.
    return flatten(array_compact(transform(array(reversed_entries), to_members)))


def _infer_json_type(text: Column) -> Column:
    """Infer the JSON type of a masked value from its text."""
    json_type = when(text.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(substring(text, 1, 1) == first_char, type_name)
    return json_type.when(text.rlike(r"\A-?\d+\z"), "integer").otherwise("decimal")
