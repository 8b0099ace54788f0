"""Serialize flat shop activity to JSON messages. All functions support batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from cartwheel.functions.times import format_timestamp
from cartwheel.schema import EVENT, EVENT_TYPES, ORDERED, PAYLOAD, RATED, REPORTED

# Payload fields that apply to only one event type.
EVENT_TYPE_BY_FIELD = {"quantity": ORDERED, "rating": RATED, "reason": REPORTED}


def to_envelope(activity: DataFrame) -> DataFrame:
    """Nest flat rows into the event envelope, formatting `ts` as a UTC timestamp string."""
    return activity.select(
        "event_id",
        "event_type",
        format_timestamp(col("ts")).alias("timestamp"),
        struct(*PAYLOAD.names).alias("payload"),
    )


def shape_payload(events: DataFrame) -> DataFrame:
    """Set payload fields to null where they don't apply to the event type."""
    payload = col("payload")
    for field, event_type in EVENT_TYPE_BY_FIELD.items():
        field_value = when(col("event_type") == event_type, col("payload")[field])
        payload = payload.withField(field, field_value)
    return events.withColumn("payload", payload)


def route_by_type(events: DataFrame) -> DataFrame:
    """Set each event's `topic` to its event type. Unknown types have no topic and are dropped."""
    return events.filter(col("event_type").isin(*EVENT_TYPES)).withColumn(
        "topic", col("event_type")
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize routed events to (topic, value) rows of UTF-8 JSON, omitting null fields."""
    event_json = to_json(struct(*EVENT.names), {"ignoreNullFields": "true"})
    return events.select("topic", event_json.cast("binary").alias("value"))


def activity_to_messages(activity: DataFrame) -> DataFrame:
    """Convert flat shop activity to (topic, value) messages, dropping unknown event types."""
    return encode_events(route_by_type(shape_payload(to_envelope(activity))))
