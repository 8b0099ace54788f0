"""Event constants and the schemas of the event tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven event types. Each is published to the topic of the same name.
LIKED = "item_liked"
ORDERED = "item_ordered"
CLICKED = "item_clicked"
RATED = "item_rated"
VIEWED = "item_viewed"
REPORTED = "item_reported"
SAVED = "item_saved"
EVENT_TYPES = (LIKED, ORDERED, CLICKED, RATED, VIEWED, REPORTED, SAVED)

# Valid product categories and report reason codes.
CATEGORIES = ("electronics", "clothing", "books", "toys", "food", "sports")
REPORT_REASONS = (
    "spam",
    "inappropriate",
    "counterfeit",
    "defective",
    "misleading",
    "prohibited",
)

# The default subscription pattern, and the fallback topic for batches without one.
ITEM_TOPICS = "item_.*"
UNKNOWN_TOPIC = "unknown"

PRICE = DecimalType(12, 2)
REVENUE = DecimalType(38, 2)


def struct_of(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from `base_fields` followed by new nullable `fields`."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*base_fields, *new_fields])


# The wire format. One payload struct holds the fields of all seven types.
PAYLOAD = struct_of(
    user_id=IntegerType(),
    item_id=IntegerType(),
    category=StringType(),
    price=FloatType(),
    quantity=IntegerType(),
    rating=IntegerType(),
    reason=StringType(),
)
EVENT = struct_of(
    event_id=StringType(),
    event_type=StringType(),
    timestamp=StringType(),
    payload=PAYLOAD,
)

# The extended format sent by newer producers. A raw table's schema must be widened to store it.
EXTENDED_EVENT = struct_of(
    *EVENT[:-1],
    payload=struct_of(
        StructField("user_id", LongType()),
        *PAYLOAD[1:],
        gift=BooleanType(),
        tags=ArrayType(StringType()),
        comment=StringType(),
    ),
    schema_version=IntegerType(),
    client=struct_of(app=StringType(), build=IntegerType()),
)

# A broker record. `topic` is last because topic folders are partitioned by it.
RECORD = struct_of(
    partition=IntegerType(),
    offset=LongType(),
    broker_ts=TimestampType(),
    value=BinaryType(),
    topic=StringType(),
)

# A consumer's offset per batch and partition. `end_offset` is exclusive.
POSITION = struct_of(
    topic=StringType(),
    partition=IntegerType(),
    end_offset=LongType(),
    committed=BooleanType(),
    batch_id=LongType(),
)

# The payload used by the shop and analytics, with 64-bit IDs and decimal prices.
WIDE_PAYLOAD = struct_of(
    user_id=LongType(),
    item_id=LongType(),
    category=StringType(),
    price=PRICE,
    quantity=IntegerType(),
    rating=IntegerType(),
    reason=StringType(),
)

_IDENTITY_FIELDS = (EVENT["event_id"], EVENT["event_type"])

RAW = struct_of(*EVENT, topic=StringType(), date=DateType())
BARE_EVENT = struct_of(*_IDENTITY_FIELDS, payload=PAYLOAD)
ACTIVITY = struct_of(
    *_IDENTITY_FIELDS, StructField("ts", TimestampType()), *WIDE_PAYLOAD
)
SILVER = struct_of(
    *_IDENTITY_FIELDS,
    StructField("event_ts", TimestampType()),
    *WIDE_PAYLOAD,
    date=DateType(),
)
QUARANTINE = struct_of(
    *EVENT, topic=StringType(), violations=ArrayType(StringType()), date=DateType()
)

# Tables of rejected records store each record's log position and are partitioned by arrival date.
_RECORD_POSITION_FIELDS = (RECORD["topic"], RECORD["partition"], RECORD["offset"])

STREAM_QUARANTINE = struct_of(
    *_RECORD_POSITION_FIELDS, *EVENT, QUARANTINE["violations"], arrival_date=DateType()
)
DEAD_LETTER = struct_of(
    *_RECORD_POSITION_FIELDS,
    problem=StringType(),
    value=BinaryType(),
    event_id=StringType(),
    user_id=LongType(),
    arrival_date=DateType(),
)

ERASURE = struct_of(erased_id=LongType(), requested=DateType())
