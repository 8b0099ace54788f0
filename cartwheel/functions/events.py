"""Column expressions for flattened events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

# Timestamps can tie and ids can recur across dates, so a deterministic order needs all three.
EVENT_ORDER = ("event_ts", "event_id", "date")


def is_type(*event_types: str) -> Column:
    """Check whether an event has one of the given types."""
    return col("event_type").isin(*event_types)


def first_event_time(event_type: str) -> Column:
    """Return an aggregate for the timestamp of a group's earliest event of the given type."""
    return F.min(when(is_type(event_type), col("event_ts")))


def last_value(column: str, condition: Column) -> Column:
    """Return an aggregate for a column's value in a group's latest event matching `condition`."""
    return F.max(when(condition, struct(*EVENT_ORDER, column)))[column]
