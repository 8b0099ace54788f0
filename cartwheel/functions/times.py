"""Parsing, formatting and bucketing of event times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    length,
    lit,
    pmod,
    regexp_extract,
    struct,
    substr,
    to_csv,
    trunc,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_LEADING_DATE_PATTERN = r"^(\d{4}-\d\d?-\d\d?(?!\d)|\d{4}(?:-\d\d?)?\z)"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_TIME_PATTERN = r"\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_ISO_8601_PATTERN = (
    rf"^\d{{4}}(?:-\d\d(?:-\d\d(?:[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}?)?)?)?\z"
)
_COMPLETE_ISO_8601_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET_PATTERN}\z"
)
_LOCAL_TIME_AND_OFFSET_PATTERN = r"^([\d-]+(?:[T ][\d:.]+)?)Z?(.*)"
_TIMESTAMP_DEFAULTS = "0000-01-01T00:00:00"


def parse_local_date(text: Column) -> Column:
    """Parse the leading date of a timestamp string; return null if it is missing or invalid.

    Time and offset are ignored, so the result is the producer's local date.
    """
    return regexp_extract(text, _LEADING_DATE_PATTERN, 1).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp; return null for any other input.

    Omitted parts default to the first day, midnight and UTC. A plain cast would interpret a string
    without an offset in the session time zone, and a time-only string as today.
    """
    local_time = regexp_extract(text, _LOCAL_TIME_AND_OFFSET_PATTERN, 1)
    offset = regexp_extract(text, _LOCAL_TIME_AND_OFFSET_PATTERN, 2)
    default_suffix = substr(lit(_TIMESTAMP_DEFAULTS), length(local_time) + 1)
    return (
        when(text.rlike(_COMPLETE_ISO_8601_PATTERN), text)
        .when(
            text.rlike(_ISO_8601_PATTERN),
            concat(local_time, default_suffix, lit("UTC"), offset),
        )
        .try_cast("timestamp")
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the wire format, e.g. 2025-03-24T09:05:00.250000+00:00."""
    # Unlike date_format, the CSV writer takes its time zone as an option.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")
