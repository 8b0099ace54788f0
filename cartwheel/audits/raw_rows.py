"""Raw table audits: field profiles, duplicate event ids and complaint codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from cartwheel.functions.money import sum_or_zero
from cartwheel.schema import PAYLOAD, REPORT_REASONS, REPORTED


def profile_fields(raw_events: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range per topic and payload field.

    For string fields, the range is the minimum and maximum length.
    """
    value_counts = (
        raw_events.select("topic", inline(array(*map(_build_field_struct, PAYLOAD))))
        .groupBy("topic", "field", "text", "number")
        .agg(count("*").alias("rows"))
    )
    return value_counts.groupBy("topic", "field").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(when(isnull("number"), col("rows"))).alias("null_count"),
        count("number").alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def find_duplicate_ids(raw_events: DataFrame) -> DataFrame:
    """Find duplicate event ids and the columns in which their rows differ.

    One version indicates a harmless replay. Multiple versions mean that a producer reused the id
    or corrected the event.
    """
    flat_events = raw_events.select(
        "event_id", "event_type", "timestamp", "payload.*", "topic", "date"
    )
    versions = (
        flat_events.filter(col("event_id") != "").groupBy(*flat_events.columns).count()
    )

    def has_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    conflicting_columns = [
        when(has_conflict(column), column)
        for column in flat_events.drop("event_id").columns
    ]
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *conflicting_columns).alias("differing"),
        )
        .filter(col("copies") > 1)
    )


def extract_complaint_codes(raw_events: DataFrame) -> DataFrame:
    """Extract each complaint's reason code from `reason`, falling back to `category`.

    When they hold no code, `reason` is returned as the comment and `category` as the item category.
    """
    reason = col("payload.reason")
    category = col("payload.category")
    in_reason = reason.isin(*REPORT_REASONS)
    in_category = category.isin(*REPORT_REASONS)
    found_in = when(in_reason, "reason").when(in_category, "category").otherwise("none")
    return raw_events.filter(col("event_type") == REPORTED).select(
        "event_id",
        "date",
        "payload.item_id",
        when(in_reason, reason).when(in_category, category).alias("reason_code"),
        found_in.alias("found_in"),
        when(~in_reason, reason).alias("comment"),
        when(~in_category, category).alias("item_category"),
    )


def _build_field_struct(field: StructField) -> Column:
    """Build a (field, text, number) struct for a payload field. A string's number is its length."""
    value = col("payload")[field.name]
    if field.dataType == StringType():
        text, number = value, length(value)
    else:
        text, number = lit(None), value
    number = number.cast("double")
    return struct(
        lit(field.name).alias("field"),
        text.cast("string").alias("text"),
        when(F.abs(number) < float("inf"), number).alias("number"),
    )
