"""Repair quarantined events that have an unambiguous fix and release them into silver."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    struct,
    timestamp_millis,
    translate,
    trim,
    when,
)

from cartwheel.functions.times import format_timestamp, utc_date
from cartwheel.operators.dedup import SILVER_KEY
from cartwheel.operators.parsing import typed_fields
from cartwheel.operators.ranking import first_per_group
from cartwheel.operators.validation import staging_rules, validate
from cartwheel.schema import PAYLOAD, RATED, SILVER
from cartwheel.scratch import materialize, snapshot
from cartwheel.sources.lake import Lake

_DEDUP_ORDER_COLUMNS = dict.fromkeys(
    ["event_ts", "event_type", "rating", "reason", *PAYLOAD.names]
)


def repair_rows(rows: DataFrame) -> DataFrame:
    """Fix known producer errors in raw rows.

    Trims and lowercases event types and reasons, nulls out ratings on non-rating events, and
    converts epoch-millisecond timestamps, setting `date` to the converted value's UTC date.
    """

    def normalize(column: str) -> Column:
        return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)

    epoch_millis = regexp_extract("timestamp", r"\A\d{13}\z", 0)
    parsed_ts = timestamp_millis(epoch_millis.try_cast("bigint"))
    rating = when(normalize("event_type") == RATED, col("payload.rating"))
    payload = col("payload").withField("rating", rating)
    return rows.withColumns(
        {
            "event_type": normalize("event_type"),
            "timestamp": coalesce(format_timestamp(parsed_ts), "timestamp"),
            "payload": payload.withField("reason", normalize("payload.reason")),
            "date": coalesce(utc_date(parsed_ts), "date"),
        }
    )


def reprocess_quarantine(lake: Lake) -> DataFrame:
    """Move quarantined rows that pass validation after `repair_rows` into silver.

    Returns every quarantined row, repaired and in the silver schema, with its `outcome`: released
    for the earliest version of an event missing from silver, duplicate for other valid rows, or
    invalid. Invalid rows stay in quarantine unchanged. Rows are written to silver before they are
    removed from quarantine, so an interrupted call can be retried without data loss or duplicates.
    """
    silver, quarantine = lake.silver, lake.quarantine
    silver.recover()
    quarantine.recover()
    quarantined = quarantine.read().withColumn("original", struct("*"))
    is_valid = size("violations") == 0
    validated = snapshot(
        validate(repair_rows(quarantined), staging_rules())
        .select(
            "event_id", "event_type", *typed_fields(), "date", "violations", "original"
        )
        .withColumn("row_id", monotonically_increasing_id()),
        to_days=silver.partition_set(is_valid),
    )
    valid = validated.rows.filter(is_valid)

    deduped = first_per_group(
        valid, SILVER_KEY, [*map(asc_nulls_last, _DEDUP_ORDER_COLUMNS)]
    )
    existing = silver.read(validated.measures["to_days"])
    released = materialize(
        deduped.drop("original").join(existing, list(SILVER_KEY), "left_anti")
    )
    silver.append(released)

    source_partitions = quarantine.partitions_of(valid.select("original.*"))
    invalid = validated.rows.filter(~is_valid).select("original.*")
    quarantine.rewrite_partitions(
        invalid.filter(quarantine.within(source_partitions)), source_partitions
    )

    released_ids = released.select("row_id", lit("released").alias("outcome"))
    outcome = coalesce("outcome", when(is_valid, "duplicate").otherwise("invalid"))
    return validated.rows.join(released_ids, "row_id", "left").select(
        *SILVER.names, outcome.alias("outcome")
    )
