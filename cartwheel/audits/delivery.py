"""Delivery audits of the topic log: offset gaps, late arrivals and consumer batch sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    octet_length,
    shiftright,
    struct,
    unix_date,
    unix_micros,
)

from cartwheel.functions.money import sum_or_zero
from cartwheel.functions.times import DAY, HOUR, parse_timestamp, parse_local_date
from cartwheel.operators.ordered import exact_quantiles, lowest, with_running_aggregates
from cartwheel.operators.parsing import parse_events
from cartwheel.operators.tallies import union_all
from cartwheel.scratch import materialize

# The nightly staging run starts at 02:00 UTC.
NIGHTLY_RUN_TIME = 2 * HOUR

_TOPIC_PARTITION_KEYS = ("topic", "partition")
_BLOCK_BITS = 16


def find_offset_gaps(records: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Find each range of missing offsets, with the arrival times of the records on either side.

    Offsets are unique, so a block of 2**`block_bits` offsets has a bounded row count. Gaps are
    detected within each block and then between consecutive blocks of a partition.
    """
    record = struct("offset", "broker_ts")
    records_with_block = records.withColumn("block", shiftright("offset", block_bits))
    record_ranges = records_with_block.select(
        *_TOPIC_PARTITION_KEYS, "block", record.alias("first"), record.alias("last")
    )
    block_ranges = record_ranges.groupBy(*_TOPIC_PARTITION_KEYS, "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return _find_gaps_between_runs(record_ranges, "block").unionByName(
        _find_gaps_between_runs(block_ranges)
    )


def summarize_arrival_delays(records: DataFrame) -> DataFrame:
    """Report exact event-to-broker delay quantiles and records missing the nightly run, per topic.

    A record misses the nightly run if it arrives once the run that stages its date has started.
    """
    timestamp = col("event.timestamp")
    arrival_micros = unix_micros("broker_ts")
    staging_cutoff = (
        unix_date(parse_local_date(timestamp)) + 1
    ) * DAY + NIGHTLY_RUN_TIME
    delays = materialize(
        parse_events(records)
        .select(
            "topic",
            (arrival_micros - unix_micros(parse_timestamp(timestamp))).alias("delay"),
            (arrival_micros >= staging_cutoff).alias("is_missed"),
        )
        .filter(isnotnull("delay"))
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    return (
        delays.groupBy("topic")
        .agg(
            count("*").alias("records"),
            count_if(col("delay") < 0).alias("early"),
            count_if("is_missed").alias("missed_nightly"),
        )
        .join(exact_quantiles(delays, ["topic"], "delay", percentiles), "topic")
        .select("topic", "records", "early", *percentiles, "missed_nightly")
    )


def compute_batch_sizes(records: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Count the records, topics and bytes in each non-empty batch that a consumer read.

    A record belongs to the lowest batch id that read past its offset. Batch end offsets and
    records are unioned and scanned in descending offset order, which avoids a range join.
    """

    def build_sort_keys(offset_col: str, is_batch_end: bool) -> list:
        return [
            bitwise_not(offset_col).alias("place"),
            lit(is_batch_end).alias("is_batch_end"),
        ]

    combined = union_all(
        [
            batch_offsets.select(
                *_TOPIC_PARTITION_KEYS, *build_sort_keys("end_offset", True), "batch_id"
            ),
            records.select(
                *_TOPIC_PARTITION_KEYS,
                *build_sort_keys("offset", False),
                octet_length("value").alias("size"),
            ),
        ]
    )
    batch_assignments = with_running_aggregates(
        combined,
        _TOPIC_PARTITION_KEYS,
        ["place", "is_batch_end"],
        read_by=lowest(col("batch_id")),
    )
    return (
        batch_assignments.filter(~col("is_batch_end") & isnotnull("read_by"))
        .groupBy(col("read_by").alias("batch_id"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("topic").alias("topics"),
            sum_or_zero("size").alias("bytes"),
        )
    )


def _find_gaps_between_runs(
    offset_ranges: DataFrame, *extra_partition_keys: str
) -> DataFrame:
    """Find gaps between consecutive offset ranges, each defined by its first and last record."""
    offset_window = Window.partitionBy(
        *_TOPIC_PARTITION_KEYS, *extra_partition_keys
    ).orderBy("first.offset")
    prev_record = col("below")
    next_record = col("first")
    return (
        offset_ranges.withColumn("below", lag("last").over(offset_window))
        .select(
            *_TOPIC_PARTITION_KEYS,
            (prev_record["offset"] + 1).alias("first_missing"),
            (next_record["offset"] - 1).alias("last_missing"),
            (next_record["offset"] - prev_record["offset"] - 1).alias("missing"),
            prev_record["broker_ts"].alias("before_ts"),
            next_record["broker_ts"].alias("after_ts"),
        )
        .filter(col("missing") > 0)
    )
