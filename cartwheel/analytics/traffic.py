"""Traffic anomaly detection: hourly spikes and drops, and users with bot-like event rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartwheel.functions.money import sum_or_zero
from cartwheel.functions.times import HOUR, MINUTE, period_number
from cartwheel.operators.ordered import total, with_running_aggregates
from cartwheel.operators.tallies import union_all
from cartwheel.scratch import snapshot

_BASELINE_DAYS = 7


def hourly_anomalies(events: DataFrame, factor: int = 3, slack: int = 5) -> DataFrame:
    """Compare hourly volume per event type with that hour's median over the previous seven days.

    An hour is a spike if its volume exceeds `factor` times the baseline plus `slack`, and a drop
    in the reverse case. Hours without events are included for every day that has traffic and a
    full week of history.
    """
    hour = col("hour")
    days_back = col("days_back")
    hourly_counts = snapshot(
        events.groupBy(
            "event_type", period_number("event_ts", HOUR).alias("hour")
        ).count(),
        days=sort_array(collect_set(floor(hour / 24))),
    )
    days = hourly_counts.measures["days"]
    report_days = [day for day in days if day >= days[0] + _BASELINE_DAYS]
    day_start_hours = lit([24 * day for day in report_days]).cast("array<long>")
    hour_spine = (
        hourly_counts.rows.select("event_type")
        .distinct()
        .withColumn("hour", explode(day_start_hours))
        .withColumn("hour", explode(sequence(hour, hour + 23)))
    )
    # Each count contributes to its own hour and to that hour's baseline on the following days.
    shifted_counts = hourly_counts.rows.withColumn(
        "days_back", explode(sequence(lit(0), lit(_BASELINE_DAYS)))
    ).withColumn("hour", hour + 24 * days_back)

    def count_at_lag(days_ago: int) -> Column:
        return sum_or_zero(when(days_back == days_ago, col("count")))

    sorted_history = sort_array(array(*map(count_at_lag, range(1, _BASELINE_DAYS + 1))))
    volume = col("events")
    baseline = col("baseline")
    status = (
        when(volume > factor * baseline + slack, "spike")
        .when(baseline > factor * volume + slack, "drop")
        .otherwise("normal")
    )
    return (
        union_all([shifted_counts, hour_spine])
        .filter(floor(hour / 24).isin(report_days))
        .groupBy("event_type", timestamp_micros(hour * HOUR).alias("hour_start"))
        .agg(
            count_at_lag(0).alias("events"),
            sorted_history[_BASELINE_DAYS // 2].alias("baseline"),
        )
        .withColumn("status", status)
    )


def compute_peak_rates(events: DataFrame, suspect_threshold: int = 20) -> DataFrame:
    """Compute each user's peak event count in any 60-second window and when it was first reached.

    Each event increments a running count at its timestamp and decrements it a minute later. This
    takes linear time, whereas a sliding window frame would be rescanned for each of a bot's events.
    """
    event_micros = unix_micros("event_ts")
    change = col("change")
    count_deltas = array(
        struct(event_micros.alias("at"), lit(1).alias("change")),
        struct((event_micros + MINUTE).alias("at"), lit(-1).alias("change")),
    )
    # The hash is a tiebreaker, so even a burst of events with one timestamp can be split up.
    changes = events.select(
        "user_id", inline(count_deltas), F.hash("event_id").alias("tie")
    )
    running_counts = with_running_aggregates(
        changes, ["user_id"], ["at", "change", "tie"], others=total(change)
    )
    peak = F.max(struct("others", (-col("at")).alias("earliness")))
    return (
        running_counts.filter(change > 0)
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            (peak["others"] + 1).alias("peak"),
            timestamp_micros(-peak["earliness"]).alias("peak_at"),
        )
        .withColumn("suspect", col("peak") >= suspect_threshold)
    )
