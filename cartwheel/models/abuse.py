"""Unsupervised anomaly scoring of accounts for abuse detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count,
    count_distinct,
    count_if,
    greatest,
    hypot,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cartwheel.analytics.traffic import compute_peak_rates
from cartwheel.functions.events import first_event_time, is_type
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import with_position
from cartwheel.schema import ORDERED, RATED, REPORTED
from cartwheel.scratch import materialize, snapshot

# The features in each group. Higher values are always more suspicious.
FEATURE_GROUPS = {
    "pace": ("peak", "events_per_day"),
    "ratings": ("unbought_ratings", "rating_dissent"),
    "complaints": ("reports", "unbought_reports"),
}

# Pseudocount of benign actions per account, so that a single unusual action doesn't dominate.
_PURCHASE_SMOOTHING = 3


def account_suspicion(events: DataFrame) -> DataFrame:
    """Rank all accounts for moderator review, with the most anomalous at `position` 1.

    Each feature is log-transformed and converted to a z-score across all accounts. Negative
    z-scores are clipped to zero, so below-average activity isn't penalized. A group's score is the
    L2 norm of its z-scores. `score` combines the three groups and `main_signal` names the highest.
    """
    log_features = {
        name: log1p(name) for names in FEATURE_GROUPS.values() for name in names
    }
    accounts = snapshot(
        _compute_activity_features(events)
        .join(_compute_feedback_features(events), "user_id", "left")
        .fillna(0),
        **{
            name: array(avg(col), stddev_pop(col)) for name, col in log_features.items()
        },
    )

    def clipped_z_score(name: str) -> Column:
        mean, stddev = accounts.measures[name]
        return (
            greatest((log_features[name] - mean) / stddev, lit(0.0))
            if stddev
            else lit(0.0)
        )

    group_scores = {
        group: hypot(*map(clipped_z_score, names))
        for group, names in FEATURE_GROUPS.items()
    }
    score = sqrt(sum(col**2 for col in group_scores.values()))
    top_group = greatest(
        *(
            struct(col, lit(group).alias("aspect"))
            for group, col in group_scores.items()
        )
    )
    scored = accounts.rows.select(
        "user_id",
        score.alias("score"),
        when(score > 0, top_group["aspect"]).otherwise("none").alias("main_signal"),
        *(col.alias(f"{group}_score") for group, col in group_scores.items()),
    )
    return with_position(scored, [-F.col("score"), F.col("user_id")])


def _compute_activity_features(events: DataFrame) -> DataFrame:
    """Compute each account's peak events per minute and mean events per active day."""
    active_days = events.groupBy("user_id").agg(count_distinct("date").alias("days"))
    per_day = (F.col("events") / F.col("days")).alias("events_per_day")
    return (
        compute_peak_rates(events)
        .join(active_days, "user_id")
        .select("user_id", "peak", per_day)
    )


def _compute_feedback_features(events: DataFrame) -> DataFrame:
    """Compute each account's feedback rates and its deviation from other users' ratings, in stars.

    Counts of reports and of feedback without a prior purchase are normalized by items purchased,
    because raw counts would rank the best customers as the most suspicious.
    """

    def count_without_purchase(event_type: str) -> Column:
        has_prior_purchase = first_event_time(ORDERED) <= first_event_time(event_type)
        return when(has_prior_purchase, 0).otherwise(count_if(is_type(event_type)))

    rating, stars = F.col("rating"), F.col("stars")
    user_item_stats = materialize(
        events.filter(is_type(ORDERED, RATED, REPORTED))
        .groupBy("user_id", "item_id")
        .agg(
            avg(when(is_type(RATED) & rating.between(1, 5), rating)).alias("stars"),
            bool_or(is_type(ORDERED)).alias("is_bought"),
            count_if(is_type(REPORTED)).alias("reports"),
            count_without_purchase(RATED).alias("unbought_ratings"),
            count_without_purchase(REPORTED).alias("unbought_reports"),
        )
    )
    item_rating_totals = user_item_stats.groupBy("item_id").agg(
        F.sum(stars).alias("all_stars"), count(stars).alias("raters")
    )
    deviation = F.abs(
        stars - try_divide(F.col("all_stars") - stars, F.col("raters") - 1)
    )
    count_cols = ("reports", "unbought_ratings", "unbought_reports")
    return (
        lookup(user_item_stats, item_rating_totals, ["item_id"])
        .groupBy("user_id")
        .agg(
            *(
                (F.sum(name) / (count_if("is_bought") + _PURCHASE_SMOOTHING)).alias(
                    name
                )
                for name in count_cols
            ),
            (F.sum(deviation) / (count(deviation) + _PURCHASE_SMOOTHING)).alias(
                "rating_dissent"
            ),
        )
    )
