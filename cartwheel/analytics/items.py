"""Item-level metrics: engagement, prices, ratings, complaints and trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from cartwheel.functions.events import (
    EVENT_ORDER,
    first_event_time,
    is_type,
    last_value,
)
from cartwheel.functions.money import is_order
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import latest, total, with_running_aggregates
from cartwheel.operators.ranking import first_per_group, top_overall
from cartwheel.operators.tallies import union_all
from cartwheel.schema import CLICKED, LIKED, ORDERED, RATED, REPORTED, SAVED, VIEWED
from cartwheel.scratch import materialize, snapshot

_COUNTED_TYPES = {
    "views": VIEWED,
    "clicks": CLICKED,
    "likes": LIKED,
    "saves": SAVED,
    "orders": ORDERED,
    "ratings": RATED,
    "reports": REPORTED,
}


def summarize_engagement(events: DataFrame) -> DataFrame:
    """Return each item's latest category, counts by type, user count, click rate and time span."""
    # Grouping by category keeps all aggregates fixed-width, which avoids sorting the events.
    by_category = events.groupBy("item_id", "category").agg(
        *(
            count_if(is_type(type_)).alias(name)
            for name, type_ in _COUNTED_TYPES.items()
        ),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    recency_key = when(isnotnull("category"), struct("last_ts", "category"))
    age_key = when(isnotnull("category"), struct(-unix_micros("last_ts"), "category"))
    totals = snapshot(
        by_category.groupBy("item_id").agg(
            *(F.sum(name).alias(name) for name in _COUNTED_TYPES),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max(recency_key).alias("newest"),
            (F.max(recency_key)["category"] != F.min(age_key)["category"]).alias(
                "is_tied"
            ),
        ),
        tied=count_if("is_tied"),
    )
    items = totals.rows.withColumn("category", col("newest.category"))
    if totals.measures["tied"]:
        items = _resolve_category_ties(items, events)
    # Count users separately to avoid shuffling all the other aggregates once per item and user.
    user_counts = events.groupBy("item_id").agg(
        count_distinct("user_id").alias("users")
    )
    click_rate = try_divide("clicks", "views").alias("click_rate")
    return items.join(user_counts, "item_id").select(
        "item_id",
        "category",
        *_COUNTED_TYPES,
        "users",
        click_rate,
        "first_ts",
        "last_ts",
    )


def _resolve_category_ties(items: DataFrame, events: DataFrame) -> DataFrame:
    """Use event order to break ties between categories that share an item's latest timestamp."""
    ties = items.filter("is_tied").select(
        "item_id", col("newest.last_ts").alias("event_ts")
    )
    latest_categories = (
        lookup(events, materialize(ties), ["item_id", "event_ts"])
        .groupBy("item_id")
        .agg(last_value("category", isnotnull("category")).alias("winner"))
    )
    joined = items.join(latest_categories, "item_id", "left")
    return joined.withColumn("category", coalesce("winner", "category"))


def build_price_history(events: DataFrame) -> DataFrame:
    """Build versioned validity intervals (SCD Type 2) from the prices on each item's events."""
    priced = events.filter(isnotnull("price")).select("item_id", *EVENT_ORDER, "price")
    price_changes = (
        with_running_aggregates(
            priced,
            ["item_id"],
            EVENT_ORDER,
            index=total(lit(1)),
            old=latest(col("price")),
        )
        .filter(~col("old").eqNullSafe(col("price")))
        .select("item_id", "index", "price", "event_ts")
    )
    # Each boundary closes the previous interval. A sentinel after the final event closes the last.
    sentinels = priced.groupBy("item_id").agg(F.count("*").alias("index"))
    boundaries = with_running_aggregates(
        materialize(union_all([price_changes, sentinels])),
        ["item_id"],
        ["index"],
        version=total(lit(1)),
        opened=latest(struct("index", "price", "event_ts")),
    )
    return boundaries.filter(col("version") > 0).select(
        "item_id",
        "version",
        "opened.price",
        col("opened.event_ts").alias("valid_from"),
        col("event_ts").alias("valid_to"),
        (col("index") - col("opened.index")).alias("events"),
    )


def rating_summary(events: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Return each item's rating distribution, using the latest rating from each user.

    `smoothed_rating` is a Bayesian average that adds `prior_weight` ratings at the global mean, so
    a single high rating can't top a ranking. `verified` counts the raters who had ordered the item
    by the time of their rating.
    """
    rating = col("rating")
    is_valid_rating = is_type(RATED) & rating.between(1, 5)
    rated_at = F.max(when(is_valid_rating, col("event_ts")))
    star_counts = {f"stars_{value}": count_if(rating == value) for value in range(1, 6)}
    item_stats = snapshot(
        events.filter(is_valid_rating | is_order())
        .groupBy("item_id", "user_id")
        .agg(
            last_value("rating", is_valid_rating).alias("rating"),
            (first_event_time(ORDERED) <= rated_at).alias("is_verified"),
        )
        .filter(rating.isNotNull())
        .groupBy("item_id")
        .agg(
            F.count("*").alias("raters"),
            *(count.alias(name) for name, count in star_counts.items()),
            F.sum(rating).alias("points"),
            count_if("is_verified").alias("verified"),
        ),
        mean=F.sum("points") / F.sum("raters"),
    )
    rating_sum = col("points")
    rater_count = col("raters")
    prior_sum = prior_weight * (item_stats.measures["mean"] or 0.0)
    return item_stats.rows.select(
        "item_id",
        "raters",
        *star_counts,
        (rating_sum / rater_count).alias("mean_rating"),
        ((rating_sum + prior_sum) / (rater_count + prior_weight)).alias(
            "smoothed_rating"
        ),
        "verified",
    )


def compute_complaint_rates(events: DataFrame) -> DataFrame:
    """Return each reported item's reports, verified reporters, reports per order and top reason."""
    totals = (
        events.filter(is_type(REPORTED, ORDERED))
        .groupBy("item_id", "user_id")
        .agg(
            count_if(is_type(REPORTED)).alias("reports"),
            count_if(is_order()).alias("orders"),
            (first_event_time(ORDERED) <= first_event_time(REPORTED)).alias(
                "had_bought"
            ),
        )
        .groupBy("item_id")
        .agg(
            F.sum("reports").alias("reports"),
            count_if(col("reports") > 0).alias("reporters"),
            count_if("had_bought").alias("buying_reporters"),
            F.sum("orders").alias("orders"),
        )
        .filter(col("reports") > 0)
        .withColumn("reports_per_order", try_divide("reports", "orders"))
    )
    reasons = events.filter(is_type(REPORTED) & isnotnull("reason")).groupBy(
        "item_id", "reason"
    )
    most_frequent = first_per_group(
        reasons.count(), ["item_id"], [desc("count"), "reason"]
    )
    top_reasons = most_frequent.select("item_id", col("reason").alias("top_reason"))
    return totals.join(top_reasons, "item_id", "left")


def find_trending_items(
    events: DataFrame, count: int = 100, smoothing: int = 5
) -> DataFrame:
    """Return the top items by growth in distinct viewers, latest seven days vs. the previous seven.

    `smoothing` is added to both weeks' counts to damp small changes, such as one viewer to three.
    """
    # Use a literal for the latest date so partition pruning limits the scan to two weeks.
    max_date = lit(events.agg(F.max("date")).first()[0]).cast("date")
    is_recent = col("date") > date_sub(max_date, 7)
    recent = col("recent_viewers")
    earlier = col("earlier_viewers")
    viewer_counts = (
        events.filter(is_type(VIEWED) & (col("date") > date_sub(max_date, 14)))
        .select("item_id", "user_id", is_recent.alias("is_recent"))
        .distinct()
        .groupBy("item_id")
        .agg(
            count_if("is_recent").alias("recent_viewers"),
            count_if(~col("is_recent")).alias("earlier_viewers"),
        )
        .filter(recent > 0)
        .withColumn("growth", (recent + smoothing) / (earlier + smoothing))
    )
    return top_overall(viewer_counts, [-col("growth"), -recent, col("item_id")], count)
