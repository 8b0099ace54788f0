"""User analytics: active users, cohort retention and RFM scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from cartwheel.functions.money import is_order, sum_or_zero, total_revenue
from cartwheel.functions.times import week_start
from cartwheel.operators.ordered import exact_quantiles
from cartwheel.schema import REVENUE
from cartwheel.scratch import materialize

_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def active_users(events: DataFrame) -> DataFrame:
    """Count new users and exact distinct users over the trailing 1, 7 and 28 days, per date.

    On any day, a user is counted via their latest active date. Each active date therefore covers
    the days until the user's next one, so counts can be aggregated before exploding those days.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    days_until_next = datediff(lead("date").over(user_window), "date")
    age = col("age")

    def count_users_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return (
        events.select("user_id", "date")
        .distinct()
        .select(
            "date",
            least(days_until_next, lit(max(_ACTIVE_WINDOW_DAYS))).alias("covers"),
            lag("date").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("date", "covers", "is_new")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            count_users_if(col("is_new") & (age == 0)).alias("new_users"),
            *(
                count_users_if(age < days).alias(f"users_{days}d")
                for days in _ACTIVE_WINDOW_DAYS
            ),
        )
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", col("users_1d") / col("users_28d"))
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for each weekly cohort of new users."""
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.groupBy("user_id", week_start("date").alias("week"))
        .agg(total_revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_rfm_scores(events: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 by quintile of recency, frequency and monetary value.

    A buyer ranks above k fifths of all buyers exactly when their metric exceeds the k-th quintile
    boundary. Twelve exact boundaries therefore determine all scores without a global ranking.
    """
    max_date = events.select(F.max("date")).scalar()
    buyers = materialize(
        events.filter(is_order())
        .groupBy("user_id")
        .agg(
            F.max("date").alias("last_order"),
            count_distinct("date").alias("frequency"),
            total_revenue().alias("monetary"),
        )
        .select(
            "user_id",
            datediff(max_date, "last_order").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = buyers.select(
        *(metric.cast(REVENUE).alias(name) for name, metric in metrics.items())
    ).unpivot([], list(metrics), "score", "merit")
    percentiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    quintiles = {
        name: bounds
        for name, *bounds in exact_quantiles(
            unpivoted, ["score"], "merit", percentiles
        ).collect()
    }
    return buyers.withColumns(
        {
            name: sum(
                ((metric > bound).cast("int") for bound in quintiles.get(name, ())),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )
