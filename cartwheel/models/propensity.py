"""Propensity models for cart conversion and user churn."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from cartwheel.analytics.journeys import CART_ABANDONMENT_TIMEOUT, get_cart_outcomes
from cartwheel.functions.events import is_type
from cartwheel.functions.money import is_order
from cartwheel.functions.times import utc_date
from cartwheel.operators.joins import lookup
from cartwheel.schema import SAVED, VIEWED
from cartwheel.scratch import materialize, snapshot


def fit_probability(
    examples: DataFrame,
    label_col: str,
    features: Sequence[Column],
    reg_param: float = 0.01,
) -> Column:
    """Fit a logistic regression and return an expression for the probability of `label_col`.

    If the examples don't contain both classes, no model can be fitted and the smoothed base rate
    is returned instead.
    """
    training = snapshot(
        examples.select(
            col(label_col).cast("double").alias("label"), array(*features).alias("x")
        ),
        rows=count("*"),
        positives=count_if(col("label") > 0),
    )
    num_rows = training.measures["rows"]
    num_positives = training.measures["positives"]
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    vectors = training.rows.withColumn("features", array_to_vector(col("x")))
    model = LogisticRegression(regParam=reg_param).fit(vectors)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_cart_conversion(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Return the one-day conversion probability and outcome for each cart save from `cutoff` on.

    Features are the price and the user and item history before the UTC day of the save. The model
    is trained on saves whose conversion window closed before the cutoff.
    """
    log_price = log(when(col("price") > 0, col("price")))
    saves_and_orders = {
        "saves": count_if(is_type(SAVED)),
        "orders": count_if(is_order()),
    }
    users = _aggregate_prior_days(
        events, "user", views=count_if(is_type(VIEWED)), **saves_and_orders
    )
    items = _aggregate_prior_days(
        events,
        "item",
        prices=count(log_price),
        log_prices=F.sum(log_price),
        **saves_and_orders,
    )
    saves = get_cart_outcomes(events).withColumn("day", utc_date("event_ts"))
    saves = materialize(
        lookup(lookup(saves, users, ["user_id", "day"]), items, ["item_id", "day"])
    )

    mean_log_price = try_divide("item_log_prices", "item_prices")
    imputed_log_price = coalesce(log_price, mean_log_price)
    features = [
        zeroifnull(imputed_log_price),
        imputed_log_price.isNull().cast("double"),
        # Bound the deviation to limit the effect of outliers, such as a price mistyped by 100x.
        tanh(zeroifnull(log_price - mean_log_price)),
        _smoothed_log_rate("user_orders", "user_saves"),
        _smoothed_log_rate("user_saves", "user_views"),
        _smoothed_log_rate("item_orders", "item_saves"),
        log1p("user_saves"),
    ]
    is_label_final = col("event_ts") < cutoff - dt.timedelta(
        microseconds=CART_ABANDONMENT_TIMEOUT
    )
    probability = fit_probability(saves.filter(is_label_final), "converted", features)
    return saves.filter(col("event_ts") >= cutoff).select(
        "event_id", "date", "converted", probability.alias("probability")
    )


def score_churn(
    events: DataFrame, cutoff: dt.date, horizon_days: int = 14
) -> DataFrame:
    """Return the churn probability and outcome for each user seen before `cutoff`.

    A user has churned if they have no events within the horizon. The model is trained on features
    as of one horizon earlier, so that all training labels are known by the cutoff.
    """
    user_days = materialize(events.groupBy("user_id", "date").count())

    def build_examples(as_of_date: dt.date) -> DataFrame:
        days_ago = datediff(lit(as_of_date), "date")
        activity_age = when(days_ago > 0, days_ago)
        return (
            user_days.groupBy("user_id")
            .agg(
                (~bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
                F.min(activity_age).alias("absence"),
                F.max(activity_age).alias("tenure"),
                count(activity_age).alias("days"),
                count_if(activity_age <= 7).alias("days_in_week"),
                count_if(activity_age <= horizon_days).alias("days_in_horizon"),
                F.sum(when(days_ago > 0, col("count"))).alias("events"),
            )
            .filter(col("days") > 0)
        )

    count_cols = (
        "absence",
        "tenure",
        "days",
        "days_in_week",
        "days_in_horizon",
        "events",
    )
    features = [*map(log1p, count_cols), col("absence") / col("tenure")]
    training = build_examples(cutoff - dt.timedelta(days=horizon_days))
    probability = fit_probability(training, "churned", features)
    return build_examples(cutoff).select(
        "user_id", "churned", probability.alias("probability")
    )


def _aggregate_prior_days(
    events: DataFrame, entity: str, **measures: Column
) -> DataFrame:
    """Return running totals of `measures` per user or item and active day, excluding that day."""
    key = f"{entity}_id"
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = events.groupBy(key, utc_date("event_ts").alias("day")).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    totals = (
        zeroifnull(F.sum(name).over(prior_days)).alias(f"{entity}_{name}")
        for name in measures
    )
    return daily.select(key, "day", *totals)


def _smoothed_log_rate(successes_col: str, trials_col: str) -> Column:
    return log((col(successes_col) + 1) / (col(trials_col) + 2))
