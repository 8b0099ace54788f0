"""Forecast daily demand per category from level, trend and day-of-week seasonality."""

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from cartwheel.functions.money import is_order, sum_or_zero
from cartwheel.operators.tallies import union_all
from cartwheel.schema import CATEGORIES
from cartwheel.scratch import materialize, snapshot

# Unit volume at which category-level and shop-wide seasonality are weighted equally.
_SEASONALITY_PRIOR_UNITS = 5_000
# Longer gaps between orders are treated as non-trading periods rather than zero demand.
_MAX_TRADING_GAP = dt.timedelta(days=14)


def forecast_demand(
    events: DataFrame,
    cutoff: dt.date,
    horizon_days: int = 7,
    half_life_days: float = 56,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return daily actual and forecast units per category for `horizon_days` from `cutoff`.

    All earlier orders are used, with weights that halve every `half_life_days`. Daily demand is
    deseasonalized by a weekday factor, then a linear trend is fitted by weighted least squares.
    The slope is shrunk according to its uncertainty, so that noise in a small category isn't
    extrapolated as growth. All window functions run on one row per category and day.
    """
    day = datediff("date", lit(cutoff))
    demand = _aggregate_daily_demand(events, cutoff, horizon_days, categories)
    latest_day = F.max(when(day < 0, day)).over(Window.partitionBy("category"))
    demand = demand.withColumn(
        "weight", when(day < 0, F.pow(2.0, (day - latest_day) / half_life_days))
    )
    demand = materialize(demand.withColumn("factor", _weekday_factor(demand)))

    adjusted = try_divide("actual_units", "factor")
    centred = demand.withColumn(
        "weight", when(adjusted.isNotNull(), col("weight"))
    ).select(
        "*",
        _weighted_mean(adjusted, "category").alias("level"),
        (day - _weighted_mean(day, "category")).alias("lead"),
    )
    centred_day = col("lead")
    centred_units = adjusted - col("level")
    moments = centred.select(
        "*",
        _weighted_mean(centred_day * centred_units, "category").alias("covariance"),
        _weighted_mean(centred_day * centred_day, "category").alias("day_variance"),
        _weighted_mean(centred_units * centred_units, "category").alias(
            "unit_variance"
        ),
        try_divide(
            F.sum("weight").over(Window.partitionBy("category")),
            _weighted_mean(col("weight"), "category"),
        ).alias("effective_days"),
    )

    fitted_slope = try_divide("covariance", "day_variance")
    r_squared = try_divide(fitted_slope * col("covariance"), "unit_variance")
    # The shrinkage is the reciprocal of the slope's squared t-statistic.
    degrees_of_freedom = greatest(col("effective_days") - 2, lit(0))
    shrinkage = try_divide(1 - r_squared, r_squared * degrees_of_freedom)
    slope = zeroifnull(fitted_slope * greatest(1 - shrinkage, lit(0)))
    forecast = greatest((col("level") + slope * centred_day) * col("factor"), lit(0.0))
    return moments.filter(day >= 0).select(
        "category", "date", "actual_units", forecast.alias("forecast_units")
    )


def _aggregate_daily_demand(
    events: DataFrame, cutoff: dt.date, horizon_days: int, categories: Sequence[str]
) -> DataFrame:
    """Sum units per category and date, zero-filling trading days and the forecast horizon."""
    end_date = cutoff + dt.timedelta(days=horizon_days)
    daily_orders = snapshot(
        events.filter(
            is_order() & col("category").isin(*categories) & (col("date") < end_date)
        )
        .groupBy("category", "date")
        .agg(F.sum("quantity").alias("units")),
        dates=collect_set(when(col("date") < cutoff, col("date"))),
    )
    gaps = itertools.pairwise([*sorted(daily_orders.measures["dates"]), cutoff])
    intervals = [(start, end) for start, end in gaps if end - start <= _MAX_TRADING_GAP]
    calendar = (
        events.sparkSession.createDataFrame(
            [*intervals, (cutoff, end_date)], "first date, until date"
        )
        .select(explode(sequence("first", date_sub("until", 1))).alias("date"))
        .withColumn("category", explode(lit(list(categories))))
    )
    by_day = union_all([daily_orders.rows, calendar]).groupBy("category", "date")
    demand = by_day.agg(sum_or_zero("units").alias("actual_units"))
    return demand.withColumn("weekday", weekday("date"))


def _weekday_factor(demand: DataFrame) -> Column:
    """Return weekday demand relative to the mean, blending category and shop-wide factors."""
    units = col("actual_units")
    weighted_sum = F.sum(col("weight") * units)
    overall_mean = demand.select(try_divide(weighted_sum, F.sum("weight"))).scalar()
    shop_factor = try_divide(_weighted_mean(units, "weekday"), overall_mean)
    category_factor = try_divide(
        _weighted_mean(units, "category", "weekday"), _weighted_mean(units, "category")
    )
    volume = F.abs(weighted_sum.over(Window.partitionBy("category")))
    blended = shop_factor + (category_factor - shop_factor) * volume / (
        volume + _SEASONALITY_PRIOR_UNITS
    )
    return coalesce(blended, shop_factor, lit(1.0))


def _weighted_mean(value: Column, *keys: str) -> Column:
    """Return the mean of `value`, weighted by `weight`, over a window partitioned by `keys`."""
    window = Window.partitionBy(*keys)
    return try_divide(
        F.sum(col("weight") * value).over(window), F.sum("weight").over(window)
    )
