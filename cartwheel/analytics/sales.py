"""Sales analytics: revenue by day, category and item, and price sensitivity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    log,
    when,
)

from cartwheel.functions.events import is_type
from cartwheel.functions.money import is_order, total_revenue, total_units
from cartwheel.functions.times import week_start
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import total, with_position
from cartwheel.operators.ranking import top_per_group
from cartwheel.schema import CATEGORIES, ORDERED, VIEWED
from cartwheel.scratch import materialize, snapshot


def build_revenue_cube(events: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and buyers by date and category, with all subtotals.

    `level` distinguishes subtotal rows from groups whose category is null.
    """
    levels = array(*map(lit, ("day_category", "day", "category", "total")))
    measures = {
        "orders": F.count("*"),
        "units": total_units(),
        "revenue": total_revenue(),
        "buyers": count_distinct("user_id"),
    }
    return (
        events.filter(is_order())
        .cube("date", "category")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", "date", "category", *measures)
    )


def rank_weekly_best_sellers(events: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` items by revenue for each week and category."""
    sales = (
        events.filter(is_order())
        .groupBy(week_start("date").alias("week"), "category", "item_id")
        .agg(total_units().alias("units"), total_revenue().alias("revenue"))
    )
    top_items = top_per_group(
        sales, ["week", "category"], [desc("revenue"), "item_id"], count
    )
    return top_items.select(
        "week", "category", "position", "item_id", "units", "revenue"
    )


def classify_items_by_revenue(events: DataFrame) -> DataFrame:
    """Assign ABC classes to items with positive revenue: A covers the top 80%, B the next 15%."""
    revenue = col("revenue")
    preceding = col("revenue_ahead")
    items = snapshot(
        events.filter(is_order())
        .groupBy("item_id")
        .agg(total_revenue().alias("revenue"))
        .filter(revenue > 0),
        revenue=F.sum(revenue),
    )
    grand_total = lit(items.measures["revenue"])
    ranked = with_position(
        items.rows, [-revenue, col("item_id")], revenue_ahead=total(revenue)
    )
    revenue_class = (
        when(preceding * 100 < grand_total * 80, "A")
        .when(preceding * 100 < grand_total * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "item_id",
        "position",
        "revenue",
        ((preceding + revenue).cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        revenue_class.alias("revenue_class"),
    )


def fit_price_slopes(events: DataFrame) -> DataFrame:
    """Regress orders per view on log price for each category.

    This is a least-squares fit over (item, price) cells, weighted by views. Each item has its own
    intercept (a fixed effect), so only within-item price changes affect the slope.
    """
    item_keys = ["category", "item_id"]
    views = col("views")
    cells = materialize(
        events.filter(is_type(VIEWED, ORDERED))
        .filter((col("price") > 0) & col("category").isin(*CATEGORIES))
        .groupBy(*item_keys, "price")
        .agg(
            count_if(is_type(VIEWED)).alias("views"),
            count_if(is_order()).alias("orders"),
        )
        .filter(views > 0)
    )
    price_stats = (
        cells.groupBy(*item_keys)
        .agg(
            (F.sum(views * log("price")) / F.sum(views)).alias("centre"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .filter(col("lowest") < col("highest"))
    )
    deviation = log("price") - col("centre")
    return (
        lookup(cells, price_stats, item_keys)
        .groupBy("category")
        .agg(
            count_if(col("price") == col("lowest")).alias("item_count"),
            F.count("*").alias("cells"),
            F.sum(views).alias("views"),
            (F.sum(deviation * col("orders")) / F.sum(deviation**2 * views)).alias(
                "slope"
            ),
        )
    )
