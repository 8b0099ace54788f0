"""Report entry points. Each runs on the staged events in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cartwheel.analytics import (
    affinity,
    items,
    journeys,
    networks,
    sales,
    sketches,
    traffic,
    users,
)
from cartwheel.sources.datasets import read_silver
from cartwheel.sources.lake import Lake


def revenue_by_day_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue and buyers by day and category, with subtotals."""
    return sales.build_revenue_cube(read_silver(spark, data_dir))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by revenue for each category and week."""
    return sales.rank_weekly_best_sellers(read_silver(spark, data_dir))


def item_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items as A, B or C by cumulative share of revenue."""
    return sales.classify_items_by_revenue(read_silver(spark, data_dir))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how orders per view change with an item's price, per category."""
    return sales.fit_price_slopes(read_silver(spark, data_dir))


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each item's category, engagement and reach from its events."""
    return items.summarize_engagement(read_silver(spark, data_dir))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price history as validity intervals."""
    return items.build_price_history(read_silver(spark, data_dir))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each item's ratings, using only the latest from each user."""
    return items.rating_summary(read_silver(spark, data_dir))


def item_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported item's complaint count, top reason and complaints per order."""
    return items.compute_complaint_rates(read_silver(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items by growth in distinct viewers in the latest week."""
    return items.find_trending_items(read_silver(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 28-day active user counts for each day."""
    return users.active_users(read_silver(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend for each weekly cohort of new users."""
    return users.compute_cohort_retention(read_silver(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores."""
    return users.compute_rfm_scores(read_silver(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hourly volume per event type as a spike, a drop or normal."""
    return traffic.hourly_anomalies(read_silver(spark, data_dir))


def user_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's peak events per minute, for bot detection."""
    return traffic.compute_peak_rates(read_silver(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per user visit."""
    return journeys.visit_summaries(read_silver(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types within a visit."""
    return journeys.transitions(read_silver(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first views that convert to a click, a cart save and an order."""
    return journeys.funnel(read_silver(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart saves not followed by an order within a day."""
    return journeys.find_abandoned_saves(read_silver(spark, data_dir))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its touch count and last touch in the preceding week."""
    return journeys.attribute_orders(read_silver(spark, data_dir))


def basket_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in baskets, with confidence and lift."""
    return affinity.basket_pairs(read_silver(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in baskets, as candidates for bundles."""
    return affinity.find_frequent_itemsets(read_silver(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's five nearest neighbours by audience overlap."""
    return affinity.find_similar_items(read_silver(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with similar sets of viewed items, with no false negatives."""
    return affinity.find_similar_users(read_silver(spark, data_dir))


def item_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's PageRank in the view transition graph."""
    return networks.navigation_rank(read_silver(spark, data_dir))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of items viewed in the same visits."""
    return networks.browsing_communities(read_silver(spark, data_dir))


def basket_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components by basket co-occurrence."""
    return networks.basket_groups(read_silver(spark, data_dir))


def complaint_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly report the same items."""
    return networks.find_report_rings(read_silver(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper quantiles of order value per category."""
    return sketches.estimate_order_value_quantiles(read_silver(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that account for a large share of events."""
    return sketches.find_heavy_hitters(read_silver(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared buyers for each pair of categories."""
    return sketches.estimate_audience_overlap(read_silver(spark, data_dir))


def approx_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct users per event type by day, week and overall."""
    reach_table = sketches.store_daily_reach(
        read_silver(spark, data_dir), Lake.scratch(spark)
    )
    return sketches.estimate_user_reach(reach_table.read())


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event histories of a deterministic 10% sample of users."""
    sample = sketches.sample_users(read_silver(spark, data_dir))
    return sample.select(
        "event_id", "date", "user_id", "item_id", "event_type", "event_ts"
    )
