"""Queries that fit and apply each model to the silver events in a dataset directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwheel.models import (
    abuse,
    demand,
    embeddings,
    propensity,
    ratings,
    recommendations,
    segments,
)
from cartwheel.sources.datasets import read_silver

CUTOFF = dt.date(2025, 2, 17)


def recommend_items(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Recommend ten new items per user based on likes, saves and orders before `cutoff`."""
    return recommendations.recommend(
        read_silver(spark, data_dir).filter(col("date") < cutoff)
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return actual and predicted ratings from `cutoff` on."""
    return ratings.fit_and_predict_ratings(read_silver(spark, data_dir), cutoff)


def predict_cart_conversion(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict the probability of an order within a day for each cart save from `cutoff` on."""
    cutoff_ts = dt.datetime.combine(cutoff, dt.time(), dt.UTC)
    return propensity.score_cart_conversion(read_silver(spark, data_dir), cutoff_ts)


def predict_user_churn(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict each user's probability of being inactive for the two weeks starting at `cutoff`."""
    return propensity.score_churn(read_silver(spark, data_dir), cutoff)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = dt.date(2025, 2, 24)
) -> DataFrame:
    """Return daily forecast and actual units per category for the week starting at `cutoff`."""
    return demand.forecast_demand(read_silver(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by their counts of each event type."""
    return segments.segment_users(read_silver(spark, data_dir))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for each item, learned from view sequences within sessions."""
    return embeddings.embed_items(read_silver(spark, data_dir))


def suspicious_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by how anomalous their activity rate, ratings and reports are."""
    return abuse.account_suspicion(read_silver(spark, data_dir))
