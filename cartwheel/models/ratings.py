"""Predict ratings with a baseline model of user and item biases."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from cartwheel.functions.events import is_type
from cartwheel.operators.joins import lookup
from cartwheel.schema import RATED
from cartwheel.scratch import materialize, snapshot

LOWEST, HIGHEST = 1, 5


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor: the global mean rating plus user and item biases stored as DataFrames."""

    mean: float
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, iterations: int = 2, shrinkage: float = 2.0
    ) -> "RatingModel":
        """Fit by alternating ridge regression; `shrinkage` regularizes biases with few ratings."""
        training = snapshot(
            ratings.select("user_id", "item_id", "rating"), mean=avg("rating")
        )
        mean = training.measures["mean"] or (LOWEST + HIGHEST) / 2

        def fit_biases(df: DataFrame, entity: str, other_bias: Column) -> DataFrame:
            bias = F.sum(col("rating") - mean - other_bias) / (count("*") + shrinkage)
            return materialize(
                df.groupBy(f"{entity}_id").agg(bias.alias(f"{entity}_offset"))
            )

        users = fit_biases(training.rows, "user", lit(0))
        items = fit_biases(
            lookup(training.rows, users, ["user_id"]), "item", col("user_offset")
        )
        for _ in range(iterations - 1):
            users = fit_biases(
                lookup(training.rows, items, ["item_id"]), "user", col("item_offset")
            )
            items = fit_biases(
                lookup(training.rows, users, ["user_id"]), "item", col("user_offset")
            )
        return cls(mean, users, items)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `predicted` column to user-item pairs. Unseen users and items have zero bias."""
        with_user_bias = lookup(pairs, self.users, ["user_id"], "left")
        with_biases = lookup(with_user_bias, self.items, ["item_id"], "left")
        estimate = self.mean + zeroifnull("user_offset") + zeroifnull("item_offset")
        clipped = least(greatest(estimate, lit(LOWEST)), lit(HIGHEST))
        return with_biases.select(*pairs.columns, clipped.alias("predicted"))


def fit_and_predict_ratings(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on ratings before `cutoff` and return the remaining ratings with their predictions."""
    ratings = events.filter(
        is_type(RATED) & col("rating").between(LOWEST, HIGHEST)
    ).select("event_id", "date", "user_id", "item_id", "rating")
    model = RatingModel.fit(ratings.filter(col("date") < cutoff))
    return model.predict(ratings.filter(col("date") >= cutoff))
