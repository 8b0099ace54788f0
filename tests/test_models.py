"""Model tests covering holdout accuracy, temporal data leakage, and degenerate inputs."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from cartwheel.analytics.affinity import get_user_interests
from cartwheel.models import (
    abuse,
    demand,
    embeddings,
    propensity,
    ratings,
    recommendations,
    segments,
)
from cartwheel.models.recommendations import recommend
from cartwheel.schema import (
    EVENT_TYPES,
    LIKED,
    ORDERED,
    RATED,
    REPORTED,
    SAVED,
    SILVER,
    VIEWED,
)
from cartwheel.sources.datasets import read_silver
from tests.support import (
    assert_same_rows,
    at,
    day,
    df_from_dicts,
    collect_sorted_rows,
    make_clustered_visits,
    make_silver_row,
)

CUTOFF_DATE = dt.date(2025, 2, 17)
CUTOFF_TIMESTAMP = dt.datetime(2025, 2, 17, tzinfo=dt.UTC)


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return read_silver(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return read_silver(spark, str(odd_dir))


def table(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def get_items_by_user(events_df: DataFrame) -> dict[int, set[int]]:
    return (
        table(get_user_interests(events_df))
        .groupby("group")["member"]
        .agg(set)
        .to_dict()
    )


def test_recommendations_beat_popularity_baseline(shop):
    train_df = shop.where(col("date") < CUTOFF_DATE)
    train_items = get_items_by_user(train_df)
    holdout_items = get_items_by_user(shop.where(col("date") >= CUTOFF_DATE))
    user_counts = pd.Series(
        [item for items in train_items.values() for item in items]
    ).value_counts()
    popular_items = sorted(
        user_counts.index, key=lambda item: (-user_counts[item], item)
    )[:200]

    recs_by_user = table(recommend(train_df)).groupby("user_id")["item_id"].agg(list)
    assert set(recs_by_user.index) == set(train_items)
    assert all(
        len(set(items) - train_items[user]) == 10
        for user, items in recs_by_user.items()
    )
    hits = sum(
        len(holdout_items.get(user, set()) & set(items))
        for user, items in recs_by_user.items()
    )
    baseline_hits = sum(
        len(
            holdout_items.get(user, set())
            & set([item for item in popular_items if item not in seen_items][:10])
        )
        for user, seen_items in train_items.items()
    )
    assert hits > 1.3 * baseline_hits


def test_recommendations_find_unseen_items_for_user_with_large_history(spark):
    rows = [make_silver_row(LIKED, 1, item) for item in range(1_500)]
    rows += [make_silver_row(LIKED, 2, item) for item in (0, 1_500, 1_501, 1_502)]
    recs_df = recommend(df_from_dicts(spark, rows, SILVER)).drop("score")
    assert_same_rows(
        recs_df,
        [(1, rank + 1, 1_500 + rank) for rank in range(3)]
        + [(2, rank, rank) for rank in range(1, 11)],
    )


def test_recommendations_match_brute_force_scores(spark):
    rng = random.Random(6)
    users_by_item = defaultdict(set)
    weights = [1 / (item + 3) for item in range(90)]
    items_by_user = {
        user: set(rng.choices(range(90), weights, k=1 + user % 14))
        for user in range(300)
    }
    for user, items in items_by_user.items():
        for item in items:
            users_by_item[item].add(user)
    norms = {item: math.sqrt(len(users) + 5) for item, users in users_by_item.items()}

    def compute_score(user: int, item: int) -> int:
        links = [
            (len(users_by_item[item] & users_by_item[seen]), norms[seen] * norms[item])
            for seen in items_by_user[user]
        ]
        popularity = math.floor(len(users_by_item[item]) / len(items_by_user) * 1e9)
        return popularity + sum(
            math.floor(n / norm * 1e9) for n, norm in links if n > 1
        )

    expected = []
    for user, items in items_by_user.items():
        top_items = sorted(
            (-compute_score(user, item), item) for item in users_by_item.keys() - items
        )[:10]
        expected += [
            (user, rank, item, -score / 1e9)
            for rank, (score, item) in enumerate(top_items, 1)
        ]
    rows = [
        make_silver_row(LIKED, user, item)
        for user, items in items_by_user.items()
        for item in items
    ]
    assert_same_rows(
        recommend(df_from_dicts(spark, rows, SILVER), first_depth=3), expected
    )


def test_recommendations_read_only_top_neighbors_of_popular_item(spark, monkeypatch):
    original_read = recommendations._read_to_depth
    depths = []
    monkeypatch.setattr(
        recommendations,
        "_read_to_depth",
        lambda *args: depths.append(args[-1]) or original_read(*args),
    )
    rows = [
        make_silver_row(LIKED, user, item)
        for user in range(2_000)
        for item in (-1, user // 2)
    ]
    recs_df = recommend(df_from_dicts(spark, rows, SILVER), first_depth=16).where(
        "user_id = 5"
    )
    top_items = [row.item_id for row in recs_df.orderBy("position").collect()]
    assert top_items == [0, 1, *range(3, 11)]
    assert depths == [16]


def test_predicted_ratings_beat_mean_baseline(shop):
    predictions = table(ratings.fit_and_predict_ratings(shop, CUTOFF_DATE))
    assert len(predictions) > 1_000
    assert predictions["predicted"].between(1, 5).all()
    rmse = np.sqrt(((predictions["rating"] - predictions["predicted"]) ** 2).mean())
    assert rmse < 0.9 * predictions["rating"].std()


def test_holdout_ratings_do_not_affect_predictions(odd):
    is_holdout = col("date") >= CUTOFF_DATE
    rating = col("rating")
    flipped_df = odd.withColumn(
        "rating", when(is_holdout, 6 - rating).otherwise(rating)
    )
    expected = collect_sorted_rows(
        ratings.fit_and_predict_ratings(odd, CUTOFF_DATE).drop("rating")
    )
    assert expected
    assert_same_rows(
        ratings.fit_and_predict_ratings(flipped_df, CUTOFF_DATE).drop("rating"),
        expected,
    )


def test_cart_conversion_meets_auc_and_calibration_thresholds(shop):
    predictions = table(propensity.score_cart_conversion(shop, CUTOFF_TIMESTAMP))
    assert len(predictions) > 1_000
    assert predictions["probability"].between(0, 1).all()
    assert compute_auc(predictions["converted"], predictions["probability"]) > 0.65
    assert predictions["probability"].mean() == pytest.approx(
        predictions["converted"].mean(), abs=0.05
    )


def test_cart_conversion_probability_ignores_events_after_save(spark, odd):
    save_ts = at(days=-1, hours=1)
    save_event = make_silver_row(SAVED, 77, 555, save_ts, event_id="probe", price=None)
    last_event = make_silver_row(VIEWED, 1, 1, at(days=1))

    def score_save(*extra_events: dict) -> tuple:
        events_df = odd.union(
            df_from_dicts(spark, [save_event, last_event, *extra_events], SILVER)
        )
        result_df = propensity.score_cart_conversion(events_df, CUTOFF_TIMESTAMP).where(
            "event_id = 'probe'"
        )
        return tuple(result_df.select("converted", "probability").first())

    converted, probability = score_save()
    assert not converted
    assert score_save(make_silver_row(ORDERED, 77, 555, save_ts)) == (
        True,
        pytest.approx(probability),
    )


def test_churn_meets_auc_and_calibration_thresholds_without_leakage(shop):
    result_df = propensity.score_churn(shop, CUTOFF_DATE)
    predictions = table(result_df)
    assert len(predictions) > 1_000
    assert compute_auc(predictions["churned"], predictions["probability"]) > 0.75
    assert predictions["probability"].mean() == pytest.approx(
        predictions["churned"].mean(), abs=0.1
    )

    train_only_result_df = propensity.score_churn(
        shop.where(col("date") < CUTOFF_DATE), CUTOFF_DATE
    )
    assert_same_rows(
        train_only_result_df.drop("churned"),
        collect_sorted_rows(result_df.drop("churned")),
    )


def test_churn_probability_defaults_to_half_without_history(spark):
    events_df = df_from_dicts(
        spark,
        [make_silver_row(VIEWED, 1, 1), make_silver_row(VIEWED, 1, 1, at(days=14))],
        SILVER,
    )
    assert collect_sorted_rows(propensity.score_churn(events_df, day(1))) == [
        (1, False, 0.5)
    ]


def test_forecast_beats_mean_baseline_without_leakage(shop):
    cutoff = dt.date(2025, 2, 24)
    train_df = shop.where(col("date") < cutoff)
    result_df = demand.forecast_demand(shop, cutoff)
    forecast = table(result_df)
    orders_df = train_df.where(col("event_type") == ORDERED)
    units_by_category = dict(
        collect_sorted_rows(orders_df.groupBy("category").sum("quantity"))
    )
    assert len(forecast) == 42
    total_abs_error = (
        (forecast["forecast_units"] - forecast["actual_units"]).abs().sum()
    )
    assert (
        total_abs_error
        < (forecast["category"].map(units_by_category) / 49 - forecast["actual_units"])
        .abs()
        .sum()
    )

    train_only_result_df = demand.forecast_demand(train_df, cutoff)
    assert_same_rows(
        train_only_result_df.drop("actual_units"),
        collect_sorted_rows(result_df.drop("actual_units")),
    )


def test_forecast_captures_weekly_seasonality_despite_misdated_order(spark):
    weekly_units = [10, 10, 0, 10, 20, 40, 30]
    rows = [
        make_silver_row(ORDERED, 1, 1, at(days=n), quantity=weekly_units[n % 7])
        for n in range(28)
    ]
    rows.append(make_silver_row(ORDERED, 1, 1, dt.datetime(1970, 1, 1, tzinfo=dt.UTC)))
    assert_same_rows(
        demand.forecast_demand(
            df_from_dicts(spark, rows, SILVER), day(28), categories=["books", "toys"]
        ),
        [
            ("books", day(28 + n), 0, float(units))
            for n, units in enumerate(weekly_units)
        ]
        + [("toys", day(28 + n), 0, 0.0) for n in range(7)],
    )


def test_forecast_uses_full_order_history(spark):
    old_orders = [
        make_silver_row(ORDERED, 1, 1, at(days=n), quantity=8) for n in range(100)
    ]
    recent_orders = [
        make_silver_row(ORDERED, 1, 1, at(days=n), quantity=20) for n in range(146, 160)
    ]

    def compute_mean_forecast(rows: list[dict]) -> float:
        result_df = demand.forecast_demand(
            df_from_dicts(spark, rows, SILVER), day(160), categories=["books"]
        )
        return result_df.agg(avg("forecast_units")).first()[0]

    assert compute_mean_forecast(old_orders) == pytest.approx(8)
    assert compute_mean_forecast(old_orders + recent_orders) != pytest.approx(
        compute_mean_forecast(recent_orders), abs=0.1
    )


def test_segments_have_low_inertia_and_correct_centroid_distances(shop):
    result = table(segments.segment_users(shop)).set_index("user_id").sort_index()
    events = table(shop.select("user_id", "event_type"))
    features = np.log1p(
        pd.crosstab(events["user_id"], events["event_type"])[list(EVENT_TYPES)]
    )
    centroids = features.groupby(result["segment"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        result["distance"], distances[np.arange(len(result)), result["segment"]]
    )
    assert (distances.argmin(axis=1) == result["segment"]).mean() > 0.95
    assert (result["distance"] ** 2).sum() < 0.35 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("links_per_row", [100_000, 22])
def test_embedding_nearest_neighbors_are_in_same_cluster(spark, links_per_row):
    rows = [
        row | {"item_id": row["item_id"] + 10 * 2**40}
        for row in make_clustered_visits()
    ]
    result = table(
        embeddings.embed_items(
            df_from_dicts(spark, rows, SILVER), links_per_row=links_per_row
        )
    )
    vectors = np.stack(result["vector"])
    cluster_ids = result["item_id"].to_numpy() // 10
    assert len(result) == 80
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    nearest = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert (cluster_ids[nearest] == cluster_ids[:, None]).mean() > 0.95


def test_injected_abusive_accounts_rank_highest(spark):
    rng, rows = random.Random(5), []
    for user in range(200):
        item = rng.randrange(20)
        rows += [
            make_silver_row(VIEWED, user, item, at(minutes=n))
            for n in range(rng.randint(1, 9))
        ]
        rows.append(make_silver_row(ORDERED, user, item, at(hours=1)))
        rows.append(
            make_silver_row(
                RATED, user, item, at(days=2), rating=rng.choice([4, 4, 5, None])
            )
        )
    rows += [make_silver_row(VIEWED, 901, 1, at(seconds=n / 2)) for n in range(500)]
    rows += [
        make_silver_row(RATED, 902, item, at(hours=9 * item), rating=1)
        for item in range(15)
    ]
    rows += [
        make_silver_row(REPORTED, 903, item, at(hours=9 * item)) for item in range(15)
    ]

    ranked_accounts = table(
        abuse.account_suspicion(df_from_dicts(spark, rows, SILVER))
    ).sort_values("position")
    assert list(ranked_accounts["position"]) == list(range(1, 204))
    assert ranked_accounts["score"].is_monotonic_decreasing
    top_account_signals = dict(
        ranked_accounts.head(3)[["user_id", "main_signal"]].to_numpy()
    )
    assert top_account_signals == {901: "pace", 902: "ratings", 903: "complaints"}


@pytest.mark.parametrize(
    "model",
    [
        recommend,
        segments.segment_users,
        embeddings.embed_items,
        abuse.account_suspicion,
    ],
)
def test_empty_input_returns_no_rows(spark, model):
    assert collect_sorted_rows(model(df_from_dicts(spark, [], SILVER))) == []
