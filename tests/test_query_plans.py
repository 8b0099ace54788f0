"""Check the reports' scans and join strategies, which determine their cost on large tables."""

import re

import pytest

from cartwheel.analytics import affinity, items, journeys, sales, traffic, users
from cartwheel.session import configured
from cartwheel.sources.datasets import read_silver
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    return read_silver(spark, str(odd_dir))


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)", plan)))
    )


def test_weekly_best_sellers_uses_predicate_pushdown_and_column_pruning(events):
    plan = get_executed_plan(sales.rank_weekly_best_sellers(events))
    assert "EqualTo(event_type,item_ordered)" in plan
    assert get_scanned_columns(plan) == {
        "event_type",
        "date",
        "category",
        "item_id",
        "price",
        "quantity",
    }


def test_active_users_scans_only_user_id_and_date(events):
    assert get_scanned_columns(get_executed_plan(users.active_users(events))) == {
        "user_id",
        "date",
    }


def test_trending_items_scans_only_last_two_weeks(events):
    assert "GreaterThan(date,2025-02-16)" in get_executed_plan(
        items.find_trending_items(events)
    )


@pytest.mark.parametrize(
    "report",
    [
        affinity.basket_pairs,
        items.rating_summary,
        journeys.funnel,
        journeys.visit_summaries,
        traffic.hourly_anomalies,
    ],
)
def test_reports_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, events, report
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(report(events))
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)
