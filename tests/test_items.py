"""Tests for latest-category selection in the item summary and its physical plan."""

from cartwheel.analytics import items
from cartwheel.schema import SILVER, VIEWED
from cartwheel.sources.datasets import read_silver
from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    df_from_dicts,
    make_silver_row,
)


def test_latest_category_breaks_timestamp_ties_by_event_id(spark):
    views_by_item = {
        1: [(0, "z", "toys"), (1, "a", "books"), (2, "b", None)],
        2: [(0, "z", "sports"), (1, "a", "toys"), (1, "c", "food"), (1, "b", "books")],
        3: [(0, "a", "books"), (0, "b", "toys"), (0, "c", None), (1, "d", None)],
        4: [(0, "a", None)],
    }
    rows = [
        make_silver_row(
            VIEWED,
            1,
            item,
            at(seconds=second),
            event_id=f"{item}{id_suffix}",
            category=category,
        )
        for item, views in views_by_item.items()
        for second, id_suffix, category in views
    ]
    assert_same_rows(
        items.summarize_engagement(df_from_dicts(spark, rows, SILVER)).select(
            "item_id", "category", "views"
        ),
        [(1, "books", 3), (2, "food", 4), (3, "toys", 4), (4, None, 1)],
    )


def test_events_are_hash_aggregated_without_sort(spark, odd_dir, monkeypatch):
    original_snapshot, plans = items.snapshot, []

    def snapshot_spy(df, **metrics):
        plans.append(get_executed_plan(df))
        return original_snapshot(df, **metrics)

    monkeypatch.setattr(items, "snapshot", snapshot_spy)
    items.summarize_engagement(read_silver(spark, str(odd_dir)))
    pre_shuffle_plan = plans[0].split("FileScan")[0].rsplit("Exchange", 1)[1]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
