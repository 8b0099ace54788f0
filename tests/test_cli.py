"""CLI tests, including an end-to-end run from shop activity to the warehouse."""

from decimal import Decimal

import pytest

from cartwheel.cli import build_parser, main
from cartwheel.registry import discover_queries
from cartwheel.schema import ORDERED, RECORD
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming import views
from tests.support import at, day, collect_sorted_rows, make_silver_row, write_dataset


def test_pipeline_end_to_end(spark, lake, tmp_path, capsys):
    orders = [
        make_silver_row(ORDERED, user, 5) | {"ts": at(days=user // 3)}
        for user in (1, 2, 3)
    ]
    write_dataset(tmp_path, {"shop_activity": orders + orders[:1]})
    warehouse = Warehouse.for_session(spark)
    lake_args = ["--lake", lake.root, "--prefix", lake.prefix]
    topic_args = ["--topic-folder", str(tmp_path / "topics")]
    jdbc_args = ["--jdbc-url", warehouse.url]

    main(["bootstrap", *lake_args])
    main(["publish", str(tmp_path / "shop_activity.parquet"), *topic_args])
    main(
        [
            "ingest",
            *lake_args,
            *topic_args,
            "--starting",
            "earliest",
            "--until-caught-up",
        ]
    )
    main(["stage", *lake_args, "--run-date", "2025-03-04"])
    main(["load-item-sales", *lake_args, *jdbc_args])
    assert collect_sorted_rows(warehouse.read("daily_item_sales")) == [
        (day(0), 5, 2, 2, Decimal(20), 2)
    ]

    main(["chain", *lake_args, *topic_args, *jdbc_args])
    assert lake.raw.read().count() == 4
    totals_df = warehouse.read("daily_totals").select("date", "events")
    assert collect_sorted_rows(totals_df) == [(day(0), 2), (day(1), 1)]

    main(
        [
            "live",
            "item_counters",
            *lake_args,
            *topic_args,
            "--starting=earliest",
            "--until-caught-up",
        ]
    )
    assert collect_sorted_rows(
        views.ITEM_COUNTERS.result(lake).select("item_id", "orders")
    ) == [(5, 4)]

    main(["erase", *lake_args, "2"])
    main(["expire", *lake_args, "--run-date", "2025-03-05", "--retention-days", "1"])
    assert "1 partitions dropped" in capsys.readouterr().out
    main(["query", "item_summary", lake.root, "--output", str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df.select("item_id", "orders", "users")) == [
        (5, 2, 2)
    ]


def test_ingest_defaults():
    args = build_parser().parse_args(
        ["ingest", "--lake", "anywhere", "--kafka", "broker:9092"]
    )
    assert (args.pattern, args.starting) == ("item_.*", "latest")
    assert (args.interval, args.until_caught_up, args.rows_per_file) == (
        "10 seconds",
        False,
        1_000,
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_queries().items()
    )
