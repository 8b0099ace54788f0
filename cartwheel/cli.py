"""The command line: one subcommand per job, for a scheduler or an operator to call."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwheel.audits.messages import store_dead_letters, repair_messages
from cartwheel.operators.envelope import encode_events
from cartwheel.plans import maintenance, marts, publishing, raw, staging, star
from cartwheel.plans.chain import DAILY_TOTALS_TABLE, run_chain
from cartwheel.plans.release import reprocess_quarantine
from cartwheel.registry import discover_queries
from cartwheel.schema import ACTIVITY, ITEM_TOPICS, POSITION
from cartwheel.scratch import scratch_scope
from cartwheel.session import open_session
from cartwheel.sources.lake import LAYERS, STREAMED_ROWS_PER_FILE, Lake
from cartwheel.sources.topics import (
    STARTING_POSITIONS,
    FolderTopics,
    KafkaTopics,
    Subscription,
    Topics,
)
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming import views
from cartwheel.streaming.ingest import ContinuousStaging, RawIngest
from cartwheel.streaming.jobs import UNTIL_STOPPED, Pace, StreamJob
from cartwheel.streaming.sessions import LiveSessions

Arguments = argparse.Namespace

_LIVE_JOBS = {
    job.name: job for job in (ContinuousStaging(), LiveSessions(), *views.ALL)
}


def bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Create the lake's namespaces and event tables if they are missing."""
    lake = _build_lake(spark, args)
    print(
        *map(lake.namespace, LAYERS),
        lake.raw.name,
        lake.silver.name,
        lake.quarantine.name,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topics into the raw table, until stopped."""
    _run_streaming_job(RawIngest(pattern=args.pattern), spark, args)


def live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live view of the topics, or continuous staging, running until stopped."""
    job = _LIVE_JOBS.get(args.job) or views.build_price_check_job(
        _build_lake(spark, args).silver.read()
    )
    _run_streaming_job(job, spark, args)


def load_log(spark: SparkSession, args: Arguments) -> None:
    """Append the retained log to the raw table as one batch."""
    load = raw.backfill_from_log if args.only_missing else raw.load_log
    rows = load(
        _build_topics(spark, args).read(args.pattern),
        _build_lake(spark, args).raw,
        args.pattern,
    )
    print(f"{rows} rows appended")


def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Ingest what lies after a crashed consumer's last committed offsets."""
    positions = spark.read.schema(POSITION).parquet(args.positions)
    _write_or_show(
        raw.catch_up(
            _build_topics(spark, args),
            positions,
            _build_lake(spark, args),
            args.pattern,
        ),
        args,
    )


def dead_letters(spark: SparkSession, args: Arguments) -> None:
    """Keep the retained messages that don't parse cleanly."""
    added = store_dead_letters(
        _build_topics(spark, args).read(args.pattern), _build_lake(spark, args)
    )
    print(f"{added} dead letters added")


def redrive(spark: SparkSession, args: Arguments) -> None:
    """Repair the dead letters that allow it, and send them to their topics again."""
    letters = _filter_by_period(
        _build_lake(spark, args).dead_letters.read(), args, "arrival_date"
    )
    _build_topics(spark, args).publish(encode_events(repair_messages(letters)))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish flat shop activity as events."""
    activity = spark.read.schema(ACTIVITY).parquet(args.activity)
    publishing.send_activity(activity, _build_topics(spark, args))


def replay(spark: SparkSession, args: Arguments) -> None:
    """Send stored raw events back to their topics."""
    events = _filter_by_period(_build_lake(spark, args).raw.read(), args)
    publishing.replay_raw(events, _build_topics(spark, args), args.pattern)


def stage(spark: SparkSession, args: Arguments) -> None:
    """Stage the day before the run date, or other days, into silver. Meant for 02:00 UTC."""
    lake = _build_lake(spark, args)
    if args.all:
        staging.stage_all(lake)
    elif args.changed:
        staging.stage_changes(lake)
    elif args.days:
        staging.stage_days(lake, args.days)
    else:
        staging.stage_nightly(lake, args.run_date)


def merge_late(spark: SparkSession, args: Arguments) -> None:
    """Upsert late and corrected raw events into the days that are already staged."""
    lake = _build_lake(spark, args)
    changes = staging.merge_late(_filter_by_period(lake.raw.read(), args), lake)
    _write_or_show(changes.groupBy("date", "action").count(), args)


def release(spark: SparkSession, args: Arguments) -> None:
    """Mend the quarantined events whose meaning is clear, and move them into silver."""
    _write_or_show(
        reprocess_quarantine(_build_lake(spark, args))
        .groupBy("date", "outcome")
        .count(),
        args,
    )


def merge_marts(spark: SparkSession, args: Arguments) -> None:
    """Add staged days to the marts of user totals, visits, open carts and item sales."""
    lake = _build_lake(spark, args)
    marts.merge_marts(_filter_by_period(lake.silver.read(), args), lake)


def user_totals(spark: SparkSession, args: Arguments) -> None:
    """Add staged days to the lifetime totals per user."""
    lake = _build_lake(spark, args)
    marts.merge_user_totals(
        _filter_by_period(lake.silver.read(), args), marts.user_totals_table(lake)
    )


def load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Replace a warehouse table with the staged events."""
    _build_warehouse(spark, args).replace(
        args.table, _build_lake(spark, args).silver.read()
    )


def load_item_sales(spark: SparkSession, args: Arguments) -> None:
    """Upsert the daily sales per item into the warehouse."""
    events = _filter_by_period(_build_lake(spark, args).silver.read(), args)
    marts.load_item_sales(events, _build_warehouse(spark, args), args.table)


def load_sales_mart(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse's order facts and their date, user and item dimensions."""
    star.load_sales_mart(
        _build_lake(spark, args).silver.read(), _build_warehouse(spark, args)
    )


def chain(spark: SparkSession, args: Arguments) -> None:
    """Ingest what the topics hold, stage it, and load daily totals into the warehouse."""
    lake = _build_lake(spark, args)
    from_the_start = Subscription(starting="earliest")
    records = _build_topics(spark, args).stream(
        from_the_start, lake.checkpoint(RawIngest.name)
    )
    run_chain(records, lake, _build_warehouse(spark, args), args.table)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the raw table's small files. The ingest must be stopped meanwhile."""
    rewritten = maintenance.compact(_build_lake(spark, args).raw, args.rows_per_file)
    print(f"{len(rewritten)} partitions compacted")


def expire(spark: SparkSession, args: Arguments) -> None:
    """Drop the raw partitions that are past their retention period."""
    dropped = maintenance.expire(
        _build_lake(spark, args).raw, args.run_date, args.retention_days
    )
    print(f"{len(dropped)} partitions dropped")


def erase(spark: SparkSession, args: Arguments) -> None:
    """Delete some users from the tables and marts. The streams must be stopped meanwhile."""
    maintenance.erase_users(_build_lake(spark, args), args.user_ids)


def widen(spark: SparkSession, args: Arguments) -> None:
    """Let the raw table keep the newer producers' fields. The ingest must be stopped meanwhile."""
    maintenance.widen_event_schema(_build_lake(spark, args))


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a dataset folder or on the root of a lake."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each one's `run` default is the function that does it."""
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable, **defaults
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.add_argument("--conf", **_key_value_option_kwargs("a Spark setting"))
        for add_options in option_groups:
            add_options(sub)
        sub.set_defaults(run=run, **defaults)
        return sub

    consumer = (_lake_options, _topic_options, _pattern_option)
    command(bootstrap, _lake_options)
    command(ingest, *consumer, _stream_options)
    command(live, _lake_options, _topic_options, _stream_options).add_argument(
        "job", choices=[*_LIVE_JOBS, views.PRICE_CHECK]
    )
    command(load_log, *consumer).add_argument(
        "--only-missing",
        action="store_true",
        help="skip the event ids that are stored already",
    )
    command(catch_up, *consumer, _output_option).add_argument(
        "positions", help="Parquet path of the crashed consumer's offsets"
    )
    command(dead_letters, *consumer)
    command(redrive, _lake_options, _topic_options, _period_options)
    command(publish, _topic_options).add_argument(
        "activity", help="Parquet path of the activity"
    )
    command(replay, *consumer, _period_options)
    days = command(
        stage, _lake_options, _run_date_option
    ).add_mutually_exclusive_group()
    days.add_argument(
        "--days", nargs="+", type=dt.date.fromisoformat, help="stage these instead"
    )
    days.add_argument(
        "--changed", action="store_true", help="stage the days that gained rows"
    )
    days.add_argument(
        "--all", action="store_true", help="rebuild all days from what raw holds"
    )
    command(merge_late, _lake_options, _period_options, _output_option)
    command(release, _lake_options, _output_option)
    command(merge_marts, _lake_options, _period_options)
    command(user_totals, _lake_options, _period_options)
    loader = (_lake_options, _jdbc_options, _table_option)
    command(load_warehouse, *loader, table="events")
    command(load_item_sales, *loader, _period_options, table="daily_item_sales")
    command(load_sales_mart, _lake_options, _jdbc_options)
    command(chain, *loader, _topic_options, table=DAILY_TOTALS_TABLE)
    command(compact, _lake_options)
    command(expire, _lake_options, _run_date_option).add_argument(
        "--retention-days",
        type=int,
        required=True,
        help="days before the run date to keep",
    )
    command(erase, _lake_options).add_argument("user_ids", nargs="+", type=int)
    command(widen, _lake_options)

    named = command(query, _output_option)
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name:30}{run.__doc__}" for name, run in discover_queries().items()
    )
    named.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of those below"
    )
    named.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and clear its scratch data if it succeeds."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cartwheel").setLevel(logging.INFO)
    spark = open_session(f"cartwheel {args.command}", dict(args.conf))
    with scratch_scope():
        args.run(spark, args)


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root URI of the lake")
    parser.add_argument(
        "--prefix", default="", help="put before the lake's namespace names"
    )
    parser.add_argument(
        "--format", default="parquet", help="table format (default: parquet)"
    )
    parser.add_argument(
        "--rows-per-file",
        type=int,
        default=STREAMED_ROWS_PER_FILE,
        help="limit for raw files",
    )
    parser.add_argument(
        "--silver-buckets", type=int, default=1, help="per day, if silver is new"
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    place.add_argument(
        "--topic-folder", metavar="URI", help="a folder in place of a broker"
    )
    parser.add_argument(
        "--topic-option",
        **_key_value_option_kwargs("an option of the Kafka or file connector"),
    )


def _pattern_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--pattern", default=ITEM_TOPICS, help="matches the whole topic name"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--starting",
        choices=STARTING_POSITIONS,
        default="latest",
        help="for the first start only",
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", default=UNTIL_STOPPED.interval, help="time between batches"
    )
    pace.add_argument(
        "--until-caught-up", action="store_true", help="stop at the end of the log"
    )


def _jdbc_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument(
        "--jdbc-properties", type=Path, help="file of KEY=VALUE lines, for secrets"
    )
    parser.add_argument("--connections", type=int, default=Warehouse.connections)


def _table_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", help="the warehouse table (default: %(default)s)")


def _run_date_option(parser: argparse.ArgumentParser) -> None:
    today = dt.datetime.now(dt.UTC).date()
    parser.add_argument(
        "--run-date", type=dt.date.fromisoformat, default=today, help="or today"
    )


def _period_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--first-day", type=dt.date.fromisoformat, help="skip earlier dates"
    )
    parser.add_argument(
        "--last-day", type=dt.date.fromisoformat, help="skip later dates"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="URI", help="a new Parquet folder; else show some rows"
    )


def _key_value_option_kwargs(what: str) -> dict:
    return {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "KEY=VALUE",
        "help": what,
    }


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    layout = {
        "raw_rows_per_file": args.rows_per_file,
        "silver_buckets": args.silver_buckets,
    }
    return Lake(spark, args.lake, args.prefix, args.format, **layout)


def _build_topics(spark: SparkSession, args: Arguments) -> Topics:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, dict(args.topic_option))
    return FolderTopics(spark, args.topic_folder, dict(args.topic_option))


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(_pair(line) for line in lines if line.strip())
    return Warehouse(spark, args.jdbc_url, properties, args.connections)


def _run_streaming_job(job: StreamJob, spark: SparkSession, args: Arguments) -> None:
    pace = Pace(None if args.until_caught_up else args.interval)
    job.follow(
        _build_topics(spark, args), _build_lake(spark, args), pace, args.starting
    ).awaitTermination()


def _filter_by_period(rows: DataFrame, args: Arguments, day: str = "date") -> DataFrame:
    if args.first_day:
        rows = rows.filter(col(day) >= args.first_day)
    if args.last_day:
        rows = rows.filter(col(day) <= args.last_day)
    return rows


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
