"""Helpers for building test data and comparing results."""

import datetime as dt
import itertools
import json
import math
import random
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel import schema
from cartwheel.sources.datasets import TABLES

START = dt.datetime(2025, 3, 3, tzinfo=dt.UTC)

_serial_numbers = itertools.count()


def at(**timedelta_kwargs: float) -> dt.datetime:
    return START + dt.timedelta(**timedelta_kwargs)


def day(day_offset: int) -> dt.date:
    return at(days=day_offset).date()


def make_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def df_from_dicts(
    spark: SparkSession, rows: Iterable[dict], spark_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def df_from_tuples(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    spark_schema = StructType.fromDDL(ddl)
    return df_from_dicts(
        spark, (dict(zip(spark_schema.names, row)) for row in rows), spark_schema
    )


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write one Parquet file per table to a dataset directory. Omitted tables are written empty."""
    for name, spark_schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), spark_schema),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def make_silver_row(
    event_type: str, user: int, item: int, instant: dt.datetime = START, **overrides
) -> dict:
    row = {
        "event_id": f"e{next(_serial_numbers):07d}",
        "event_type": event_type,
        "event_ts": instant,
        "user_id": user,
        "item_id": item,
        "category": "books",
        "price": Decimal("10.00"),
        "quantity": 1 if event_type == schema.ORDERED else None,
        "date": instant.date(),
    }
    return row | overrides


def make_clustered_visits() -> list[dict]:
    """Build visits that mostly stay in one of eight ten-item clusters, plus random bot views."""
    rng = random.Random(4)
    rows = [
        make_silver_row(schema.VIEWED, 999, rng.randrange(80), at(seconds=n))
        for n in range(300)
    ]
    for user, step in itertools.product(range(320), range(8)):
        item = (
            user % 8 * 10 + rng.randrange(10)
            if rng.random() < 0.95
            else rng.randrange(80)
        )
        rows.append(make_silver_row(schema.VIEWED, user, item, at(minutes=step)))
    return rows


def event(event_id, event_type=schema.VIEWED, instant=START, **payload) -> dict:
    """Build an event envelope with valid defaults. Arguments are not validated."""
    return {
        "event_id": event_id,
        "event_type": event_type,
        "timestamp": instant.isoformat(),
        "payload": {"user_id": 1, "item_id": 2, "category": "books", "price": 10.0}
        | payload,
    }


def make_raw_row(event_id, event_type=schema.VIEWED, instant=START, **payload) -> dict:
    partition_values = {"topic": event_type, "date": instant.date()}
    return event(event_id, event_type, instant, **payload) | partition_values


def record(message: dict | bytes | None, topic: str | None = None, **place) -> dict:
    """Build a log record with a unique offset. The topic defaults to the message's event type."""
    return {
        "topic": topic or message["event_type"],
        "partition": 0,
        "offset": next(_serial_numbers),
        "broker_ts": START,
        "value": json.dumps(message).encode() if isinstance(message, dict) else message,
    } | place


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *([_plain(value) for value in column.to_pylist()] for column in table.columns)
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in itertools.zip_longest(
        actual_rows, expected_rows, fillvalue=()
    ):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert (
                actual_row == expected_row
            ), f"{len(actual_rows)} rows found, {len(expected_rows)} expected"


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_sorted_rows(expected))


def list_data_files(location: str) -> set[Path]:
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error can't reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
