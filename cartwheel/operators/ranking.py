"""Top-N row selection, per group or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `position`.

    Spark plans a row number filter as a window group limit on both sides of the shuffle. Each task
    emits at most `count` rows per group, so large groups don't cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1).drop("position")


def top_overall(
    rows: DataFrame, sort_columns: Sequence[Column], count: int
) -> DataFrame:
    """Return the first `count` rows in ascending sort order, with a 1-based `position`."""
    entry = struct(
        struct(*sort_columns).alias("place"), struct(*rows.columns).alias("row")
    )
    top_rows = rows.orderBy(*sort_columns).limit(count)
    return (
        top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select((col("index") + 1).alias("position"), "entry.row.*")
    )
