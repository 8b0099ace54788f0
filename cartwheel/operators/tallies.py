"""Helpers for unioning tables and comparing their row counts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def count_rows_per_table(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, including null keys, with one column per table; 0 if the key is absent."""
    tagged = union_all(
        df.select(*keys, lit(name).alias("_table")) for name, df in tables.items()
    )
    counts = [count_if(col("_table") == name).alias(name) for name in tables]
    return tagged.groupBy(*keys).agg(*counts)
