"""A lookup join that handles skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `table` with few rows per key. Null keys match.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A plain join of events to their own
    per-key aggregate meets neither condition, so its hot key stays in one task. A null-safe join
    shuffles on expressions that no aggregate shares, and therefore meets both. Spark still
    broadcasts `table` when its statistics show it is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
