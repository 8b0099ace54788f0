"""Running aggregates and exact quantiles over groups of any size.

A window partitioned by key sorts each key in one task, which fails under skew, such as a bot or a
best seller accounting for a third of the table. This module range-partitions large keys into slices
at sampled boundaries. Windows run within each slice, and a small table with one row per slice
supplies the aggregates of the preceding slices. Sampling only affects load balancing; results are
exact for any boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from cartwheel.operators.joins import lookup
from cartwheel.scratch import materialize, snapshot
from cartwheel.session import get_task_count

# These bound the size of the sample and both broadcast tables, regardless of input size.
_MAX_SLICES = 16_384
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per slice and merged. See `total`, `lowest` and `latest`."""

    value: Column
    in_order: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of `value` over the preceding rows; 0 if there are none."""
    return RunningAggregate(
        value,
        in_order=F.sum,
        of_slice=lambda column, sort_key: F.sum(column),
        combine=lambda local, prefix: coalesce(local, lit(0))
        + coalesce(prefix, lit(0)),
    )


def lowest(value: Column) -> RunningAggregate:
    """Build a running minimum of `value` over the preceding rows."""
    return RunningAggregate(
        value,
        in_order=F.min,
        of_slice=lambda column, sort_key: F.min(column),
        combine=least,
    )


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null `value` among the preceding rows."""
    return RunningAggregate(
        value,
        in_order=lambda column: last(column, ignorenulls=True),
        of_slice=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the strictly preceding rows with the same key.

    `order` names the columns to sort ascending; ties are ordered arbitrarily. The rows are shuffled
    once but scanned several times, so materialize them first if they are expensive to compute.
    """
    sort_key = struct(*order)
    sliced = _with_slices(rows, keys, sort_key)
    preceding_frame = (Window.unboundedPreceding, -1)

    slice_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    prefix_aggs = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(
            *(
                agg.of_slice(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .select(
            *keys,
            "_slice",
            *(
                agg.in_order(col(name)).over(slice_window).alias(f"_far_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )

    row_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    local_aggs = sliced.withColumns(
        {
            f"_near_{name}": agg.in_order(agg.value).over(row_window)
            for name, agg in aggregates.items()
        }
    )
    return lookup(local_aggs, broadcast(prefix_aggs), [*keys, "_slice"], "left").select(
        *rows.columns,
        *(
            agg.combine(col(f"_near_{name}"), col(f"_far_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_position(
    rows: DataFrame, sort_columns: Sequence[Column], **aggregates: RunningAggregate
) -> DataFrame:
    """Add a global 1-based `position` in ascending sort order, plus any running aggregates."""
    order = {f"_order_{index}": column for index, column in enumerate(sort_columns)}
    # Use one key for the whole table. Materializing it prevents constant folding by the optimizer.
    keyed = materialize(rows.withColumns({"_whole": lit(0), **order}))
    ranked = with_running_aggregates(
        keyed, ["_whole"], list(order), _ahead=total(lit(1)), **aggregates
    )
    return ranked.select(
        *rows.columns, (col("_ahead") + 1).alias("position"), *aggregates
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute a column per percentile p for each key: the value at ascending rank ceil(p * n / 100)."""
    counts = materialize(
        rows.filter(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_rows"))
    )
    sizes = counts.groupBy(*keys).agg(F.sum("_rows").alias("_size"))
    ranked = with_running_aggregates(
        counts, keys, [value_column], _below=total(col("_rows"))
    )
    scaled_rank = (col("_below") + col("_rows")) * 100
    quantiles = [
        F.min(when(scaled_rank >= col("_size") * percentile, col(value_column))).alias(
            name
        )
        for name, percentile in percentiles.items()
    ]
    return lookup(ranked, sizes, keys).groupBy(*keys).agg(*quantiles)


def _with_slices(rows: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Add `_slice`, non-decreasing in each key's sort order, and `_is_cut` to flag split keys."""
    num_slices = min(_SLICES_PER_TASK * get_task_count(rows.sparkSession), _MAX_SLICES)
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(rows.count(), 1))
    split_points = F.filter(
        sort_array(collect_list(sort_key)),
        lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
    )
    # Materialize the boundaries so that a retried task uses the same ones as the failed attempt.
    boundaries = snapshot(
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(split_points.alias("_cuts"))
        .filter(size("_cuts") > 0),
        most=F.max(size("_cuts")),
    )

    # A row's slice is the number of boundaries at or below its sort key, found by binary search.
    sliced = lookup(rows, broadcast(boundaries.rows), keys, "left").withColumn(
        "_slice", lit(0)
    )
    for power in reversed(range((boundaries.measures["most"] or 0).bit_length())):
        candidate = col("_slice") + 2**power
        reaches_boundary = get("_cuts", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice", when(reaches_boundary, candidate).otherwise(col("_slice"))
        )
    return sliced.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")
