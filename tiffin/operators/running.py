"""Skew-resistant running totals, running maxima and lag/lead.

A plain window sorts all rows of a key in a single task. Here the rows are evenly range-partitioned by
(key, order), so a hot key spans many partitions. The window runs within each partition, and one summary row
per key and partition carries the aggregate forward to later partitions.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import time_slot
from tiffin.workspace import cut_lineage

_RANGE = "_range"


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding rows. `join` merges two consecutive partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def greatest_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null preceding value. Wrap `value` in a struct to preserve nulls."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        depends_on_order=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key.

    `order` should be unique within a key, and keys must not be null. An empty `key` treats the whole DataFrame
    as one group. `descending` reverses the sort order, so `last_before` returns the next value.
    """
    direction = F.desc if descending else F.asc
    ordering = [direction(name) for name in order]
    # Range boundaries are sampled, so materialize the partitioning before two branches of the plan depend on it.
    partitioned = cut_lineage(
        rows.repartitionByRange(*key, *ordering).withColumn(
            _RANGE, F.spark_partition_id()
        )
    )
    carry = _compute_range_carry(partitioned, key, order, descending, aggs)
    partition_window = _rows_before(Window.partitionBy(*key, _RANGE).orderBy(*ordering))
    running_cols = [
        agg.join(
            F.col(f"_carried_{name}"), agg.aggregate(agg.value).over(partition_window)
        ).alias(name)
        for name, agg in aggs.items()
    ]
    return partitioned.join(carry, [*key, _RANGE], "left").select(
        *rows.columns, *running_cols
    )


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each key as `rank_col`."""
    numbered = with_running_aggregates(
        rows, key, order, descending=descending, **{rank_col: total_before(F.lit(1))}
    )
    return numbered.withColumn(rank_col, F.col(rank_col) + 1)


def with_adjacent_value(
    rows: DataFrame,
    key: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the lag of `value` (or lead, if `following`), ordered by `time_col`, which must be unique within a key.

    Lag and lead need no running state, so no sampling is required. Most rows are resolved within a ten-minute
    time slot; only the first and last row of each slot are then windowed across slots.
    """
    shift = F.lead if following else F.lag
    slot_window = Window.partitionBy(*key, "_slot").orderBy(time_col)
    is_inner = (
        F.lag(time_col).over(slot_window).isNotNull()
        & F.lead(time_col).over(slot_window).isNotNull()
    )
    slotted = rows.withColumn("_slot", time_slot(time_col, timedelta(minutes=10)))
    shifted = slotted.withColumns(
        {
            output_col: shift(F.struct(value.alias("value"))).over(slot_window),
            "_inner": is_inner,
        }
    )
    boundary_window = Window.partitionBy(
        *key, F.when(F.col("_inner"), F.col("_slot"))
    ).orderBy(time_col)
    adjacent = F.when(
        F.isnull(output_col), shift(value).over(boundary_window)
    ).otherwise(F.col(output_col)["value"])
    return shifted.withColumn(output_col, adjacent).drop("_slot", "_inner")


def _compute_range_carry(
    partitioned: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    descending: bool,
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Aggregate the preceding partitions for keys that cross a partition boundary (at most one per partition)."""

    def build_partial_agg(agg: RunningAggregate) -> Column:
        if not agg.depends_on_order:
            return agg.aggregate(agg.value)
        last_by = F.min_by if descending else F.max_by
        return last_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order)))

    partials = partitioned.groupBy(*key, _RANGE).agg(
        *(build_partial_agg(agg).alias(name) for name, agg in aggs.items())
    )
    carry_window = _rows_before(Window.partitionBy(*key).orderBy(_RANGE))
    carry = partials.select(
        *key,
        _RANGE,
        F.count("*").over(carry_window).alias("_earlier_ranges"),
        *(
            agg.aggregate(F.col(name)).over(carry_window).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ),
    )
    return carry.filter("_earlier_ranges > 0").drop("_earlier_ranges")


def _rows_before(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
