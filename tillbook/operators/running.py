"""Skew-safe window aggregates: running totals, ranks and as-of lookups.

A window partitioned by customer sorts all rows of the walk-in account in one task. This module
instead range-partitions rows by (group, order) into evenly sized slices, so a large group spans
many slices. Windows are evaluated per group and slice, then combined with partial aggregates from
the group's other slices, using a table with at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialise

_SLICE = "_slice"
_GLOBAL_GROUP = "_only_group"
_PRECEDING_ROW = -1


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the window frame from a group's first row to ``last_row``.

    ``combine`` merges two partial aggregates, either of which may be null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


def running_sum(value: Column | str) -> WindowAggregate:
    """Return the cumulative sum up to and including the current row."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.currentRow)


def position() -> WindowAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> WindowAggregate:
    """Return the sum over the entire group."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.unboundedFollowing)


def group_size() -> WindowAggregate:
    """Return the number of rows in the group."""
    return group_sum(lit(1))


def running_max(value: Column | str) -> WindowAggregate:
    """Return the maximum non-null value up to and including the current row.

    For a struct whose first field is a timestamp, this is an as-of lookup of the latest event.
    """
    return WindowAggregate(value, F.max, greatest, Window.currentRow)


def preceding_max(value: Column | str) -> WindowAggregate:
    """Return the maximum non-null value over the preceding rows."""
    return WindowAggregate(value, F.max, greatest, _PRECEDING_ROW)


def preceding_min(value: Column | str) -> WindowAggregate:
    """Return the minimum non-null value over the preceding rows."""
    return WindowAggregate(value, F.min, least, _PRECEDING_ROW)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowAggregate,
) -> DataFrame:
    """Add a column for each measure, partitioned by ``by`` and ordered by ``order``.

    ``order`` should be unique within each group. Null is a valid grouping key, and an empty
    ``by`` treats all rows as one group.
    """
    if not by:
        grouped = df.withColumn(_GLOBAL_GROUP, lit(0))
        return with_running_aggregates(
            grouped, [_GLOBAL_GROUP], order, **measures
        ).drop(_GLOBAL_GROUP)
    # Range boundaries are sampled, so materialise the result to keep slice assignments stable.
    sliced = materialise(
        df.repartitionByRange(*by, *order).withColumn(_SLICE, spark_partition_id()),
        "slices",
    )
    slice_window = Window.partitionBy(*by, _SLICE).orderBy(*order)
    within_slice = sliced.withColumns(
        {
            name: measure.aggregate(measure.value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, measure.last_row)
            )
            for name, measure in measures.items()
        }
    )
    cross_slice = broadcast(_cross_slice_aggregates(sliced, by, measures))
    return null_safe_join(within_slice, cross_slice, [*by, _SLICE], "left").select(
        *df.columns,
        *(
            measure.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _cross_slice_aggregates(
    sliced: DataFrame, by: Sequence[str], measures: dict[str, WindowAggregate]
) -> DataFrame:
    """For groups that span slices, compute the partial aggregates each slice needs from the rest.

    Such a group is always the first in some slice, and only a slice's first and last groups can
    span slices. The shuffle partition count therefore bounds the size of both the result and the
    list of first groups.
    """
    first_groups = sliced.groupBy(_SLICE).agg(F.min(struct(*by)).alias("group"))
    boundary_rows = null_safe_join(
        sliced, broadcast(first_groups.select("group.*")), by, "semi"
    )
    partial_aggs = boundary_rows.groupBy(*by, _SLICE).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    preceding_window, following_window = (
        Window.partitionBy(*by)
        .orderBy(sort)
        .rowsBetween(Window.unboundedPreceding, _PRECEDING_ROW)
        for sort in (asc(_SLICE), desc(_SLICE))
    )

    def merge_partials(name: str, measure: WindowAggregate) -> Column:
        value = measure.aggregate(name).over(preceding_window)
        if measure.last_row == Window.unboundedFollowing:
            value = measure.combine(
                value, measure.aggregate(name).over(following_window)
            )
        return value.alias(f"_carried_{name}")

    return partial_aggs.select(
        *by, _SLICE, *(merge_partials(*item) for item in measures.items())
    )
