"""Skew-tolerant window functions (row numbers, lag/lead, running totals) for groups of any size.

A Spark window function sorts each group in a single task. That is optimal for small groups but does
not scale when one symbol, poller or time window holds a third of the data. Callers therefore tell
``apply_window_steps`` which groups are hot. It range-partitions those into ordered slices,
processes the slices in parallel and carries one value from each slice to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.sizes import HotRows, apply_with_skew_split, shuffle_tasks
from quotemill.storage import materialize


@dataclass(frozen=True)
class WindowStep:
    """A window function decomposed so that it can be evaluated per slice."""

    local: Callable[[WindowSpec], Column]  # the result computed within a single slice
    summary: Column  # per-slice aggregate needed by the other slices
    carry: Callable[
        [Column, WindowSpec], Column
    ]  # value derived from the other slices' summaries
    combine: Callable[
        [Column, Column, WindowSpec], Column
    ]  # merges the local result and the carry


def position() -> WindowStep:
    """Compute the 1-based row number within the group."""
    return WindowStep(
        local=lambda window: F.row_number().over(window).cast("bigint"),
        summary=F.count("*"),
        carry=lambda summary, window: F.sum(summary).over(preceding_frame(window)),
        combine=lambda local, carry, _: local + F.coalesce(carry, F.lit(0)),
    )


def running_sum(column: str) -> WindowStep:
    """Compute the sum up to and including the current row. ``column`` must not contain nulls."""
    return WindowStep(
        local=lambda window: F.sum(column).over(cumulative_frame(window)),
        summary=F.sum(column),
        carry=lambda summary, window: F.sum(summary).over(preceding_frame(window)),
        combine=lambda local, carry, _: local + F.coalesce(carry, F.lit(0)),
    )


def group_sum(column: str) -> WindowStep:
    """Compute the sum over the whole group."""
    return WindowStep(
        local=lambda window: F.sum(column).over(_unbounded_frame(window)),
        summary=F.sum(column),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry, _: F.coalesce(carry, local),
    )


def running_max(column: str) -> WindowStep:
    """Compute the maximum up to and including the current row."""
    return _running_extreme(column, F.max, F.greatest)


def running_min(column: str) -> WindowStep:
    """Compute the minimum up to and including the current row."""
    return _running_extreme(column, F.min, F.least)


def lag_step(column: str) -> WindowStep:
    """Get the previous row's value, or null for the first row in the group."""
    return _offset_step(column, F.lag, F.max_by(column, "_row"))


def lead_step(column: str) -> WindowStep:
    """Get the next row's value, or null for the last row in the group."""
    return _offset_step(column, F.lead, F.min_by(column, "_row"))


def apply_window_steps(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, WindowStep],
    hot_rows: HotRows,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a column for each of ``steps``, evaluated per group in ascending ``order_by`` order.

    ``hot_rows`` must be constant within a group. If ``num_partitions`` is set, non-hot groups are
    repartitioned by key, which later operations on the same keys can reuse. Neither argument
    affects the result.
    """

    def apply_steps(subset: DataFrame, is_hot: bool) -> DataFrame:
        if is_hot:
            return _apply_steps_in_slices(subset, by, order_by, steps)
        if num_partitions:
            subset = subset.repartition(num_partitions, *by)
        group_window = Window.partitionBy(*by).orderBy(*order_by)
        return subset.withColumns(
            {name: step.local(group_window) for name, step in steps.items()}
        )

    return apply_with_skew_split(df, hot_rows, apply_steps)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running_extreme(
    column: str, agg_fn: Callable[..., Column], combine_fn: Callable[..., Column]
) -> WindowStep:
    return WindowStep(
        local=lambda window: agg_fn(column).over(cumulative_frame(window)),
        summary=agg_fn(column),
        carry=lambda summary, window: agg_fn(summary).over(preceding_frame(window)),
        combine=lambda local, carry, _: combine_fn(local, carry),
    )


def _offset_step(
    column: str, offset_fn: Callable[..., Column], boundary_agg: Column
) -> WindowStep:
    def combine(local: Column, carry: Column, window: WindowSpec) -> Column:
        has_neighbour_in_slice = offset_fn("_row").over(window).isNotNull()
        return F.when(has_neighbour_in_slice, local).otherwise(carry)

    return WindowStep(
        local=lambda window: offset_fn(column).over(window),
        summary=boundary_agg,
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=combine,
    )


def _apply_steps_in_slices(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    num_partitions = shuffle_tasks(df.sparkSession)
    # Break ties by input partition so that even exact duplicates spread across slices.
    # Range bounds vary between evaluations, so materialize to give both uses the same slices.
    sliced = materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(num_partitions, *by, *order_by, "_source")
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
        .drop("_source")
    )

    # Wrap the keys in a struct to make the join null-safe.
    group_key = F.struct(*by)
    window = Window.partitionBy("_group").orderBy("_slice")
    carries = (
        sliced.groupBy(group_key.alias("_group"), "_slice")
        .agg(*[step.summary.alias(f"_{name}") for name, step in steps.items()])
        .withColumns(
            {
                f"_{name}": s.carry(F.col(f"_{name}"), window)
                for name, s in steps.items()
            }
        )
        .withColumn("_slices", F.count("*").over(Window.partitionBy("_group")))
        .filter("_slices > 1")
    )

    # Only a slice's first and last groups can span slices, so the broadcast holds at most two
    # carry rows per partition.
    joined = (
        sliced.repartitionById(num_partitions, "_slice")
        .withColumn("_group", group_key)
        .join(F.broadcast(carries), ["_group", "_slice"], "left")
    )
    slice_window = Window.partitionBy("_slice", *by).orderBy("_row")
    result_cols = [
        step.combine(step.local(slice_window), F.col(f"_{name}"), slice_window).alias(
            name
        )
        for name, step in steps.items()
    ]
    return joined.select(*df.columns, *result_cols)
