"""Distributed ranks and prefix sums that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.sequences import cumulative_frame
from quotemill.operators.sizes import shuffle_tasks

# Cells (range buckets) are hash-partitioned, so several per task are needed to balance the load.
CELLS_PER_TASK = 8


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_col: str,
    tiebreak_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each group.

    Rows are ordered by ``order_col``, which should be uniformly distributed over [0, 1), and then
    by the unique ``tiebreak_col``. The range is split into buckets (cells). Each is sorted
    independently and offset by the total of the preceding cells, so the work is spread across all
    tasks even if one group contains every row.
    """
    num_cells = shuffle_tasks(df.sparkSession) * CELLS_PER_TASK
    df = df.withColumn("cell", F.floor(F.col(order_col) * num_cells))
    cell_keys = [*within, "cell"]
    cell_totals = df.groupBy(*cell_keys).agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(*within).orderBy("cell"))
    cell_offsets = cell_totals.select(
        *cell_keys, (running_total - F.col("total")).alias("base")
    )
    cell_window = Window.partitionBy(*cell_keys).orderBy(order_col, tiebreak_col)
    prefix_sum = (
        F.col("base") + F.sum(value).over(cumulative_frame(cell_window)) - value
    )
    return (
        df.join(cell_offsets, cell_keys)
        .withColumn(output_col, prefix_sum)
        .drop("cell", "base")
    )
