"""Skew detection for choosing between the default plan and one that splits hot groups.

The checks read only the given columns, so they are best run on raw rows, before any parsing.
They affect only the choice of plan, never the result.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.quotemill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Any group beyond this limit holds less than 0.1% of the rows and uses the default plan.
MAX_HOT_GROUPS = 1000

# Selects the rows that need skew handling: a predicate, True for all rows, or False for none.
HotRows = Column | bool


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the shuffle partition count. Pass it to ``repartition`` to prevent AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(df: DataFrame) -> int:
    """Return a partition count that bounds rows per task, rounded up to a multiple of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, ceil(df.count() / (cores * rows_per_task(df.sparkSession))))


def is_high_cardinality(df: DataFrame, column: str) -> bool:
    """Check whether the approximate distinct count of ``column`` exceeds the per-task row limit."""
    return df.agg(F.approx_count_distinct(column)).first()[0] > rows_per_task(
        df.sparkSession
    )


def hot_group_sizes(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> dict[int, int]:
    """Return row counts by key hash for the largest groups with more than ``threshold`` rows."""
    sizes = df.groupBy(F.xxhash64(*keys)).count().filter(F.col("count") > threshold)
    return dict(sizes.orderBy(F.desc("count")).take(MAX_HOT_GROUPS))


def in_hot_group(df: DataFrame, *keys: str) -> HotRows:
    """Return a predicate on ``keys`` matching groups too large for one task, or False if none."""
    hashes = hot_group_sizes(
        df.dropna(subset=list(keys)), keys, rows_per_task(df.sparkSession)
    )
    return F.xxhash64(*keys).isin(list(hashes)) if hashes else False


def apply_with_skew_split(
    df: DataFrame, is_hot: HotRows, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(df, is_hot)`` so that only hot rows use the more expensive plan."""
    if isinstance(is_hot, bool):
        return transform(df, is_hot)
    return transform(df.filter(~is_hot), False).unionByName(
        transform(df.filter(is_hot), True)
    )
