"""Time windows and the per-window aggregates used to derive averages, profit and volume."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.clock import (
    EPOCH,
    MINUTES_PER_DAY,
    date_of,
    minute_interval,
    timestamp_ntz_lit,
)

WINDOW = ("window_start", "window_end")
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"

SUM_TYPE = "decimal(28,4)"
TOTALS = {
    "bar_count": "bigint",
    "close_sum": SUM_TYPE,
    "close_count": "bigint",
    "open_sum": SUM_TYPE,
    "open_count": "bigint",
    "total_volume": "bigint",
}


@dataclass(frozen=True)
class Windows:
    """Time windows of ``length`` minutes that slide by ``step`` minutes, aligned to ``origin``.

    The start is inclusive and the end is exclusive. With the default origin, windows align to
    clock boundaries if the step divides a day evenly.
    """

    length: int
    step: int
    origin: datetime = EPOCH

    def __post_init__(self) -> None:
        if not 0 < self.step <= self.length:
            raise ValueError(
                f"the step must be positive and not exceed the length: {self}"
            )

    def counted_from(self, origin: datetime) -> "Windows":
        return replace(self, origin=origin)

    def start_at(self, time: str) -> Column:
        """Return a predicate that is true when ``time`` is the start of a window."""
        elapsed = F.col(time) - timestamp_ntz_lit(self.origin)
        whole_steps = F.call_function("div", elapsed, minute_interval(self.step))
        return elapsed == minute_interval(self.step) * whole_steps

    def spans(self, time: str) -> Column:
        """Return the equivalent Spark ``window`` expression on ``time``."""
        offset = (
            (self.origin - EPOCH)
            % timedelta(minutes=self.step)
            // timedelta(microseconds=1)
        )
        return F.window(
            time,
            f"{self.length} minutes",
            f"{self.step} minutes",
            f"{offset} microseconds",
        )

    def assign(self, df: DataFrame, time: str, prefix: str = "window") -> DataFrame:
        """Emit a row per window containing ``time``, with ``<prefix>_start`` and ``<prefix>_end``."""
        bounds = {
            f"{prefix}_start": F.col("span.start"),
            f"{prefix}_end": F.col("span.end"),
        }
        return df.withColumn("span", self.spans(time)).withColumns(bounds).drop("span")


MINUTES = Windows(1, 1)
HOURS = Windows(60, 60)
TEN_MINUTES = Windows(10, 10)
TEN_MINUTES_EVERY_FIVE = Windows(10, 5)
TEN_MINUTES_EVERY_ONE = Windows(10, 1)


def totals(sum_type: str = SUM_TYPE) -> list[Column]:
    """Return aggregates over parsed bars. Spark prunes unused ones and skips parsing their inputs."""
    return [
        F.count("*").alias("bar_count"),
        F.sum("close").cast(sum_type).alias("close_sum"),
        F.count("close").alias("close_count"),
        F.sum("open").cast(sum_type).alias("open_sum"),
        F.count("open").alias("open_count"),
        F.sum("volume").alias("total_volume"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregates that roll up ``totals`` rows to a longer period."""
    return [F.sum(name).cast(dtype).alias(name) for name, dtype in TOTALS.items()]


def window_totals(bars: DataFrame, windows: Windows, time: str = "ts") -> DataFrame:
    """Compute ``totals`` per window and symbol, with partial aggregation before the shuffle."""
    return windows.assign(bars, time).groupBy(*WINDOW, "symbol").agg(*totals())


def filter_windows(df: DataFrame, window_ends: DataFrame) -> DataFrame:
    """Filter aggregated rows to the windows in ``window_ends``, which is unique on ``window_end``.

    The inner join is deliberate: Spark would push a semi join below the aggregation and shuffle
    the unaggregated rows by window. A downstream ranking reuses the join's shuffle.
    """
    return df.join(window_ends.hint("shuffle_hash"), "window_end")


def bar_rollup_aggregates(order_col: str) -> list[Column]:
    """Return aggregates that roll up bars, ordered by ``order_col``, into one OHLCV bar."""
    return [
        F.min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_col).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def day_to_date_window() -> WindowSpec:
    """Return a day-to-date frame on ``window_start``. Expects one row per time window."""
    window_spec = Window.partitionBy(date_of("window_start")).orderBy("window_start")
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_next_window(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` from the symbol's row for the window that starts when this one ends.

    ``df`` has one row per symbol and window, so hot symbols do not cause skew.
    """
    window_spec = Window.partitionBy("symbol").orderBy("window_end")
    is_consecutive = F.lead("window_start").over(window_spec) == F.col("window_end")
    return df.withColumns(
        {
            f"next_{name}": F.when(is_consecutive, F.lead(name).over(window_spec))
            for name in columns
        }
    )


def split_into_overlapping_days(
    df: DataFrame, time: str, before: int = 0, after: int = 0
) -> DataFrame:
    """Bucket rows by day, padding each day with ``before``/``after`` minutes of overlap.

    Operations with a bounded lookback or lookahead can then partition by symbol and ``day_start``
    instead of by symbol alone. Use ``within_day`` to exclude the duplicated overlap rows.
    """
    days = Windows(
        before + MINUTES_PER_DAY + after,
        MINUTES_PER_DAY,
        EPOCH - timedelta(minutes=before),
    )
    bucketed = days.assign(df, time, "day").drop("day_end")
    return bucketed.withColumn(
        "day_start", F.col("day_start") + minute_interval(before)
    )


def within_day(time: str) -> Column:
    start = F.col("day_start")
    return (F.col(time) >= start) & (
        F.col(time) < start + minute_interval(MINUTES_PER_DAY)
    )
