"""Time series operators for deduplicated bars, which have at most 1,440 rows per symbol and day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, in_session, minute_interval
from quotemill.functions.exact import Ratio
from quotemill.operators.sequences import WindowStep, apply_window_steps
from quotemill.operators.sizes import (
    HotRows,
    is_high_cardinality,
    in_hot_group,
    num_partitions_for,
)
from quotemill.operators.windows import split_into_overlapping_days, within_day
from quotemill.sources.tables import small_splits
from quotemill.storage import materialize


def with_trade_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_date", date_of("ts"))


def intraday_window() -> WindowSpec:
    """Return a window spec partitioned by symbol and ``trade_date`` and ordered by ``ts``."""
    return Window.partitionBy("symbol", "trade_date").orderBy("ts")


def hot_symbol_condition(raw_bars: DataFrame) -> HotRows:
    """Return a predicate for symbols whose deduplicated history may be too large for one task."""
    return is_high_cardinality(raw_bars, "bar_time") and in_hot_group(
        raw_bars, "symbol"
    )


def apply_history_steps(
    bars: DataFrame, steps: Mapping[str, WindowStep], is_hot: HotRows
) -> DataFrame:
    """Add a column for each of ``steps``, computed over each symbol's full history in time order.

    Spark sizes partitions by compressed bytes, and a sorted history compresses very well. The bars
    are therefore materialized and counted, so a larger archive gets more tasks, not larger ones.
    """
    with small_splits(bars.sparkSession):
        materialized = materialize(bars)
    return apply_window_steps(
        materialized,
        ["symbol"],
        ["ts"],
        steps,
        is_hot,
        num_partitions_for(materialized),
    )


def session_bars(bars: DataFrame) -> DataFrame:
    """Filter bars to regular trading hours."""
    return bars.filter(in_session(F.col("ts")))


def minute_returns(bars: DataFrame) -> DataFrame:
    """Compute close-to-close returns for bars whose previous bar is exactly one minute earlier."""
    window_spec = Window.partitionBy("symbol", "day_start").orderBy("ts")
    prev_close = F.lag("close").over(window_spec)
    is_consecutive = F.lag("ts").over(window_spec) + minute_interval(1) == F.col("ts")
    minute_return = Ratio(F.col("close") - F.col("before"), F.col("before"))
    return (
        split_into_overlapping_days(bars, "ts", before=1)
        .withColumn("before", F.when(is_consecutive, prev_close))
        .filter(F.col("before").isNotNull() & within_day("ts"))
        .select(
            "symbol", "day_start", "ts", minute_return.value().alias("minute_return")
        )
    )
