"""Compute ``gains`` and ``losses`` for the relative strength index (RSI).

Within a time window, a symbol's bars are ordered by bar time and then by close, with unparseable
closes first. Closes that share a bar time are therefore non-decreasing and can be pre-aggregated
to their min and max before any shuffle or sort. The sort input is one close range per bar time,
regardless of the number of duplicates.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.clock import minute_interval
from quotemill.functions.exact import from_ticks, to_ticks
from quotemill.functions.indicators import gain, loss, rsi, rsi_signal
from quotemill.operators.sequences import preceding_frame
from quotemill.operators.windows import MINUTES, Windows, filter_windows

# Minimum number of polls a time window needs before its RSI is published.
MIN_POLLS = 10
# Number of closes in the per-bar RSI lookback.
TRAILING_CLOSES = 10

# Maximum number of overlapping windows computed from a single sort.
WINDOWS_PER_BLOCK = 10
# Represents an unparseable close, in ticks. Sorts before every valid price.
INVALID_CLOSE_SENTINEL = -(10**18)


def close_range() -> list[Column]:
    """Return close range aggregates for the parsed bars of one symbol and bar time."""
    return [
        F.min("close").alias("lowest_close"),
        F.max("close").alias("highest_close"),
        F.bool_and(F.col("close").isNotNull()).alias("all_readable"),
    ]


def with_poll_rows(bars: DataFrame, time: str) -> DataFrame:
    """Explode each bar into a row with only ``time`` and ``poll_id``, and a row without the ID.

    Adding ``poll_id`` to the grouping keys then gives symbol sums and polls per minute in one pass.
    """
    exploded = bars.withColumn("is_poll", F.explode(F.array(F.lit(False), F.lit(True))))
    masked_cols = {
        name: F.when(F.col("is_poll") == (name == "poll_id"), F.col(name))
        for name in bars.columns
        if name != time
    }
    return exploded.withColumns(masked_cols).drop("is_poll")


def minute_ranges(bars: DataFrame) -> DataFrame:
    """Aggregate timestamped bars by ``ts`` to a ``close_range`` per symbol plus a row per poll."""
    by_minute = with_poll_rows(bars, "ts").groupBy("symbol", "ts", "poll_id")
    return by_minute.agg(F.count("*").alias("bar_count"), *close_range())


def moves_by_arrival(panes: DataFrame, windows: Windows) -> DataFrame:
    """Aggregate panes to ``gains``, ``losses`` and ``bar_count`` per symbol and arrival window.

    Bars are ordered by the raw ``bar_time`` string.
    """
    return _window_moves(panes, windows, time="pane_start", order="bar_time")


def well_polled_windows(
    bars: DataFrame, windows: Windows, time: str, min_polls: int = MIN_POLLS
) -> DataFrame:
    """Return the ``window_end`` of each window with bars from at least ``min_polls`` polls.

    Keeping only ``min_polls`` IDs per minute is still exact: a minute either meets the threshold
    on its own or retains all of its IDs.
    """
    window_spec = Window.partitionBy("minute_start").orderBy("poll_id")
    capped_polls = (
        MINUTES.counted_from(windows.origin)
        .assign(bars, time, "minute")
        .select("minute_start", "poll_id")
        .distinct()
        .withColumn("place", F.row_number().over(window_spec))
        .filter(F.col("place") <= min_polls)
    )
    return (
        windows.assign(capped_polls, "minute_start")
        .groupBy("window_end")
        .agg(F.size(F.collect_set("poll_id")).alias("poll_count"))
        .filter(F.col("poll_count") >= min_polls)
        .select("window_end")
    )


def eligible_window_moves(ranges: DataFrame, windows: Windows) -> DataFrame:
    """Compute gains and losses from `minute_ranges` for ``ts`` windows with enough polls for RSI."""
    moves = _window_moves(
        ranges.filter("symbol IS NOT NULL"), windows, time="ts", order="ts"
    )
    return filter_windows(
        moves, well_polled_windows(ranges.filter("symbol IS NULL"), windows, "ts")
    )


def with_trailing_rsi(
    bars: DataFrame, in_time: WindowSpec, closes: int = TRAILING_CLOSES
) -> DataFrame:
    """Add ``rsi`` and ``signal`` over a lookback of ``closes`` bars; both are null during warm-up."""
    lookback_frame = in_time.rowsBetween(2 - closes, Window.currentRow)
    has_full_lookback = F.row_number().over(in_time) >= closes
    moves = {
        "gains": F.when(
            has_full_lookback, F.sum(gain(F.col("change"))).over(lookback_frame)
        ),
        "losses": F.when(
            has_full_lookback, F.sum(loss(F.col("change"))).over(lookback_frame)
        ),
    }
    return (
        bars.withColumn("change", F.col("close") - F.lag("close").over(in_time))
        .withColumns(moves)
        .withColumns({"rsi": rsi().value(), "signal": rsi_signal()})
        .drop("change", *moves)
    )


def _window_moves(
    ranges: DataFrame, windows: Windows, time: str, order: str
) -> DataFrame:
    """Sum the gains and losses between consecutive closes within each window.

    Exploding each close into its ten windows would sort ten times as many rows. Instead,
    consecutive windows are grouped into a block that is sorted once, with one column per window.
    """
    num_windows = min(ceil(windows.length / windows.step), WINDOWS_PER_BLOCK)
    offsets = range(0, num_windows * windows.step, windows.step)
    blocks = Windows(
        offsets[-1] + windows.length, num_windows * windows.step, windows.origin
    )
    frame = preceding_frame(
        Window.partitionBy("symbol", "block_start").orderBy(order, "close")
    )

    prev_closes, agg_exprs = {}, []
    for offset in offsets:
        in_window = f"minute >= {offset} AND minute < {offset + windows.length}"
        prev_col = f"previous_{offset}"
        prev_closes[prev_col] = F.last(
            F.expr(f"IF({in_window}, close, NULL)"), True
        ).over(frame)
        both_valid = f"least(close, {prev_col}) > {INVALID_CLOSE_SENTINEL}"
        change = F.expr(f"IF({in_window} AND {both_valid}, close - {prev_col}, 0)")
        agg_exprs.append(
            F.struct(
                F.lit(offset).alias("offset"),
                F.sum(F.expr(f"IF({in_window}, bar_count, 0)")).alias("bar_count"),
                F.sum(gain(change)).alias("gains"),
                F.sum(loss(change)).alias("losses"),
            )
        )

    start = F.col("block_start") + minute_interval(F.col("offset"))
    return (
        blocks.assign(_turning_points(ranges), time, "block")
        .withColumn("minute", F.expr(f"CAST({time} - block_start AS bigint) DIV 60"))
        .withColumns(prev_closes)
        .groupBy("symbol", "block_start")
        .agg(F.array(*agg_exprs).alias("windows"))
        .select("symbol", "block_start", F.inline_outer("windows"))
        .filter("bar_count > 0")
        .select(
            start.alias("window_start"),
            (start + minute_interval(windows.length)).alias("window_end"),
            "symbol",
            "bar_count",
            *[from_ticks(F.col(name)).alias(name) for name in ("gains", "losses")],
        )
    )


def _turning_points(ranges: DataFrame) -> DataFrame:
    """Unpivot each ``close_range`` into one to three closes; the first carries the bar count."""
    bounds = {
        "low": to_ticks(F.col("lowest_close")),
        "high": to_ticks(F.col("highest_close")),
    }
    stack_expr = f"""
        stack(3,
            IF(all_readable, low, {INVALID_CLOSE_SENTINEL}), bars,
            IF(all_readable, NULL, low), 0L,
            IF(high > low, high, NULL), 0L
        ) AS (close, bar_count)
    """
    with_bounds = ranges.withColumns(bounds).withColumnRenamed("bar_count", "bars")
    return with_bounds.selectExpr("*", stack_expr).filter("close IS NOT NULL")
