"""Resampling and rollups of the cleaned minute bars."""

from collections.abc import Sequence
from datetime import date
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import MINUTES_PER_DAY, minute_of_day, minute_interval
from quotemill.functions.exact import Ratio
from quotemill.functions.indicators import as_doubles
from quotemill.functions.readings import PRICE_TYPE
from quotemill.operators.series import session_bars, intraday_window, with_trade_date
from quotemill.operators.windows import Windows, bar_rollup_aggregates
from quotemill.sources.bars import PRICES, get_final_bars, read_final_bars
from quotemill.sources.tables import read_archive
from quotemill.storage import Table, resolve_output_folder


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to 5-, 10- and 60-minute bars for charts and lower-frequency analyses."""
    return resample(read_final_bars(spark, data_dir))


def resample(bars: DataFrame, lengths: Sequence[int] = (5, 10, 60)) -> DataFrame:
    """Aggregate final bars into periods of each length, aligned to midnight.

    Bars are pre-aggregated at a common divisor of the lengths, so minute bars are shuffled once.
    """
    base_minutes = gcd(*lengths, MINUTES_PER_DAY)
    base_bars = (
        Windows(base_minutes, base_minutes)
        .assign(bars, "ts")
        .groupBy("symbol", "window_start")
        .agg(*bar_rollup_aggregates("ts"), F.count("*").alias("bar_count"))
    )
    start = F.col("window_start")
    return (
        base_bars.withColumn("bar_minutes", F.explode(F.lit(list(lengths))))
        .withColumn(
            "period_start",
            start - minute_interval(minute_of_day(start) % F.col("bar_minutes")),
        )
        .groupBy("bar_minutes", "symbol", "period_start")
        .agg(
            *bar_rollup_aggregates("window_start"),
            F.sum("bar_count").alias("bar_count"),
        )
        .select(
            "bar_minutes",
            "symbol",
            "period_start",
            *as_doubles(*PRICES),
            "volume",
            "bar_count",
        )
    )


def daily_session_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the end-of-day table with each symbol's session OHLCV, VWAP and daily return.

    If ``day`` is given, only that date's bars are read and only its partition is overwritten.
    Previous closes then come from the table itself, and returns for later dates are not recomputed.
    """
    summary = Table(
        spark,
        resolve_output_folder(spark, "daily-sessions", output_dir),
        "symbol string, trade_date date, open double, high double, low double, close double, "
        "volume bigint, bar_count bigint, vwap double, prev_close double, day_return double",
        partition_by=["trade_date"],
        sort_by=["symbol"],
    )
    if day:
        raw_day_bars = read_archive(spark, data_dir).filter(
            F.col("bar_time").startswith(day.isoformat())
        )
        prior_sessions = summary.read().filter(F.col("trade_date") < day)
        prior_closes = prior_sessions.select(
            "symbol", "trade_date", F.col("close").cast(PRICE_TYPE)
        )
        sessions = aggregate_sessions(get_final_bars(raw_day_bars)).unionByName(
            prior_closes, allowMissingColumns=True
        )
        day_summary = with_daily_returns(sessions).filter(F.col("trade_date") == day)
        summary.rebuild(day_summary, trade_date=[day])
    else:
        sessions = aggregate_sessions(read_final_bars(spark, data_dir))
        summary.rebuild(with_daily_returns(sessions))
    return summary.read()


def aggregate_sessions(bars: DataFrame) -> DataFrame:
    """Aggregate final bars into one row per symbol and regular session, including ``turnover``."""
    return (
        with_trade_date(session_bars(bars))
        .groupBy("symbol", "trade_date")
        .agg(
            *bar_rollup_aggregates("ts"),
            F.count("*").alias("bar_count"),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
    )


def with_daily_returns(sessions: DataFrame) -> DataFrame:
    """Build end-of-day rows, with returns relative to the previous session regardless of its age."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    return sessions.withColumn("prev_close", F.lag(close).over(date_window)).select(
        "symbol",
        "trade_date",
        *as_doubles(*PRICES),
        "volume",
        "bar_count",
        Ratio(F.col("turnover"), F.col("volume")).value().alias("vwap"),
        *as_doubles("prev_close"),
        Ratio(close - prev_close, prev_close).value().alias("day_return"),
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's intraday volume distribution as a baseline for 10-minute totals."""
    return compute_volume_profile(read_final_bars(spark, data_dir))


def compute_volume_profile(bars: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Compute each time slot's mean volume and its share of the daily total.

    The mean includes only the days that have a bar in that slot.
    """
    daily_slot_volumes = (
        Windows(slot_minutes, slot_minutes)
        .assign(session_bars(bars), "ts")
        .groupBy("symbol", "window_start")
        .agg(F.sum("volume").alias("volume"))
    )
    slot = F.format_string(
        "%02d:%02d", F.hour("window_start"), F.minute("window_start")
    )
    daily_total = F.sum("avg_volume").over(Window.partitionBy("symbol"))
    return (
        daily_slot_volumes.groupBy("symbol", slot.alias("slot"))
        .agg(F.count("*").alias("day_count"), F.sum("volume").alias("total_volume"))
        .withColumn("avg_volume", F.col("total_volume") / F.col("day_count"))
        .withColumn("volume_share", F.try_divide("avg_volume", daily_total))
    )


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short gaps in each minute series and add a time-weighted moving average."""
    return forward_fill(read_final_bars(spark, data_dir))


def forward_fill(bars: DataFrame, max_age: int = 9, sma_minutes: int = 10) -> DataFrame:
    """Forward-fill each close for up to ``max_age`` minutes, but not past the day's last bar.

    Filled rows have zero volume. ``sma`` is the mean close over the rows in the last
    ``sma_minutes`` minutes.
    """
    minute = F.col("minute")
    age = F.col("age_minutes")
    gap_minutes = F.coalesce(
        F.lead(minute).over(intraday_window()) - minute - 1, F.lit(0)
    )
    sma_window = (
        Window.partitionBy("symbol", "trade_date")
        .orderBy("minute")
        .rangeBetween(1 - sma_minutes, Window.currentRow)
    )
    return (
        with_trade_date(bars)
        .withColumn("minute", minute_of_day(F.col("ts")))
        .withColumn("filled", F.least(gap_minutes, F.lit(max_age)))
        .withColumn("age_minutes", F.explode(F.sequence(F.lit(0), "filled")))
        .withColumn("minute", minute + age)
        .select(
            "symbol",
            (F.col("ts") + minute_interval(age)).alias("ts"),
            *as_doubles("close"),
            F.when(age == 0, F.col("volume")).otherwise(0).alias("volume"),
            age,
            Ratio(F.sum("close").over(sma_window), F.count("*").over(sma_window))
            .value()
            .alias("sma"),
        )
    )
