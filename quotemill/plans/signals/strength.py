"""Bar-level gains, losses and relative strength index (RSI)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.indicators import as_doubles, gain, loss
from quotemill.operators.decay import decayed_sums
from quotemill.operators.sequences import (
    apply_window_steps,
    position,
    lag_step,
    cumulative_frame,
)
from quotemill.operators.series import (
    hot_symbol_condition,
    apply_history_steps,
    intraday_window,
    with_trade_date,
)
from quotemill.operators.sizes import in_hot_group
from quotemill.operators.strength import with_trailing_rsi
from quotemill.sources.bars import (
    BAR_KEY,
    get_timestamped_bars,
    get_final_bars,
    read_final_bars,
)
from quotemill.sources.tables import read_archive


def bar_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's archived bars chronologically and add bar-to-bar gains and losses."""
    return compute_gains_and_losses(read_archive(spark, data_dir))


def compute_gains_and_losses(raw: DataFrame) -> DataFrame:
    """Compute the gain and loss of every timestamped delivery, ordered by ``ts`` and then close.

    Both are 0 if the current or previous close could not be parsed.
    """
    bars = get_timestamped_bars(raw).select(*BAR_KEY, "close")
    steps = {"rn": position(), "prev_close": lag_step("close")}
    change = F.col("close") - F.col("prev_close")
    return (
        apply_window_steps(
            bars, ["symbol"], ["ts", "close"], steps, in_hot_group(raw, "symbol")
        )
        .withColumns({"gain": gain(change), "loss": loss(change)})
        .select(
            "symbol", "rn", "ts", *as_doubles("close", "prev_close", "gain", "loss")
        )
    )


def rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label final bars overbought, oversold or neutral by the RSI of the day's last ten closes."""
    signals = compute_daily_rsi(read_final_bars(spark, data_dir)).filter(
        "signal IS NOT NULL"
    )
    return signals.select(*BAR_KEY, *as_doubles("close"), "rsi", "signal")


def compute_daily_rsi(bars: DataFrame) -> DataFrame:
    """Add ``rsi`` and ``signal`` to final bars; both reset to null on each new trade date."""
    return with_trailing_rsi(with_trade_date(bars), intraday_window())


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's runs of overbought or oversold bars, with length and extreme RSI."""
    return find_rsi_episodes(read_final_bars(spark, data_dir))


def find_rsi_episodes(bars: DataFrame) -> DataFrame:
    """Group consecutive overbought or oversold bars into episodes.

    An episode ends when the signal or trade date changes, but not at a missing minute.
    """
    signal = F.col("signal")
    signal_changed = ~signal.eqNullSafe(F.lag(signal).over(intraday_window()))
    extreme_rsi = F.when(signal == "overbought", F.max("rsi")).otherwise(F.min("rsi"))
    return (
        compute_daily_rsi(bars)
        .withColumn("turned", signal_changed)
        .withColumn(
            "episode", F.count_if("turned").over(cumulative_frame(intraday_window()))
        )
        .filter(signal != "neutral")
        .groupBy("symbol", "trade_date", "episode", "signal")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("bar_count"),
            extreme_rsi.alias("extreme_rsi"),
            (F.max_by("close", "ts") - F.min_by("close", "ts")).alias("price_change"),
        )
        .select(
            "symbol",
            "start_ts",
            "end_ts",
            "signal",
            "bar_count",
            "extreme_rsi",
            *as_doubles("price_change"),
        )
    )


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's RSI, as used by charting tools, over each symbol's full history."""
    return compute_wilder_rsi(read_archive(spark, data_dir))


def compute_wilder_rsi(raw: DataFrame, period: int = 10) -> DataFrame:
    """Compute RSI by applying Wilder's smoothing to the final bars' gains and losses.

    The averages are seeded with the simple means of the first ``period`` changes. Each later change
    has a weight of ``1 / period``, and the previous average has the remaining weight.
    """
    bars = get_final_bars(raw).select(*BAR_KEY, "close")
    steps = {"bar_no": position(), "before": lag_step("close")}
    numbered_bars = apply_history_steps(bars, steps, hot_symbol_condition(raw))

    decay_factor = (period - 1) / period
    first_rsi_bar = period + 1
    # Offset the decay of the warm-up changes so that they have equal weight in the initial mean.
    warmup_decay = F.pow(
        decay_factor, F.greatest(first_rsi_bar - F.col("bar_no"), F.lit(0))
    )
    weighted_change = (
        (F.col("close") - F.col("before")).cast("double") / period / warmup_decay
    )
    contributions = numbered_bars.select(
        *BAR_KEY,
        "bar_no",
        gain(weighted_change).alias("avg_gain"),
        loss(weighted_change).alias("avg_loss"),
    )
    return (
        decayed_sums(
            contributions, "symbol", "bar_no", ["avg_gain", "avg_loss"], decay_factor
        )
        .filter(F.col("bar_no") >= first_rsi_bar)
        .selectExpr(
            *BAR_KEY,
            "avg_gain",
            "avg_loss",
            "IF(avg_gain = 0, 0, 100 * (avg_gain / (avg_gain + avg_loss))) AS rsi",
        )
    )
