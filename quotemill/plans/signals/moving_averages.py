"""Bar-level moving averages and the buy and sell signals derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import epoch_minute
from quotemill.functions.exact import Ratio
from quotemill.functions.indicators import as_doubles
from quotemill.operators.decay import decayed_sums
from quotemill.operators.sequences import lag_step, cumulative_frame
from quotemill.operators.series import (
    hot_symbol_condition,
    apply_history_steps,
    intraday_window,
    with_trade_date,
)
from quotemill.sources.bars import BAR_KEY, get_final_bars, read_final_bars
from quotemill.sources.tables import read_archive


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal 'buy' when the close crosses above its 10-bar SMA and 'sell' when it crosses below."""
    return find_crossovers(read_final_bars(spark, data_dir))


def find_crossovers(bars: DataFrame, length: int = 10) -> DataFrame:
    """Find SMA crossovers within each trade date, ignoring closes that equal the SMA."""
    sma = Ratio(F.col("recent_sum"), F.lit(length))
    diff_sign = (Ratio(F.col("close"), F.lit(1)) - sma).sign()
    return (
        _with_running_sum(bars)
        .withColumn("recent_sum", _rolling_close_sum(length))
        .withColumn("signal", F.when(diff_sign > 0, "buy").when(diff_sign < 0, "sell"))
        .filter("signal IS NOT NULL")
        .withColumn("before", F.lag("signal").over(intraday_window()))
        .filter("signal <> before")
        .select(*BAR_KEY, "signal", *as_doubles("close"), sma.value().alias("sma"))
    )


def sma_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SMA lengths per symbol by the profit from holding while the close exceeds the SMA."""
    return sweep_sma_lengths(read_final_bars(spark, data_dir))


def sweep_sma_lengths(
    bars: DataFrame, lengths: Sequence[int] = (5, 10, 20, 30)
) -> DataFrame:
    """Backtest holding one share from each close above the SMA until the next close that day.

    All lengths are evaluated in one pass; rows are exploded only after aggregating by symbol.
    """
    close = F.col("close")
    next_close_change = F.lead(close).over(intraday_window()) - close
    profit_columns = {
        f"earned_{n}": F.when(close * n > _rolling_close_sum(n), next_close_change)
        for n in lengths
    }
    result_structs = [
        F.struct(
            F.lit(n).alias("sma_length"),
            F.count(f"earned_{n}").alias("bars_held"),
            F.coalesce(F.sum(f"earned_{n}"), F.lit(0)).alias("total_profit"),
        )
        for n in lengths
    ]
    profit_window = Window.partitionBy("symbol").orderBy(
        F.desc("total_profit"), "sma_length"
    )
    return (
        _with_running_sum(bars)
        .withColumns(profit_columns)
        .groupBy("symbol")
        .agg(F.array(*result_structs).alias("results"))
        .select("symbol", F.inline("results"))
        .withColumn("is_best", F.row_number().over(profit_window) == 1)
        .select(
            "symbol", "sma_length", "bars_held", *as_doubles("total_profit"), "is_best"
        )
    )


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a full-history EMA of closes that decays by elapsed minutes, including gaps."""
    return compute_ema(read_archive(spark, data_dir))


def compute_ema(raw: DataFrame, period: int = 10) -> DataFrame:
    """Compute a time-decayed EMA, equal to the standard ``period``-minute EMA on gapless final bars.

    Smoothing is applied to the difference between the close and the EMA: each price change adds to
    that difference and then decays. This keeps the EMA of a constant price exact.
    """
    bars = get_final_bars(raw).select(
        *BAR_KEY, "close", epoch_minute(F.col("ts")).alias("minute")
    )
    steps = {"close_before": lag_step("close"), "minute_before": lag_step("minute")}
    lagged_bars = apply_history_steps(bars, steps, hot_symbol_condition(raw))

    decay_factor = (period - 1) / (period + 1)
    change = F.expr("close - close_before") * F.pow(
        decay_factor, F.expr("minute - minute_before")
    )
    changes = lagged_bars.select(
        *BAR_KEY,
        "minute",
        *as_doubles("close"),
        F.coalesce(change, F.lit(0)).alias("distance"),
    )
    smoothed = decayed_sums(changes, "symbol", "minute", ["distance"], decay_factor)
    return smoothed.selectExpr(*BAR_KEY, "close", "close - distance AS ema")


def _with_running_sum(bars: DataFrame) -> DataFrame:
    running_sum = F.sum("close").over(cumulative_frame(intraday_window()))
    return with_trade_date(bars).withColumn("running_sum", running_sum)


def _rolling_close_sum(length: int) -> Column:
    """Sum the day's last ``length`` closes in O(1) per row, or return null if there are fewer."""
    lagged_sum = F.lag("running_sum", length, 0).over(intraday_window())
    return F.when(
        F.row_number().over(intraday_window()) >= length,
        F.col("running_sum") - lagged_sum,
    )
