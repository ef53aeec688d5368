"""Backtest trading signals against historical bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import epoch_minute
from quotemill.functions.exact import Ratio, count_sort_key
from quotemill.functions.indicators import as_doubles
from quotemill.functions.readings import PRICE_TYPE
from quotemill.operators.ranking import best_symbol
from quotemill.operators.series import intraday_window, with_trade_date
from quotemill.operators.strength import with_trailing_rsi
from quotemill.operators.windows import (
    TEN_MINUTES,
    WINDOW,
    day_to_date_window,
    bar_rollup_aggregates,
    split_into_overlapping_days,
    with_next_window,
    within_day,
)
from quotemill.plans.signals.strength import compute_daily_rsi
from quotemill.sources.bars import read_final_bars

_ENTRY_FIELDS = f"entry_ts:timestamp_ntz,entry_price:{PRICE_TYPE}"
_EXIT_FIELDS = f"exit_ts:timestamp_ntz,exit_price:{PRICE_TYPE},exit_reason:string"
ACCOUNT_TYPE = (
    f"struct<{_ENTRY_FIELDS},trades:array<struct<{_ENTRY_FIELDS},{_EXIT_FIELDS}>>>"
)


def rsi_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns 1, 5 and 10 minutes after overbought, oversold and neutral signals."""
    return compute_forward_returns(read_final_bars(spark, data_dir))


def compute_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Aggregate forward returns by trade date, RSI signal and horizon.

    A signal is included only if a bar exists exactly one horizon later, even across midnight.
    """
    day_window = Window.partitionBy("symbol", "day_start").orderBy("minute")
    forward_closes = [
        F.struct(
            F.lit(horizon).alias("horizon_minutes"),
            F.max("close")
            .over(day_window.rangeBetween(horizon, horizon))
            .alias("later_close"),
        )
        for horizon in horizons
    ]
    bars_by_day = split_into_overlapping_days(bars, "ts", after=max(horizons))
    change = F.col("later_close") - F.col("close")
    return (
        with_trailing_rsi(
            bars_by_day.withColumn("minute", epoch_minute(F.col("ts"))), day_window
        )
        .withColumn("outcomes", F.array(*forward_closes))
        .filter(within_day("ts") & F.col("signal").isNotNull())
        .transform(with_trade_date)
        .select("trade_date", "signal", "close", F.inline("outcomes"))
        .filter("later_close IS NOT NULL")
        .groupBy("trade_date", "signal", "horizon_minutes")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(change > 0).alias("up_count"),
            F.count_if(change < 0).alias("down_count"),
            F.avg(Ratio(change, F.col("close")).value()).alias("mean_return"),
        )
    )


def rsi_strategy_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying when oversold and selling at a stop-loss, when overbought or at day end."""
    return backtest_rsi_strategy(read_final_bars(spark, data_dir))


def backtest_rsi_strategy(bars: DataFrame, stop_percent: int = 99) -> DataFrame:
    """Return one row per single-share trade, with a stop-loss at ``stop_percent`` of entry price.

    Each entry depends on the previous exit, so the bars for each symbol and day (at most 1,440)
    are folded in timestamp order.
    """

    def update_account(account: Column, bar: Column) -> Column:
        entry_ts, entry_price, trades = (
            account[field] for field in ("entry_ts", "entry_price", "trades")
        )
        exit_reason = (
            F.when(bar["close"] * 100 <= entry_price * stop_percent, "stop")
            .when(bar["signal"] == "overbought", "overbought")
            .when(bar["is_last"], "day_end")
        )
        closed_trade = F.struct(
            entry_ts.alias("entry_ts"),
            entry_price.alias("entry_price"),
            bar["ts"].alias("exit_ts"),
            bar["close"].alias("exit_price"),
            exit_reason.alias("exit_reason"),
        )
        should_exit = entry_ts.isNotNull() & exit_reason.isNotNull()
        should_enter = (
            entry_ts.isNull() & (bar["signal"] == "oversold") & ~bar["is_last"]
        )
        return (
            F.when(
                should_exit,
                _account_struct(None, None, F.array_append(trades, closed_trade)),
            )
            .when(should_enter, _account_struct(bar["ts"], bar["close"], trades))
            .otherwise(account)
        )

    sorted_bars = F.sort_array(
        F.collect_list(F.struct("ts", "close", "signal", "is_last"))
    )
    return (
        compute_daily_rsi(bars)
        .withColumn("is_last", F.lead("ts").over(intraday_window()).isNull())
        .filter("signal IS NOT NULL")
        .groupBy("symbol", "trade_date")
        .agg(sorted_bars.alias("day"))
        .select(
            "symbol",
            F.inline(
                F.aggregate("day", _account_struct(None, None, []), update_account)[
                    "trades"
                ]
            ),
        )
        .withColumn("profit", F.col("exit_price") - F.col("entry_price"))
        .withColumns(
            {
                name: F.col(name).cast("double")
                for name in ("entry_price", "exit_price", "profit")
            }
        )
    )


def _account_struct(
    entry_ts: Column | None, entry_price: Column | None, trades: Column | list
) -> Column:
    """Build the account state: the open position, if any, and the day's closed trades."""
    return F.struct(F.lit(entry_ts), F.lit(entry_price), F.lit(trades)).cast(
        ACCOUNT_TYPE
    )


def volume_pick_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying each window's most traded stock and holding it through the next window."""
    return backtest_most_traded_strategy(read_final_bars(spark, data_dir))


def backtest_most_traded_strategy(bars: DataFrame) -> DataFrame:
    """Return each window's most traded symbol and the profit from holding it for the next window.

    A pick with no bars in the next window has null prices and adds nothing to the day's profit.
    """
    resampled_bars = (
        TEN_MINUTES.assign(bars, "ts")
        .groupBy(*WINDOW, "symbol")
        .agg(*bar_rollup_aggregates("ts"))
    )
    most_traded = best_symbol(
        count_sort_key(F.col("volume")),
        F.col("volume").alias("total_volume"),
        F.col("next_open").alias("entry_price"),
        F.col("next_close").alias("exit_price"),
    )
    return (
        with_next_window(resampled_bars, ["open", "close"])
        .groupBy(*WINDOW)
        .agg(most_traded.alias("pick"))
        .select(*WINDOW, "pick.*")
        .withColumn("profit", F.col("exit_price") - F.col("entry_price"))
        .withColumn(
            "running_profit",
            F.coalesce(F.sum("profit").over(day_to_date_window()), F.lit(0)),
        )
        .select(
            *WINDOW,
            "symbol",
            "total_volume",
            *as_doubles("entry_price", "exit_price", "profit", "running_profit"),
        )
    )
