"""SMA, profit, RSI and volume analyses over the full archive, windowed by event time.

As in the live reports, bars are not deduplicated and unparseable numbers are skipped. The
underlying transforms accept any timestamped bars: pass final bars to count each minute once.
Rankings check symbol cardinality first; pass ``sized_by`` if it is cheaper to scan than ``bars``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.exact import Ratio, count_sort_key
from quotemill.functions.indicators import (
    mean_close,
    profit,
    profit_values,
    rsi,
    rsi_signal,
)
from quotemill.operators.ranking import best_symbol, rank_symbols, select_rank_columns
from quotemill.operators.sizes import is_high_cardinality
from quotemill.operators.strength import minute_ranges, eligible_window_moves
from quotemill.operators.windows import (
    TEN_MINUTES,
    TEN_MINUTES_EVERY_FIVE,
    TEN_MINUTES_EVERY_ONE,
    WINDOW,
    Windows,
    window_totals,
)
from quotemill.sources.bars import get_timestamped_bars
from quotemill.sources.tables import read_archive
from quotemill.storage import materialize


def sma_by_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by average close over 10-minute windows sliding every 5 minutes."""
    raw = read_archive(spark, data_dir)
    return rank_averages(get_timestamped_bars(raw), sized_by=raw)


def rank_averages(
    bars: DataFrame,
    windows: Windows = TEN_MINUTES_EVERY_FIVE,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    metrics = {
        "bar_count": F.col("bar_count"),
        "avg_closing_price": mean_close().value(),
    }
    return _rank_within_windows(
        window_totals(bars, windows), mean_close().sort_key(), metrics, sized_by or bars
    )


def profit_by_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by average close minus average open over windows sliding every 5 minutes."""
    raw = read_archive(spark, data_dir)
    return rank_profits(get_timestamped_bars(raw), sized_by=raw)


def rank_profits(
    bars: DataFrame,
    windows: Windows = TEN_MINUTES_EVERY_FIVE,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    totals = window_totals(bars, windows)
    return _rank_within_windows(
        totals, profit().sort_key(), profit_values(), sized_by or bars
    )


def most_profitable_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol with the highest average close minus average open in each window."""
    return get_most_profitable(get_timestamped_bars(read_archive(spark, data_dir)))


def get_most_profitable(
    bars: DataFrame, windows: Windows = TEN_MINUTES_EVERY_FIVE
) -> DataFrame:
    metrics = profit_values()
    return (
        window_totals(bars, windows)
        .withColumns({**metrics, "sort_key": profit().sort_key()})
        .groupBy(*WINDOW)
        .agg(
            best_symbol(F.col("sort_key"), *metrics).alias("best"),
            F.count("*").alias("symbol_count"),
        )
        .select(
            *WINDOW,
            "best.symbol",
            *[f"best.{name}" for name in metrics],
            "symbol_count",
        )
    )


def rsi_by_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by RSI over 10-minute windows sliding every minute."""
    return rank_strengths(get_timestamped_bars(read_archive(spark, data_dir)))


def rank_strengths(
    bars: DataFrame, windows: Windows = TEN_MINUTES_EVERY_ONE
) -> DataFrame:
    """Rank symbols by RSI, excluding windows with too few distinct ``poll_id`` values.

    A window's first bar has no price change and counts as 0 in the averages. Scans ``bars`` once.
    """
    metrics = {
        "avg_gain": Ratio(F.col("gains"), F.col("bar_count")).value(),
        "avg_loss": Ratio(F.col("losses"), F.col("bar_count")).value(),
        "rsi": rsi().value(),
    }
    ranges = materialize(minute_ranges(bars))
    return _rank_within_windows(
        eligible_window_moves(ranges, windows), rsi().sort_key(), metrics, ranges
    )


def rsi_window_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol as overbought, oversold or neutral in each historical window."""
    ranges = materialize(
        minute_ranges(get_timestamped_bars(read_archive(spark, data_dir)))
    )
    return eligible_window_moves(ranges, TEN_MINUTES_EVERY_ONE).select(
        *WINDOW, "symbol", rsi().value().alias("rsi"), rsi_signal().alias("signal")
    )


def volume_by_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by traded volume over 10-minute tumbling windows."""
    raw = read_archive(spark, data_dir)
    return rank_volumes(get_timestamped_bars(raw), sized_by=raw)


def rank_volumes(
    bars: DataFrame, windows: Windows = TEN_MINUTES, sized_by: DataFrame | None = None
) -> DataFrame:
    volume = F.col("total_volume")
    totals = window_totals(bars, windows)
    return _rank_within_windows(
        totals, count_sort_key(volume), {"total_volume": volume}, sized_by or bars
    )


def stock_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most traded symbol, the runner-up and the total volume per 10-minute window."""
    return get_most_traded(get_timestamped_bars(read_archive(spark, data_dir)))


def get_most_traded(bars: DataFrame, windows: Windows = TEN_MINUTES) -> DataFrame:
    """Return each window's top two symbols by volume; tasks shuffle only their local top two."""
    volumes = window_totals(bars, windows)
    by_volume = Window.partitionBy(*WINDOW).orderBy(
        F.desc_nulls_last("total_volume"), "symbol"
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    top_two = (
        volumes.withColumn("place", F.row_number().over(by_volume))
        .filter("place <= 2")
        .groupBy(*WINDOW)
        .agg(
            value_at_rank(1, "symbol").alias("symbol"),
            value_at_rank(1, "total_volume").alias("total_volume"),
            value_at_rank(2, "symbol").alias("runner_up"),
            value_at_rank(2, "total_volume").alias("runner_up_volume"),
        )
    )
    market_totals = volumes.groupBy(*WINDOW).agg(
        F.sum("total_volume").alias("window_volume")
    )
    return top_two.join(market_totals, list(WINDOW))


def _rank_within_windows(
    df: DataFrame, sort_key: Column, metrics: dict[str, Column], sized_by: DataFrame
) -> DataFrame:
    ranked = rank_symbols(
        select_rank_columns(df, sort_key, metrics),
        is_high_cardinality(sized_by, "symbol"),
    )
    return ranked.select(*WINDOW, "symbol", *metrics, "rank")
