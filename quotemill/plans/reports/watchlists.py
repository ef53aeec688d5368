"""Compute stock picks for all watchlists in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.exact import count_sort_key
from quotemill.functions.indicators import profit
from quotemill.operators.joins import salted_join
from quotemill.operators.ranking import best_symbol
from quotemill.operators.windows import TEN_MINUTES, WINDOW, Windows, window_totals
from quotemill.sources.bars import read_final_bars
from quotemill.sources.tables import read_watchlists

# Estimated join fan-out (about a month of 10-minute windows). Only affects salting of hot symbols.
WINDOWS_PER_SYMBOL = 1000


def watchlist_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable and most traded symbols per watchlist and 10-minute window."""
    return pick_per_watchlist(
        read_final_bars(spark, data_dir), read_watchlists(spark, data_dir)
    )


def pick_per_watchlist(
    bars: DataFrame, watchlists: DataFrame, windows: Windows = TEN_MINUTES
) -> DataFrame:
    """Select each watchlist's top symbols from metrics computed once per symbol across pollers."""
    symbol_metrics = window_totals(bars, windows).select(
        *WINDOW,
        "symbol",
        "total_volume",
        profit().value().alias("profit"),
        profit().sort_key().alias("profit_key"),
    )
    return (
        salted_join(watchlists, symbol_metrics, "symbol", fan_out=WINDOWS_PER_SYMBOL)
        .groupBy("poller_id", *WINDOW)
        .agg(
            F.count("*").alias("symbol_count"),
            best_symbol(F.col("profit_key"), "profit").alias("earner"),
            best_symbol(count_sort_key(F.col("total_volume")), "total_volume").alias(
                "buy"
            ),
        )
        .select(
            "poller_id",
            *WINDOW,
            "symbol_count",
            F.col("earner.symbol").alias("profit_symbol"),
            "earner.profit",
            F.col("buy.symbol").alias("buy_symbol"),
            "buy.total_volume",
        )
    )
