"""Expose the bars and the four analyses as temporary views for Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.indicators import mean_close, profit_values, rsi, rsi_signal
from quotemill.operators.strength import minute_ranges, eligible_window_moves
from quotemill.operators.windows import TEN_MINUTES, WINDOW, Windows, window_totals
from quotemill.sources.bars import get_timestamped_bars
from quotemill.sources.tables import read_archive
from quotemill.storage import materialize

BOARD_QUERY = """
    SELECT window_start, window_end, symbol, avg_closing_price, profit, rsi, total_volume
    FROM sma
    JOIN profit USING (window_start, window_end, symbol)
    JOIN volume USING (window_start, window_end, symbol)
    LEFT JOIN rsi USING (window_start, window_end, symbol)
"""


def sql_indicator_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the SQL views to return all four indicators per symbol and 10-minute window."""
    register_views(read_archive(spark, data_dir))
    return spark.sql(BOARD_QUERY)


def register_views(raw: DataFrame, windows: Windows = TEN_MINUTES) -> None:
    """Create the temporary views ``bars``, ``sma``, ``profit``, ``rsi`` and ``volume``.

    ``bars`` holds the timestamped bars. The others have one row per event-time window and symbol;
    ``rsi`` covers only windows with enough polls. The aggregates shared by the other three are
    materialized once, so that a query joining them doesn't parse the archive for each view.
    """
    bars = get_timestamped_bars(raw).drop("bar_time", "price_data")
    totals = materialize(window_totals(bars, windows))
    moves = eligible_window_moves(minute_ranges(bars), windows)
    view_definitions = {
        "sma": (totals, {"avg_closing_price": mean_close().value()}),
        "profit": (totals, profit_values()),
        "rsi": (moves, {"rsi": rsi().value(), "signal": rsi_signal()}),
        "volume": (totals, {"total_volume": totals["total_volume"]}),
    }
    bars.createOrReplaceTempView("bars")
    for name, (df, metrics) in view_definitions.items():
        df.withColumns(metrics).select(
            *WINDOW, "symbol", *metrics
        ).createOrReplaceTempView(name)
