"""Filter the archive by watchlist and trading session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, in_session, to_exchange_time
from quotemill.functions.indicators import as_doubles
from quotemill.operators.joins import salted_join
from quotemill.operators.series import session_bars
from quotemill.sources.bars import get_timestamped_bars, parse_bars
from quotemill.sources.tables import read_archive, read_watchlists


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived bars for symbols on any current watchlist, including unparseable bars."""
    bars = parse_bars(read_archive(spark, data_dir)).select(
        "poll_id", "pos", "symbol", "ts", *as_doubles("close"), "volume"
    )
    return filter_by_symbols(bars, read_watchlists(spark, data_dir))


def filter_by_symbols(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep rows whose symbol is in ``universe``, which may be arbitrarily large."""
    symbols = universe.select("symbol").distinct()
    return salted_join(df, symbols, "symbol", "left_semi").select(*df.columns)


def trading_session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars in regular trading hours, flagging those that arrived during their session."""
    is_same_day = date_of("landed_eastern") == date_of("ts")
    return (
        session_bars(get_timestamped_bars(read_archive(spark, data_dir)))
        .withColumn("landed_eastern", to_exchange_time(F.col("landed_at")))
        .select(
            "poll_id",
            "pos",
            "symbol",
            "ts",
            *as_doubles("close"),
            "volume",
            "landed_eastern",
            (is_same_day & in_session(F.col("landed_eastern"))).alias(
                "landed_in_session"
            ),
        )
    )
