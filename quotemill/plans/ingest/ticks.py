"""Aggregate individual trades into OHLCV bars so that the analyses can run on a tick feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import epoch_minute
from quotemill.functions.json_text import parse_json_strict
from quotemill.functions.readings import PRICE_TYPE
from quotemill.operators.windows import HOURS, Windows
from quotemill.sources.bars import PRICES
from quotemill.sources.tables import read_table


def ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars from ``events``, mapping type to symbol, value to price and ``k`` to size."""
    ticks = read_table(spark, data_dir, "events").select(
        F.col("event_type").alias("symbol"),
        "ts",
        F.col("event_id").alias("tick_id"),
        F.col("value").alias("price"),
        parse_json_strict(F.col("props"), "struct<k:bigint>")["k"].alias("size"),
    )
    return build_bars(ticks, HOURS)


def build_bars(ticks: DataFrame, windows: Windows) -> DataFrame:
    """Aggregate ticks (``symbol, ts, tick_id, price, size``) to one bar per symbol and window.

    Ticks without a symbol, a timestamp or a finite price are dropped.
    """
    valid_ticks = ticks.filter(
        F.col("symbol").isNotNull() & (F.abs("price") < float("inf"))
    )
    sort_key = F.struct("ts", "tick_id", "price")
    return (
        windows.assign(valid_ticks, "ts")
        .groupBy("symbol", "window_start")
        .agg(
            F.min(sort_key)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(sort_key)["price"].alias("close"),
            F.sum(F.col("size").cast("decimal(19,0)"))
            .try_cast("bigint")
            .alias("volume"),
            F.count("*").alias("tick_count"),
        )
        .withColumnRenamed("window_start", "ts")
    )


def to_polled_bars(bars: DataFrame) -> DataFrame:
    """Prepare bars for analysis: cast prices to four decimals and add one ``poll_id`` per window."""
    prices = {name: F.col(name).try_cast(PRICE_TYPE) for name in PRICES}
    return bars.withColumns({**prices, "poll_id": epoch_minute(F.col("ts"))})
