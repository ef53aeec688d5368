"""Audit the archive for gaps, duplicates and late data, and measure their impact on reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import minute_of_day, minute_interval, to_exchange_time
from quotemill.functions.exact import Ratio, count_sort_key
from quotemill.operators.ranking import best_symbol
from quotemill.operators.series import session_bars, intraday_window, with_trade_date
from quotemill.operators.windows import (
    TEN_MINUTES,
    TEN_MINUTES_EVERY_FIVE,
    WINDOW,
    Windows,
)
from quotemill.sources.bars import (
    BAR_KEY,
    DELIVERY_ORDER,
    NUMERIC_COLUMNS,
    get_timestamped_bars,
    get_final_bars,
    read_final_bars,
    get_valid_bars,
)
from quotemill.sources.responses import RESPONSE_ORDER, extract_response_bars
from quotemill.sources.tables import read_archive, read_responses


def missing_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading minutes in which a symbol has no valid bar."""
    return find_gaps(read_final_bars(spark, data_dir))


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps between consecutive bars in a session, ignoring leading and trailing gaps."""
    lead_cols = {
        f"next_{name}": F.lead(name).over(intraday_window()) for name in ("ts", "open")
    }
    missing_minutes = minute_of_day(F.col("next_ts")) - minute_of_day(F.col("ts")) - 1
    return (
        with_trade_date(session_bars(bars))
        .withColumns(lead_cols)
        .filter(missing_minutes > 0)
        .select(
            "symbol",
            (F.col("ts") + minute_interval(1)).alias("gap_start"),
            (F.col("next_ts") - minute_interval(1)).alias("gap_end"),
            missing_minutes.cast("bigint").alias("missing_minutes"),
            F.col("close").cast("double").alias("close_before"),
            F.col("next_open").cast("double").alias("open_after"),
        )
    )


def repeat_volume_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates inflate traded volume and whether they change the stock pick."""
    return volume_inflation(read_archive(spark, data_dir))


def volume_inflation(raw_bars: DataFrame, windows: Windows = TEN_MINUTES) -> DataFrame:
    """Compare valid bars' volume before ('raw') and after ('clean') deduplication in one pass."""
    volume_sums = [F.sum(name).alias(name) for name in ("raw_volume", "clean_volume")]
    per_minute = (
        get_valid_bars(raw_bars)
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("volume").alias("raw_volume"),
            F.max_by("volume", F.struct(*DELIVERY_ORDER)).alias("clean_volume"),
        )
    )
    return (
        windows.assign(per_minute, "ts")
        .groupBy(*WINDOW, "symbol")
        .agg(*volume_sums)
        .groupBy(*WINDOW)
        .agg(
            *volume_sums,
            best_symbol(count_sort_key(F.col("raw_volume")))["symbol"].alias(
                "raw_pick"
            ),
            best_symbol(count_sort_key(F.col("clean_volume")))["symbol"].alias(
                "clean_pick"
            ),
        )
        .withColumn("pick_changed", F.col("raw_pick") != F.col("clean_pick"))
    )


def arrival_vs_bar_time_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare moving averages by arrival time, as published live, with those by event time."""
    return compare_clocks(read_archive(spark, data_dir))


def compare_clocks(
    raw_bars: DataFrame, windows: Windows = TEN_MINUTES_EVERY_FIVE
) -> DataFrame:
    """Compute both SMAs in one aggregation by exploding exchange-local arrival and event times."""
    time_cols = {
        "arrival": to_exchange_time(F.col("landed_at")),
        "bar_time": F.col("ts"),
    }
    exploded = get_timestamped_bars(raw_bars).select(
        "symbol",
        "close",
        F.posexplode(F.array(*time_cols.values())).alias("clock", "time"),
    )
    agg_exprs = []
    for index, name in enumerate(time_cols):
        close = F.when(F.col("clock") == index, F.col("close"))
        agg_exprs += [
            F.sum(close).alias(f"{name}_sum"),
            F.count(close).alias(f"{name}_count"),
        ]
    arrival_sma, bar_time_sma = (
        Ratio(F.col(f"{n}_sum"), F.col(f"{n}_count")) for n in time_cols
    )
    return (
        windows.assign(exploded, "time")
        .groupBy(*WINDOW, "symbol")
        .agg(*agg_exprs)
        .filter("arrival_count + bar_time_count > 0")
        .select(
            *WINDOW,
            "symbol",
            "arrival_count",
            arrival_sma.value().alias("arrival_sma"),
            "bar_time_count",
            bar_time_sma.value().alias("bar_time_sma"),
            (arrival_sma - bar_time_sma).value().alias("sma_difference"),
        )
    )


def reconcile_archive_with_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived bars with the quote service's latest responses for the same minutes."""
    served = get_final_bars(
        extract_response_bars(read_responses(spark, data_dir)), RESPONSE_ORDER
    )
    return reconcile(read_final_bars(spark, data_dir), served)


def reconcile(archived: DataFrame, served: DataFrame) -> DataFrame:
    """Compare two sets of deduplicated bars per symbol and date, within ``served``'s time range."""

    def nest_values(bars: DataFrame, alias: str) -> DataFrame:
        return bars.select(*BAR_KEY, F.struct(*NUMERIC_COLUMNS).alias(alias))

    def diff_column(column: str) -> Column:
        return F.col(f"served.{column}") - F.col(f"archived.{column}")

    archived_bar = F.col("archived")
    served_bar = F.col("served")
    served_ts = F.when(served_bar.isNotNull(), F.col("ts"))
    by_day = Window.partitionBy("symbol", "trade_date")
    return (
        nest_values(archived, "archived")
        .join(nest_values(served, "served"), list(BAR_KEY), "full")
        .transform(with_trade_date)
        .withColumns(
            {
                "first": F.min(served_ts).over(by_day),
                "last": F.max(served_ts).over(by_day),
            }
        )
        .filter(F.col("ts").between(F.col("first"), F.col("last")))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count_if(archived_bar == served_bar).alias("matching"),
            F.count_if(archived_bar != served_bar).alias("differing"),
            F.count_if(served_bar.isNull()).alias("archive_only"),
            F.count_if(archived_bar.isNull()).alias("response_only"),
            F.max(F.abs(diff_column("close")))
            .cast("double")
            .alias("max_close_difference"),
            F.sum(diff_column("volume")).alias("volume_difference"),
        )
    )
