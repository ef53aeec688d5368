"""Streaming buy decisions, one per 10-minute arrival-time window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.exact import count_sort_key
from quotemill.functions.indicators import profit, rsi, rsi_signal
from quotemill.operators.analyses import aggregate_arrival_panes, pane_totals
from quotemill.operators.ranking import best_symbol
from quotemill.operators.strength import moves_by_arrival
from quotemill.operators.windows import TEN_MINUTES, WINDOW, filter_windows
from quotemill.sources.bars import validation_error, parse_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import extract_poll_bars, explode_polls
from quotemill.sources.tables import read_watchlists
from quotemill.storage import resolve_output_folder
from quotemill.streaming.arrival_windows import (
    ArrivalWindowStream,
    WindowTable,
    poll_count,
    well_polled,
)
from quotemill.streaming.runner import CATCH_UP, Schedule


def stream_watchlist_buy_picks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pick a stock to buy from each poller's watchlist, using one stream for all pollers."""
    output_dir = resolve_output_folder(spark, "watchlist-picks", output_dir)
    watchlists = read_watchlists(spark, data_dir)
    return run_watchlist_picks(
        spark, PollFolder.of_table(data_dir), output_dir, watchlists
    )


def run_watchlist_picks(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    watchlists: DataFrame,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Save each poller's highest-volume watchlist symbol per window, based on its own polls."""
    picks_table = WindowTable(
        spark,
        f"{output_dir}/picks",
        "poller_id bigint, symbol string, total_volume bigint, symbol_count bigint",
        keys=["poller_id"],
    )
    watchlist_keys = ["poller_id", "symbol"]

    def summarize(polls: DataFrame) -> DataFrame:
        panes = aggregate_arrival_panes(
            parse_bars(extract_poll_bars(polls)), watchlist_keys
        )
        return panes.select("pane_start", *watchlist_keys, "total_volume")

    def publish(panes: DataFrame, is_due: Column) -> None:
        picks = (
            TEN_MINUTES.assign(panes, "pane_start")
            .groupBy(*WINDOW, *watchlist_keys)
            .agg(F.sum("total_volume").alias("total_volume"))
            .join(watchlists, watchlist_keys, "left_semi")
            .groupBy(*WINDOW, "poller_id")
            .agg(
                best_symbol(
                    count_sort_key(F.col("total_volume")), "total_volume"
                ).alias("best"),
                F.count("*").alias("symbol_count"),
            )
        )
        picks_table.save(picks.select("*", "best.*").filter(is_due))

    ArrivalWindowStream(spark, feed, output_dir, summarize, publish).run(schedule)
    return picks_table.read().select(
        "poller_id", *WINDOW, "symbol", "total_volume", "symbol_count"
    )


def stream_confirmed_picks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pick each window's highest-volume stock that has a positive profit and isn't overbought."""
    output_dir = resolve_output_folder(spark, "confirmed-picks", output_dir)
    return run_confirmed_picks(spark, PollFolder.of_table(data_dir), output_dir)


def run_confirmed_picks(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Evaluate the valid bars of each window with enough polls; return the windows with a pick.

    Windows without a pick are saved too, so that a late poll can retract an earlier pick.
    """
    decisions_table = WindowTable(
        spark,
        f"{output_dir}/decisions",
        "symbol string, total_volume bigint, profit double, rsi double, qualifier_count bigint",
        keys=[],
    )

    def summarize(polls: DataFrame) -> DataFrame:
        # Keep invalid bars with a null symbol, since their files still count as polls.
        bars = parse_bars(explode_polls(polls))
        bars = bars.withColumn(
            "symbol", F.when(validation_error().isNull(), F.col("symbol"))
        )
        return aggregate_arrival_panes(bars, ["symbol", "bar_time"], poll_count())

    def publish(panes: DataFrame, is_due: Column) -> None:
        decisions = _select_picks(panes.filter("symbol IS NOT NULL"))
        decisions_table.save(
            filter_windows(decisions, well_polled(panes, TEN_MINUTES)).filter(is_due)
        )

    ArrivalWindowStream(spark, feed, output_dir, summarize, publish).run(schedule)
    return decisions_table.read().filter("qualifier_count > 0")


def _select_picks(panes: DataFrame) -> DataFrame:
    qualifies = F.col("qualifies")
    metric_columns = [
        "total_volume",
        profit().value().alias("profit"),
        rsi().value().alias("rsi"),
    ]
    sort_key = count_sort_key(F.when(qualifies, F.col("total_volume")))
    return (
        pane_totals(panes, TEN_MINUTES)
        .join(moves_by_arrival(panes, TEN_MINUTES), [*WINDOW, "symbol"])
        .withColumn("qualifies", (profit().sign() > 0) & (rsi_signal() != "overbought"))
        .groupBy(*WINDOW)
        .agg(
            F.when(F.bool_or(qualifies), best_symbol(sort_key, *metric_columns)).alias(
                "best"
            ),
            F.count_if(qualifies).alias("qualifier_count"),
        )
        .select("*", "best.*")
    )
