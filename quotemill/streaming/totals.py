"""Streaming totals per window and symbol, and a job that exercises checkpoint recovery."""

from pyspark.sql import Column, DataFrame, SparkSession

from quotemill.functions.indicators import mean_close
from quotemill.operators.analyses import aggregate_arrival_panes, pane_totals
from quotemill.operators.windows import TEN_MINUTES_EVERY_FIVE
from quotemill.sources.bars import parse_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import extract_poll_bars
from quotemill.sources.tables import read_polls
from quotemill.storage import resolve_output_folder
from quotemill.streaming.arrival_windows import ArrivalWindowStream, WindowTable
from quotemill.streaming.runner import CATCH_UP, Schedule, replay_polls


def stream_restart_from_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a stream halfway, with windows still open, and restart it from its checkpoint.

    The second half of the polls arrives while the stream is stopped. The checkpoint ensures the
    second run reads only those polls, and the saved totals match those of an uninterrupted run.
    """
    output_dir = resolve_output_folder(spark, "window-totals", output_dir)
    feed = PollFolder(f"{output_dir}/replayed_polls", "parquet")
    for _ in replay_polls(feed.not_landed(read_polls(spark, data_dir)), feed):
        totals = run_window_totals(spark, feed, output_dir)
    return totals


def run_window_totals(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Aggregate bar count, average close and volume per symbol over sliding windows.

    Windows are 10 minutes long and slide every 5 minutes.
    """
    totals_table = WindowTable(
        spark,
        f"{output_dir}/totals",
        "symbol string, bar_count bigint, avg_closing_price double, total_volume bigint",
        keys=["symbol"],
    )

    def summarize(polls: DataFrame) -> DataFrame:
        return aggregate_arrival_panes(
            parse_bars(extract_poll_bars(polls).filter("symbol IS NOT NULL")),
            ["symbol"],
        )

    def publish(panes: DataFrame, is_due: Column) -> None:
        due_totals = pane_totals(panes, TEN_MINUTES_EVERY_FIVE).filter(is_due)
        totals_table.save(
            due_totals.withColumn("avg_closing_price", mean_close().value())
        )

    ArrivalWindowStream(spark, feed, output_dir, summarize, publish).run(schedule)
    return totals_table.read()
