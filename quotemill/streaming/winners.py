"""Streaming job that reports the most profitable stock per window, with feed coverage metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.analyses import (
    PROFIT,
    aggregate_arrival_panes,
    aggregate_analyses,
    nullify_unused_columns,
)
from quotemill.operators.ranking import RANK_ORDER
from quotemill.operators.windows import WINDOW
from quotemill.sources.bars import parse_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import explode_polls
from quotemill.storage import cached
from quotemill.streaming.arrival_windows import (
    ArrivalWindowStream,
    WindowTable,
    broken_count,
    poll_count,
)
from quotemill.streaming.report_folder import ReportFolder
from quotemill.streaming.runner import CATCH_UP, Schedule


def run_profit_winners(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Publish the profit report and save one summary row per window that received a poll.

    Each row has counts of polls, malformed polls and bars with a non-null symbol, plus the top
    stock's metrics (null if there were no bars). A malformed poll loses only its own bars.
    """
    reports = ReportFolder(spark, f"{output_dir}/reports", [PROFIT])
    winners_table = WindowTable(
        spark,
        f"{output_dir}/winners",
        "poll_count bigint, broken_count bigint, bar_count bigint, symbol string, "
        "avg_close double, avg_open double, profit double",
        keys=[],
    )

    def summarize(polls: DataFrame) -> DataFrame:
        bars = nullify_unused_columns([PROFIT], parse_bars(explode_polls(polls)))
        return aggregate_arrival_panes(bars, ["symbol"], poll_count(), broken_count())

    def publish(panes: DataFrame, is_due: Column) -> None:
        due_panes = PROFIT.windows.assign(panes, "pane_start").filter(is_due)
        counts = due_panes.groupBy(*WINDOW).agg(
            F.sum("poll_count").alias("poll_count"),
            F.sum("broken_count").alias("broken_count"),
            F.sum(F.expr("IF(symbol IS NULL, 0, bar_count)")).alias("bar_count"),
        )
        profits = aggregate_analyses(panes.filter("symbol IS NOT NULL"), [PROFIT])
        with cached(profits.filter(is_due)) as due_profits:
            reports.publish(due_profits)
            top_ranked = F.min(F.struct(*RANK_ORDER, *PROFIT.values())).alias("first")
            winners = (
                due_profits.groupBy(*WINDOW).agg(top_ranked).select(*WINDOW, "first.*")
            )
            winners_table.save(counts.join(winners, list(WINDOW), "left"))

    ArrivalWindowStream(spark, feed, output_dir, summarize, publish).run(schedule)
    return winners_table.read()
