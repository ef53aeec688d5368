"""Streaming reports: moving average, most profitable stock, relative strength and stock to buy.

Windows are based on poll arrival time. Every bar with a symbol counts, including duplicate
deliveries. Unparseable numbers are skipped, and malformed files produce no bars.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import EPOCH, utc_now
from quotemill.operators.analyses import (
    ALL_ANALYSES,
    PROFIT,
    RSI,
    SMA,
    VOLUME,
    Analysis,
    aggregate_arrival_panes,
    metric,
    nullify_unused_columns,
    build_report_rows,
)
from quotemill.operators.windows import WINDOW
from quotemill.plans.ingest.responses import assemble_polls
from quotemill.sources.bars import parse_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import explode_polls
from quotemill.sources.tables import read_polls, read_responses
from quotemill.storage import resolve_output_folder
from quotemill.streaming.arrival_windows import (
    ArrivalWindowStream,
    broken_count,
    poll_count,
    well_polled,
)
from quotemill.streaming.report_folder import ReportFolder
from quotemill.streaming.runner import CATCH_UP, LIVE, Schedule


def run_reports(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = LIVE,
    analyses: Sequence[Analysis] = ALL_ANALYSES,
    from_now: bool = False,
) -> DataFrame:
    """Watch ``feed``, publish reports for ``analyses``, and return all saved reports.

    By default the stream triggers every 60 seconds and stops after 1810. With ``from_now`` it
    skips existing polls and aligns windows to the current time instead of the hour.
    """
    return publish_reports(spark, feed, output_dir, schedule, analyses, from_now).read()


def publish_reports(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = LIVE,
    analyses: Sequence[Analysis] = ALL_ANALYSES,
    from_now: bool = False,
    start: datetime | None = None,
) -> ReportFolder:
    """Publish reports like `run_reports`, without reading them back.

    ``start`` overrides the current time used by ``from_now``, and run time is measured from it.
    """
    if start and schedule.run_seconds is not None:
        elapsed = (utc_now() - start).total_seconds()
        schedule = replace(schedule, run_seconds=schedule.run_seconds - elapsed)
    elif from_now:
        start = utc_now().replace(microsecond=0)
    stream, report_folder = build_report_stream(
        spark, feed, output_dir.rstrip("/"), analyses, start
    )
    stream.run(schedule)
    return report_folder


def build_report_stream(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    analyses: Sequence[Analysis],
    start: datetime | None = None,
) -> tuple[ArrivalWindowStream, ReportFolder]:
    """Build a single stream for all ``analyses``, so each poll is read and parsed once.

    Runs with different analyses or a different ``start`` may share the output folder, so the panes
    and checkpoint are stored in a subfolder named after both.
    """
    origin = start or EPOCH
    labels = "_".join(sorted(analysis.label for analysis in analyses))
    start_suffix = f"_since_{start:%Y-%m-%d_%H-%M-%S}" if start else ""
    state_dir = f"{output_dir}/streams/{labels}{start_suffix}"
    analyses = [analysis.counted_from(origin) for analysis in analyses]
    report_folder = ReportFolder(spark, f"{output_dir}/reports", analyses)
    needs_bar_time = any(analysis.follows_bar_order for analysis in analyses)
    group_keys = ["symbol", "bar_time"] if needs_bar_time else ["symbol"]

    def summarize(polls: DataFrame) -> DataFrame:
        bars = nullify_unused_columns(analyses, parse_bars(explode_polls(polls)))
        return aggregate_arrival_panes(
            bars, group_keys, poll_count(), broken_count(), origin=origin
        )

    def publish(panes: DataFrame, is_due: Column) -> None:
        report_folder.publish(
            build_report_rows(panes, analyses, partial(well_polled, panes)).filter(
                is_due
            )
        )

    feed = replace(feed, since=start or feed.since)
    max_window_length = max(analysis.windows.length for analysis in analyses)
    return (
        ArrivalWindowStream(
            spark, feed, state_dir, summarize, publish, max_window_length
        ),
        report_folder,
    )


def stream_four_analyses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all four reports from one poll stream; ``quotemill watch`` runs the same job live."""
    return _with_metric(
        _run_reports_from_table(spark, data_dir, output_dir, ALL_ANALYSES), ALL_ANALYSES
    )


def stream_sma_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each symbol's average close over a 10-minute window sliding every 5 minutes."""
    return _run_reports_from_table(spark, data_dir, output_dir, [SMA]).drop("analysis")


def stream_profit_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank symbols by mean close minus mean open in a 10-minute window sliding every 5 minutes."""
    return _run_reports_from_table(spark, data_dir, output_dir, [PROFIT]).drop(
        "analysis"
    )


def stream_rsi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each symbol's RSI every minute, over 10-minute windows with at least ten polls."""
    return _run_reports_from_table(spark, data_dir, output_dir, [RSI]).drop("analysis")


def stream_volume_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank symbols by volume in 10-minute tumbling windows; the top symbol is the stock to buy."""
    return _run_reports_from_table(spark, data_dir, output_dir, [VOLUME]).drop(
        "analysis"
    )


def responses_to_stock_picks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land raw responses as polls, stream them, and return profit and volume picks per window."""
    output_dir = resolve_output_folder(spark, "stock-picks", output_dir)
    feed = PollFolder(f"{output_dir}/polls")
    feed.land_new(assemble_polls(read_responses(spark, data_dir)))
    analyses = [PROFIT, VOLUME]
    reports = run_reports(spark, feed, output_dir, CATCH_UP, analyses)
    return _with_metric(reports.filter("rank = 1"), analyses).drop("rank")


def live_timed_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime | None = None,
    run_seconds: float = LIVE.run_seconds,
) -> DataFrame:
    """Report on polls that land within ``run_seconds`` of ``start``, like ``watch --from-now``.

    Windows are aligned to ``start``, which defaults to the table's earliest landing time, and each
    report is timestamped with its due time. The job waits for the remainder of the run (1810
    seconds in total by default), and exits only after reporting all polls from that interval.
    """
    output_dir = resolve_output_folder(spark, "live-run", output_dir)
    start = (
        start or read_polls(spark, data_dir).agg(F.min("landed_at")).first()[0] or EPOCH
    )
    start = start.replace(microsecond=0)
    feed = replace(
        PollFolder.of_table(data_dir), until=start + timedelta(seconds=run_seconds)
    )
    schedule = replace(LIVE, run_seconds=run_seconds)
    report_folder = publish_reports(spark, feed, output_dir, schedule, start=start)
    return _with_metric(report_folder.read(), ALL_ANALYSES)


def _run_reports_from_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    analyses: Sequence[Analysis],
) -> DataFrame:
    output_dir = resolve_output_folder(spark, "reports", output_dir)
    return run_reports(
        spark, PollFolder.of_table(data_dir), output_dir, CATCH_UP, analyses
    )


def _with_metric(reports: DataFrame, analyses: Sequence[Analysis]) -> DataFrame:
    return reports.select("analysis", *WINDOW, "symbol", metric(analyses), "rank")
