"""Backfill the live job's reports from the archive in a single batch run."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, timestamp_ntz_lit
from quotemill.operators.analyses import (
    ALL_ANALYSES,
    Analysis,
    aggregate_arrival_panes,
    metric,
    build_report_rows,
)
from quotemill.operators.ranking import RANK_ORDER, rank_symbols
from quotemill.operators.sizes import is_high_cardinality
from quotemill.operators.strength import well_polled_windows, with_poll_rows
from quotemill.operators.windows import WINDOW, WINDOW_SCHEMA
from quotemill.sources.bars import parse_bars
from quotemill.sources.tables import read_archive
from quotemill.storage import Table, materialize, resolve_output_folder


def replay_archive_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    analyses: Sequence[Analysis] = ALL_ANALYSES,
    day: date | None = None,
) -> DataFrame:
    """Rebuild all four reports from the archive, windowed by arrival time as in the live job.

    Output is partitioned by analysis and the UTC date of the window end, and a replay overwrites
    existing data. Pass ``analyses`` or ``day`` to overwrite only the matching partitions.
    """
    reports_table = Table(
        spark,
        resolve_output_folder(spark, "replayed-reports", output_dir),
        f"analysis string, {WINDOW_SCHEMA}, symbol string, metric double, rank int, "
        "report_date date",
        partition_by=["analysis", "report_date"],
        sort_by=["window_end", "rank"],
    )
    raw = read_archive(spark, data_dir)
    report_rows = (
        replay_day(raw, day, analyses) if day else replay_reports(raw, analyses)
    )
    partition_filters = {"analysis": [analysis.label for analysis in analyses]}
    if day:
        partition_filters["report_date"] = [day]
    reports_table.rebuild(
        report_rows.withColumn("report_date", date_of("window_end")),
        **partition_filters,
    )
    return reports_table.read().drop("report_date")


def replay_reports(
    raw: DataFrame, analyses: Sequence[Analysis] = ALL_ANALYSES
) -> DataFrame:
    """Return ranked rows for ``analyses``, scanning the bars once to build shared panes."""
    bars = with_poll_rows(parse_bars(raw.filter("symbol IS NOT NULL")), "landed_at")
    panes = materialize(
        aggregate_arrival_panes(bars, ["symbol", "bar_time", "poll_id"])
    )
    polls = panes.filter("symbol IS NULL")
    report_rows = build_report_rows(
        panes, analyses, partial(well_polled_windows, polls, time="pane_start")
    )
    symbol_metrics = report_rows.select(
        "analysis", *WINDOW, *RANK_ORDER, metric(analyses)
    )
    ranked = rank_symbols(
        symbol_metrics, is_high_cardinality(panes, "symbol"), ["window_end", "analysis"]
    )
    return ranked.select("analysis", *WINDOW, "symbol", "metric", "rank")


def replay_day(
    raw: DataFrame, day: date, analyses: Sequence[Analysis] = ALL_ANALYSES
) -> DataFrame:
    """Replay the windows that end on ``day``, pruning the scan by ``landed_at``."""
    day_start = datetime.combine(day, time())
    lookback = timedelta(minutes=max(analysis.windows.length for analysis in analyses))
    scan_range = timestamp_ntz_lit(day_start - lookback), timestamp_ntz_lit(
        day_start + timedelta(days=1)
    )
    report_rows = replay_reports(
        raw.filter(F.col("landed_at").between(*scan_range)), analyses
    )
    return report_rows.filter(date_of("window_end") == day)
