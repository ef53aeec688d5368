"""Nightly job that updates the bar table and restates the rankings derived from it."""

from dataclasses import replace
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.exact import TICKS_PER_UNIT, count_sort_key, to_ticks
from quotemill.operators.analyses import (
    PROFIT,
    SMA,
    VOLUME,
    Analysis,
    aggregate_analyses,
    metric,
)
from quotemill.operators.ranking import RANK_ORDER, rank_symbols
from quotemill.operators.sizes import is_high_cardinality
from quotemill.operators.windows import (
    TEN_MINUTES_EVERY_FIVE,
    WINDOW,
    WINDOW_SCHEMA,
    Windows,
    filter_windows,
    totals,
)
from quotemill.plans.warehouse.bar_table import (
    get_bars_for_window_dates,
    changes_for,
    insert_missing,
    upsert_bars,
    get_or_create_bar_table,
    read_polled_bars,
    read_response_bars,
    with_report_hour,
)
from quotemill.sources.tables import small_splits
from quotemill.storage import Table, materialize, resolve_output_folder

RANKING_KEY = ["analysis", "window_end", "symbol"]
# Every window in the three analyses consists of two 5-minute panes.
PANES = Windows(5, 5)


def nightly_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new polls and response history into the bar table, and re-rank the affected windows.

    Returns all stored rankings by average close, profit and volume. ``old_metric`` and ``old_rank``
    hold each symbol's values from the initial build, or null if it had no bars in that window at
    the time. The job is idempotent and can be resumed after an interruption.
    """
    warehouse_dir = resolve_output_folder(spark, "warehouse", output_dir)
    with small_splits(spark):
        bars = get_or_create_bar_table(spark, data_dir, warehouse_dir)
        rankings = get_or_create_rankings(bars, warehouse_dir)
        upsert_bars(bars, read_polled_bars(spark, data_dir))
        insert_missing(bars, read_response_bars(spark, data_dir))
        with changes_for(rankings, bars) as changed_bars:
            restate(rankings, bars, changed_bars)
    return rankings.read().drop("report_date", "hour")


def get_or_create_rankings(bars: Table, warehouse_dir: str) -> Table:
    """Return the rankings table, seeding it from the full bar table if it doesn't exist."""
    rankings = Table(
        bars.spark,
        f"{warehouse_dir}/rankings",
        f"analysis string, {WINDOW_SCHEMA}, symbol string, old_metric double, old_rank int, "
        "metric double, rank int, report_date date, hour int",
        partition_by=["report_date", "hour"],
        sort_by=["analysis", "window_end", "rank"],
    )
    baseline_columns = {"old_metric": F.col("metric"), "old_rank": F.col("rank")}
    rankings.seed(lambda: _compute_rankings(bars.read()).withColumns(baseline_columns))
    return rankings


def restate(rankings: Table, bars: Table, changed_bars: DataFrame) -> None:
    """Re-rank all symbols in only the windows affected by ``changed_bars``."""
    windowed_bars = TEN_MINUTES_EVERY_FIVE.assign(changed_bars, "ts")
    affected_windows = materialize(
        with_report_hour(windowed_bars.select(*WINDOW).distinct())
    )
    recomputed = _compute_rankings(
        get_bars_for_window_dates(bars, affected_windows),
        affected_windows.select("window_end"),
    )
    existing = rankings.read(rankings.partitions_of(affected_windows))
    baseline = existing.select(*RANKING_KEY, "old_metric", "old_rank")
    # Bars are never deleted, so the recomputed rows fully replace each affected window.
    rankings.upsert(
        recomputed.join(baseline, RANKING_KEY, "left"),
        ["window_end"],
        listed_in=affected_windows,
    )


def _compute_rankings(
    bars: DataFrame, window_ends: DataFrame | None = None
) -> DataFrame:
    analyses = (
        _with_tick_mean_metric(SMA, "bigint(close_sum)"),
        _with_tick_mean_metric(PROFIT, "bigint(close_sum) - bigint(open_sum)"),
        VOLUME,
    )
    bars_in_ticks = bars.withColumns(
        {name: to_ticks(F.col(name)) for name in ("open", "close")}
    )
    panes = (
        PANES.assign(bars_in_ticks, "ts", "pane")
        .groupBy("pane_start", "symbol")
        .agg(*totals("bigint"))
    )
    metrics = aggregate_analyses(panes, analyses)
    metrics = metrics.select("analysis", *WINDOW, *RANK_ORDER, metric(analyses))
    if window_ends is not None:
        metrics = filter_windows(metrics, window_ends)
    ranked = rank_symbols(
        metrics, is_high_cardinality(bars, "symbol"), ["window_end", "analysis"]
    )
    return with_report_hour(ranked)


def _with_tick_mean_metric(analysis: Analysis, total: str) -> Analysis:
    """Adapt ``analysis`` to final bars, computing its mean from a ``total`` expression in ticks.

    A window has at most one final bar per symbol and minute. Scaling by the LCM of all possible bar
    counts makes the means integers, so they can be ranked exactly without decimal division.
    """
    scale = lcm(*range(1, analysis.windows.length + 1))
    return replace(
        analysis,
        values=lambda: {
            analysis.metric: F.expr(f"({total}) / (bar_count * {TICKS_PER_UNIT})")
        },
        sort_key=lambda: count_sort_key(F.expr(f"({total}) * ({scale} div bar_count)")),
    )
