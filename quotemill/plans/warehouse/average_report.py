"""A stored moving-average report, refreshed incrementally from the bar table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.indicators import mean_close
from quotemill.operators.windows import (
    TEN_MINUTES_EVERY_FIVE,
    WINDOW,
    WINDOW_SCHEMA,
    totals,
)
from quotemill.plans.warehouse.bar_table import (
    get_bars_for_window_dates,
    changes_for,
    upsert_bars,
    get_or_create_bar_table,
    read_polled_bars,
    with_report_hour,
)
from quotemill.storage import Table, materialize, resolve_output_folder

REPORT_KEY = [*WINDOW, "symbol"]


def refresh_changed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new polls into the bar table and recompute only the affected averages.

    Also processes bars that other jobs have added to the table since the last refresh.
    Returns the affected report rows with their old and new values.
    """
    warehouse_dir = resolve_output_folder(spark, "warehouse", output_dir)
    bars = get_or_create_bar_table(spark, data_dir, warehouse_dir)
    report = get_or_create_average_report(bars, warehouse_dir)

    upsert_bars(bars, read_polled_bars(spark, data_dir))
    with changes_for(report, bars) as changed_bars:
        return refresh_average_report(report, bars, changed_bars)


def get_or_create_average_report(bars: Table, warehouse_dir: str) -> Table:
    """Return the report table, seeding it from the full bar table if it doesn't exist."""
    report = Table(
        bars.spark,
        f"{warehouse_dir}/moving_averages",
        f"{WINDOW_SCHEMA}, symbol string, bar_count bigint, avg_close double, "
        "report_date date, hour int",
        partition_by=["report_date", "hour"],
        sort_by=["symbol", "window_end"],
    )
    report.seed(_compute_averages(_assign_windows(bars.read())))
    return report


def refresh_average_report(
    report: Table, bars: Table, changed_bars: DataFrame
) -> DataFrame:
    """Recompute the windows containing ``changed_bars`` and upsert them into the report."""
    affected_windows = _assign_windows(changed_bars)
    windowed_bars = _assign_windows(get_bars_for_window_dates(bars, affected_windows))
    recomputed = _compute_averages(
        windowed_bars.join(
            affected_windows.select(*REPORT_KEY).distinct(), REPORT_KEY, "left_semi"
        )
    )
    existing = report.read(
        report.partitions_of(with_report_hour(affected_windows))
    ).selectExpr(
        *REPORT_KEY, "bar_count AS old_bar_count", "avg_close AS old_avg_close"
    )

    changes = materialize(recomputed.join(existing, REPORT_KEY, "left"))
    report.upsert(changes, REPORT_KEY)
    return changes.selectExpr(
        *REPORT_KEY,
        "coalesce(old_bar_count, 0) AS old_bar_count",
        "old_avg_close",
        "bar_count AS new_bar_count",
        "avg_close AS new_avg_close",
    )


def _assign_windows(bars: DataFrame) -> DataFrame:
    return TEN_MINUTES_EVERY_FIVE.assign(bars, "ts")


def _compute_averages(windowed_bars: DataFrame) -> DataFrame:
    window_totals = windowed_bars.groupBy(*REPORT_KEY).agg(*totals())
    avg_close = mean_close().value().alias("avg_close")
    return with_report_hour(window_totals.select(*REPORT_KEY, "bar_count", avg_close))
