"""Streaming event-time moving averages, with two strategies for handling late data.

Both jobs require polls to be discovered in landing order.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import (
    date_of,
    delay_seconds,
    epoch_minute,
    minute_interval,
    timestamp_ntz_lit,
    to_utc,
)
from quotemill.functions.indicators import mean_close
from quotemill.operators.joins import salted_join
from quotemill.operators.sequences import apply_window_steps, running_min
from quotemill.operators.sizes import rows_per_task
from quotemill.operators.windows import (
    SUM_TYPE,
    TEN_MINUTES_EVERY_FIVE,
    WINDOW,
    WINDOW_SCHEMA,
)
from quotemill.sources.bars import get_timestamped_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import extract_poll_bars
from quotemill.sources.tables import SCHEMAS
from quotemill.storage import Table, cached, resolve_output_folder
from quotemill.streaming.carry import MicroBatchState
from quotemill.streaming.runner import (
    CATCH_UP,
    Schedule,
    build_foreach_batch_writer,
    run_streams,
)

WINDOWS = TEN_MINUTES_EVERY_FIVE
WINDOW_AGGREGATE_SCHEMA = f"{WINDOW_SCHEMA}, symbol string, bar_count bigint, close_count bigint, close_sum {SUM_TYPE}"


def stream_bar_time_sma(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a moving average with a 10-minute grace period, quarantining bars that miss it."""
    output_dir = resolve_output_folder(spark, "bar-time-averages", output_dir)
    return run_averages_with_grace_period(
        spark, PollFolder.of_table(data_dir), output_dir
    )


def run_averages_with_grace_period(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
    grace_minutes: int = 10,
) -> DataFrame:
    """Publish each window once, when a poll lands at or after the end of its grace period.

    Future-dated bars and bars delayed beyond the grace period go to ``set_aside`` and affect
    nothing else. Returns both the published windows and those that are still open.
    """
    averages_table = Table(
        spark,
        f"{output_dir}/averages",
        f"{WINDOW_AGGREGATE_SCHEMA}, avg_closing_price double, report_date date, batch_id bigint",
        partition_by=["report_date", "batch_id"],
    )
    quarantine_table = Table(
        spark,
        f"{output_dir}/set_aside",
        f"{SCHEMAS['landed_bars']}, reason string, landing_date date, batch_id bigint",
        partition_by=["landing_date", "batch_id"],
    )
    window_state = MicroBatchState(
        spark, f"{output_dir}/open_windows", WINDOW_AGGREGATE_SCHEMA
    )
    delay, reason = F.col("delay"), F.col("reason")
    rejection_reason = F.when(delay < 0, "future").when(
        delay > grace_minutes * 60, "late"
    )
    # In a daylight saving time gap, a window's start can map to a later UTC time than its end.
    utc_end = F.greatest(
        to_utc(F.col("window_end")),
        to_utc(F.col("window_start")) + minute_interval(WINDOWS.length),
    )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        max_landed_at = polls.agg(F.max("landed_at")).first()[0]
        is_due = (
            utc_end + minute_interval(grace_minutes) <= timestamp_ntz_lit(max_landed_at)
            if max_landed_at
            else F.lit(False)
        )
        bars = (
            get_timestamped_bars(extract_poll_bars(polls))
            .withColumns(
                {"delay": delay_seconds(), "landing_date": date_of("landed_at")}
            )
            .withColumn("reason", rejection_reason)
            .withColumn("price_data", F.when(reason.isNotNull(), F.col("price_data")))
            .drop("open", "high", "low", "volume")
        )
        with cached(bars):
            quarantine_table.append_batch(bars.filter(reason.isNotNull()), batch_id)
            batch_aggregates = WINDOWS.assign(
                _aggregate_bars(bars.filter(reason.isNull())), "ts"
            ).drop("ts")
            with cached(
                _merge_aggregates(
                    batch_aggregates.unionByName(window_state.before(batch_id))
                )
            ) as aggregates:
                averages_table.append_batch(
                    _to_report(aggregates.filter(is_due)), batch_id
                )
                window_state.save(aggregates.filter(~is_due), batch_id)

    stream = feed.in_landing_order().stream(spark)
    run_streams(
        output_dir, schedule, averages=build_foreach_batch_writer(stream, process_batch)
    )
    # The last saved state is stale if a later micro-batch closed all of its windows.
    closed_windows = averages_table.read()
    open_windows = window_state.latest().join(
        closed_windows.select(*WINDOW).distinct(), list(WINDOW), "left_anti"
    )
    windows = closed_windows.unionByName(
        _to_report(open_windows), allowMissingColumns=True
    )
    return windows.select(*WINDOW, "symbol", "bar_count", "avg_closing_price")


def stream_early_closing_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a moving average with no grace period, counting dropped late bars per window."""
    output_dir = resolve_output_folder(spark, "early-averages", output_dir)
    return run_eager_averages(spark, PollFolder.of_table(data_dir), output_dir)


def run_eager_averages(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Close each window as soon as any symbol's bar lands with an event time at or past its end.

    Bars that land after ``closed_at`` only count as ``dropped_bars``. Future-dated bars are ignored
    so that clock skew can't close windows early. A zero-delay watermark would be similar, but it
    only advances between micro-batches, so the dropped bars would depend on batch boundaries.
    Windows that are still open are returned too, with a null ``closed_at``.
    """
    ledger_table = Table(
        spark,
        f"{output_dir}/ledger",
        f"{WINDOW_AGGREGATE_SCHEMA}, avg_closing_price double, dropped_bars bigint, closed_at timestamp_ntz, "
        "report_date date, batch_id bigint",
        partition_by=["report_date", "batch_id"],
    )
    window_state = MicroBatchState(
        spark, f"{output_dir}/open_windows", WINDOW_AGGREGATE_SCHEMA
    )
    closings = Table(
        spark,
        f"{output_dir}/closings",
        "window_end timestamp_ntz, closed_at timestamp_ntz, end_date date, batch_id bigint",
        partition_by=["end_date", "batch_id"],
    )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        bars = get_timestamped_bars(extract_poll_bars(polls)).filter(
            delay_seconds() >= 0
        )
        with cached(_aggregate_bars(bars, "landed_at")) as batch_aggregates:
            windowed = WINDOWS.assign(batch_aggregates, "ts")
            combined = windowed.unionByName(
                window_state.before(batch_id), allowMissingColumns=True
            )
            with (
                _update_closing_times(closings, combined, batch_id) as closing_times,
                cached(_merge_eager_aggregates(combined, closing_times)) as aggregates,
            ):
                ledger_table.append_batch(
                    _to_report(aggregates.filter("closed_at IS NOT NULL")), batch_id
                )
                window_state.save(aggregates.filter("closed_at IS NULL"), batch_id)

    stream = feed.in_landing_order().stream(spark)
    run_streams(
        output_dir, schedule, ledger=build_foreach_batch_writer(stream, process_batch)
    )
    entries = ledger_table.read().unionByName(
        window_state.latest(), allowMissingColumns=True
    )
    return _merge_aggregates(entries, *_dropped_bar_aggregates()).select(
        *WINDOW,
        "symbol",
        "closed_at",
        "bar_count",
        mean_close().value().alias("avg_closing_price"),
        "dropped_bars",
    )


@contextmanager
def _update_closing_times(
    closings: Table, placed: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Yield closing times for the windows in ``placed``, appending only new ones to the table."""
    first_date = placed.agg(F.min(date_of("window_start")).cast("string")).first()[0]
    dates = [
        date for date in closings.partitions() if first_date and date >= first_date
    ]
    existing_times = (
        closings.read(dates)
        .filter(F.col("batch_id") < batch_id)
        .drop("end_date", "batch_id")
    )
    end_minute = epoch_minute(F.col("window_end"))
    max_closed_end = existing_times.agg(F.max(end_minute)).first()[0]
    with cached(_compute_closing_times(existing_times, placed)) as closing_times:
        new_times = (
            closing_times
            if max_closed_end is None
            else closing_times.filter(end_minute > max_closed_end)
        )
        new_times = new_times.filter("closed_at IS NOT NULL").withColumn(
            "end_date", date_of("window_end")
        )
        closings.append_batch(new_times, batch_id)
        yield closing_times


def _compute_closing_times(existing_times: DataFrame, placed: DataFrame) -> DataFrame:
    """For each ``window_end``, find the earliest landing time in windows starting then or later."""
    boundary_structs = F.array(
        F.struct(
            F.col("window_start").alias("window_end"),
            F.col("landed_at").alias("closed_at"),
        ),
        F.struct("window_end", F.lit(None).alias("closed_at")),
    )
    boundaries = (
        placed.select(F.inline(boundary_structs))
        .unionByName(existing_times)
        .groupBy("window_end")
        .agg(F.min("closed_at").alias("passed_at"))
        .withColumn("age", -epoch_minute(F.col("window_end")))
    )
    exceeds_task_limit = boundaries.count() > rows_per_task(placed.sparkSession)
    return apply_window_steps(
        boundaries,
        [],
        ["age"],
        {"closed_at": running_min("passed_at")},
        exceeds_task_limit,
    )


def _merge_eager_aggregates(aggregates: DataFrame, closings: DataFrame) -> DataFrame:
    """Merge open-window state with on-time partial aggregates, counting late bars as dropped."""
    is_late = F.col("landed_at") > F.col("closed_at")
    sum_columns = ("bar_count", "close_count", "close_sum")
    adjusted_aggregates = salted_join(aggregates, closings, "window_end").withColumns(
        {
            "dropped_bars": F.when(is_late, F.col("bar_count")),
            **{name: F.when(is_late, 0).otherwise(F.col(name)) for name in sum_columns},
        }
    )
    return _merge_aggregates(adjusted_aggregates, *_dropped_bar_aggregates())


def _aggregate_bars(bars: DataFrame, *extra_keys: str) -> DataFrame:
    return bars.groupBy("symbol", "ts", *extra_keys).agg(
        F.count("*").alias("bar_count"),
        F.count("close").alias("close_count"),
        F.sum("close").cast(SUM_TYPE).alias("close_sum"),
    )


def _to_report(aggregates: DataFrame) -> DataFrame:
    return aggregates.withColumns(
        {
            "avg_closing_price": mean_close().value(),
            "report_date": date_of("window_start"),
        }
    )


def _dropped_bar_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("dropped_bars"), F.lit(0)).alias("dropped_bars"),
        F.max("closed_at").alias("closed_at"),
    ]


def _merge_aggregates(aggregates: DataFrame, *extra_aggs: Column) -> DataFrame:
    return aggregates.groupBy(*WINDOW, "symbol").agg(
        F.sum("bar_count").alias("bar_count"),
        F.sum("close_count").alias("close_count"),
        F.sum("close_sum").cast(SUM_TYPE).alias("close_sum"),
        *extra_aggs,
    )
