"""Streaming alerts on the live feed. Both jobs require polls to be discovered in arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import (
    EPOCH,
    date_of,
    delay_seconds,
    minute_interval,
    timestamp_ntz_lit,
)
from quotemill.functions.readings import PRICE_TYPE
from quotemill.operators.strength import TRAILING_CLOSES, with_trailing_rsi
from quotemill.operators.windows import Windows
from quotemill.sources.bars import (
    BAR_KEY,
    DELIVERY_ORDER,
    deduplicate_bars,
    get_valid_bars,
)
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import extract_poll_bars, explode_polls
from quotemill.storage import Table, cached, resolve_output_folder
from quotemill.streaming.carry import MicroBatchState
from quotemill.streaming.runner import (
    CATCH_UP,
    Schedule,
    build_foreach_batch_writer,
    run_streams,
)


def stream_rsi_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert each time a symbol transitions to overbought or oversold."""
    output_dir = resolve_output_folder(spark, "rsi-alerts", output_dir)
    return run_rsi_alerts(spark, PollFolder.of_table(data_dir), output_dir)


def run_rsi_alerts(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Append RSI alerts to the log, keeping only each symbol's last ten accepted bars as state.

    A valid bar is accepted if it is not future-dated and is newer than all previously accepted
    bars for its symbol.
    """
    alert_log = Table(
        spark,
        f"{output_dir}/alerts",
        "symbol string, ts timestamp_ntz, signal string, rsi double, close double, "
        "landed_at timestamp_ntz, landing_date date, batch_id bigint",
        partition_by=["landing_date", "batch_id"],
    )
    state = MicroBatchState(
        spark,
        f"{output_dir}/recent_bars",
        "symbol string, ts timestamp_ntz, landed_at timestamp_ntz, poll_id bigint, pos int, "
        f"close {PRICE_TYPE}",
    )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        bars = get_valid_bars(extract_poll_bars(polls)).filter(delay_seconds() >= 0)
        with cached(
            _compute_accepted_readings(state.before(batch_id), bars)
        ) as readings:
            alerts = readings.filter(
                "is_new AND turned AND signal <> 'neutral'"
            ).withColumns(
                {
                    "close": F.col("close").cast("double"),
                    "landing_date": date_of("landed_at"),
                }
            )
            alert_log.append_batch(alerts, batch_id)
            state.save(readings.filter("is_recent"), batch_id)

    stream = feed.in_landing_order().stream(spark)
    run_streams(
        output_dir, schedule, alerts=build_foreach_batch_writer(stream, process_batch)
    )
    return alert_log.read().drop("landing_date", "batch_id")


def _compute_accepted_readings(previous_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the trailing RSI and signal transitions over stored and newly accepted bars.

    Only a minute's first delivery can be accepted, so bars are deduplicated to one row per
    symbol and minute before sorting.
    """
    candidates = deduplicate_bars(bars, DELIVERY_ORDER).select(
        *BAR_KEY, *DELIVERY_ORDER, "close"
    )
    symbol_window = Window.partitionBy("symbol").orderBy("is_new", *DELIVERY_ORDER)
    previous_max_ts = F.max("ts").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        previous_bars.withColumn("is_new", F.lit(False))
        .unionByName(candidates.withColumn("is_new", F.lit(True)))
        .withColumn("newest_before", previous_max_ts)
        .filter("newest_before IS NULL OR ts > newest_before")
        .transform(with_trailing_rsi, symbol_window)
        .withColumns(
            {
                "turned": ~F.col("signal").eqNullSafe(
                    F.lag("signal").over(symbol_window)
                ),
                "is_recent": F.lead("ts", TRAILING_CLOSES).over(symbol_window).isNull(),
            }
        )
    )


def stream_silent_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alarm when a symbol has no bars for over 10 minutes; close it when they resume."""
    output_dir = resolve_output_folder(spark, "silence-alarms", output_dir)
    return run_silence_alarms(spark, PollFolder.of_table(data_dir), output_dir)


def run_silence_alarms(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
    timeout_minutes: int = 10,
) -> DataFrame:
    """Upsert inactivity alarms, keeping only each symbol's last-seen time and alarm flag as state.

    Any bar counts as activity, valid or not, and any file advances the stream's current time.
    ``resumed_at`` is null while an alarm is open.
    """
    alarms = Table(
        spark,
        f"{output_dir}/alarms",
        "symbol string, last_heard_at timestamp_ntz, alarm_at timestamp_ntz, "
        "resumed_at timestamp_ntz, alarm_date date",
        partition_by=["alarm_date"],
    )
    state = MicroBatchState(
        spark,
        f"{output_dir}/last_heard",
        "symbol string, last_heard_at timestamp_ntz, raised boolean",
    )
    symbol_window = Window.partitionBy("symbol").orderBy("last_heard_at")

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        # A gap exceeding the timeout cannot fit in a window of that length, so only each
        # window's first and last arrivals matter.
        activity = (
            Windows(timeout_minutes, timeout_minutes)
            .assign(explode_polls(polls), "landed_at")
            .groupBy("symbol", "window_start")
            .agg(
                F.min("landed_at").alias("heard_at"),
                F.max("landed_at").alias("last_heard_at"),
            )
        )
        with cached(activity):
            stream_time = timestamp_ntz_lit(
                activity.agg(F.max("last_heard_at")).first()[0] or EPOCH
            )
            gaps = (
                activity.filter("symbol IS NOT NULL")
                .withColumn("raised", F.lit(False))
                .unionByName(state.before(batch_id), allowMissingColumns=True)
                .withColumn("resumed_at", F.lead("heard_at").over(symbol_window))
                .withColumn(
                    "alarm_at",
                    F.col("last_heard_at") + minute_interval(timeout_minutes),
                )
                .withColumn(
                    "silent", F.coalesce("resumed_at", stream_time) > F.col("alarm_at")
                )
            )
            updates = gaps.filter("silent AND (resumed_at IS NOT NULL OR NOT raised)")
            alarms.upsert(
                updates.withColumn("alarm_date", date_of("alarm_at")),
                ["symbol", "last_heard_at"],
            )
            open_gaps = gaps.filter("resumed_at IS NULL")
            state.save(
                open_gaps.withColumn("raised", F.expr("raised OR silent")), batch_id
            )

    stream = feed.in_landing_order().stream(spark)
    run_streams(
        output_dir, schedule, alarms=build_foreach_batch_writer(stream, process_batch)
    )
    return alarms.read().drop("alarm_date")
