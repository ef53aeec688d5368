"""Poller uptime, coverage and latency metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, delay_seconds, seconds_between
from quotemill.functions.readings import with_pushdown_barrier
from quotemill.operators.joins import salted_join
from quotemill.operators.sequences import (
    group_sum,
    apply_window_steps,
    position,
    lag_step,
    running_sum,
    cumulative_frame,
)
from quotemill.operators.sizes import in_hot_group
from quotemill.operators.strength import MIN_POLLS
from quotemill.operators.windows import (
    HOURS,
    MINUTES,
    TEN_MINUTES_EVERY_ONE,
    WINDOW,
    Windows,
)
from quotemill.sources.bars import get_timestamped_bars
from quotemill.sources.polls import parse_polls, explode_polls, is_first_poll_row
from quotemill.sources.responses import parse_responses
from quotemill.sources.tables import (
    read_archive,
    read_polls,
    read_responses,
    read_watchlists,
)
from quotemill.storage import materialize


def window_poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls, bars and symbols per sliding window, and flag windows eligible for RSI."""
    return count_polls_per_window(read_polls(spark, data_dir))


def count_polls_per_window(
    polls: DataFrame, windows: Windows = TEN_MINUTES_EVERY_ONE
) -> DataFrame:
    """Count each non-empty file as a poll, pre-aggregating by minute before assigning windows."""
    counts = {
        "poll_count": F.count_if(is_first_poll_row()),
        "barless_polls": F.count_if(F.col("pos").isNull()),
        "bar_count": F.count("pos"),
    }
    per_minute = (
        MINUTES.assign(
            explode_polls(polls.filter("file_text <> ''")), "landed_at", "minute"
        )
        .groupBy("minute_start", "symbol")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    return (
        windows.assign(per_minute, "minute_start")
        .groupBy(*WINDOW)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.count_distinct("symbol").alias("symbol_count"),
        )
        .withColumn("rsi_ready", F.col("poll_count") >= MIN_POLLS)
    )


def poller_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each poller's runs and downtime from file arrival times."""
    return find_runs(read_polls(spark, data_dir))


def find_runs(polls: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Sessionize each poller's files into runs, splitting on gaps longer than ``max_gap_minutes``.

    Only the first file in a minute can start a run, so runs are numbered over minutes, not files.
    """
    has_no_bars = F.coalesce(F.size("bars") <= 0, F.lit(True))
    files = parse_polls(polls).select(
        "poller_id", "landed_at", has_no_bars.alias("barless")
    )
    is_hot = in_hot_group(polls, "poller_id")
    with_gaps = apply_window_steps(
        files, ["poller_id"], ["landed_at"], {"before": lag_step("landed_at")}, is_hot
    ).withColumn("pause", seconds_between(F.col("before"), F.col("landed_at")))

    is_same_run = F.coalesce(F.col("pause") <= max_gap_minutes * 60, F.lit(False))
    gap_ms = F.floor(F.col("pause") * 1000).cast("bigint")
    agg_specs = {
        "run_start": (F.min, F.col("landed_at")),
        "run_end": (F.max, F.col("landed_at")),
        "file_count": (F.sum, F.lit(1)),
        "barless_files": (F.sum, F.col("barless").cast("int")),
        "longest_pause_ms": (F.max, F.when(is_same_run, gap_ms).otherwise(0)),
        "downtime_ms": (F.max, F.when(~is_same_run, gap_ms)),
    }
    window_spec = Window.partitionBy("poller_id").orderBy("minute_start")
    return (
        MINUTES.assign(with_gaps, "landed_at", "minute")
        .groupBy("poller_id", "minute_start")
        .agg(
            F.count_if(~is_same_run).alias("starts"),
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in agg_specs.items()
            ],
        )
        .withColumn("run_no", F.sum("starts").over(cumulative_frame(window_spec)))
        .groupBy("poller_id", "run_no")
        .agg(*[agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()])
        .drop("run_no")
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery counts and the longest streak of misses per poller and watchlist symbol."""
    return compute_coverage(
        read_polls(spark, data_dir), read_watchlists(spark, data_dir)
    )


def compute_coverage(polls: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute coverage over parseable files. Misses are gaps in a symbol's file sequence numbers."""
    is_hot = in_hot_group(polls, "poller_id")
    symbols = with_pushdown_barrier(F.array_distinct("bars.symbol")).alias("symbols")
    parsed = parse_polls(polls).select("poller_id", "landed_at", "poll_id", symbols)
    valid_polls = parsed.filter("symbols IS NOT NULL")
    files = materialize(
        apply_window_steps(
            valid_polls,
            ["poller_id"],
            ["landed_at", "poll_id"],
            {"no": position()},
            is_hot,
        )
    )

    key_cols = ["poller_id", "symbol"]
    deliveries = files.select(
        "poller_id", "landed_at", "no", F.explode("symbols").alias("symbol")
    )
    delivery_stats = (
        apply_window_steps(
            deliveries, key_cols, ["no"], {"no_before": lag_step("no")}, is_hot
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("delivered_count"),
            F.max(F.col("no") - F.coalesce("no_before", F.lit(0)) - 1).alias(
                "longest_gap"
            ),
            F.max("no").alias("last_no"),
            F.max("landed_at").alias("last_delivered_at"),
        )
    )
    poll_counts = files.groupBy("poller_id").agg(F.count("*").alias("poll_count"))
    return (
        salted_join(watchlists, poll_counts, "poller_id", "left")
        .join(delivery_stats, key_cols, "left")
        .fillna(0, ["poll_count", "delivered_count", "last_no"])
        .selectExpr(
            *key_cols,
            "poll_count",
            "delivered_count",
            "greatest(longest_gap, poll_count - last_no) AS longest_miss",
            "last_delivered_at",
        )
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bar arrival latency per poller and day, to help tune windows' allowed lateness."""
    return compute_latencies(read_archive(spark, data_dir))


def compute_latencies(raw_bars: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Compute latency statistics in whole seconds, with exact percentiles from a histogram."""
    key_cols = ["poller_id", "landing_date"]
    delay = F.col("delay")
    histogram = (
        get_timestamped_bars(raw_bars)
        .withColumns(
            {"landing_date": date_of("landed_at"), "delay": F.floor(delay_seconds())}
        )
        .groupBy(*key_cols, delay.cast("bigint").alias("delay"))
        .agg(F.count("*").alias("bars"))
    )

    def count_bars_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("bars")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, delay))

    steps = {"reached": running_sum("bars"), "total": group_sum("bars")}
    return (
        apply_window_steps(
            histogram, key_cols, ["delay"], steps, in_hot_group(raw_bars, "poller_id")
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("bars").alias("bar_count"),
            count_bars_if(delay < 0).alias("ahead_count"),
            count_bars_if(delay > late_after_seconds).alias("late_count"),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by poller, hour and outcome to show why symbols are missing from polls."""
    return (
        HOURS.assign(
            parse_responses(read_responses(spark, data_dir)), "fetched_at", "hour"
        )
        .groupBy("poller_id", F.col("hour_start").alias("fetch_hour"), "outcome")
        .agg(
            F.count("*").alias("response_count"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
    )
