"""Streaming bar tables: all valid deliveries, deduplicated bars and the latest bar per symbol."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of, delay_seconds
from quotemill.functions.indicators import as_doubles
from quotemill.operators.series import with_trade_date
from quotemill.operators.sizes import rows_per_task
from quotemill.sources.bars import (
    BAR_KEY,
    BAR_SCHEMA,
    DELIVERY_ORDER,
    NUMERIC_COLUMNS,
    PRICES,
    validation_error,
    deduplicate_bars,
    parse_bars,
    get_valid_bars,
)
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import extract_poll_bars, explode_polls
from quotemill.sources.tables import SCHEMAS
from quotemill.storage import Table, cached, resolve_output_folder
from quotemill.streaming.runner import (
    CATCH_UP,
    Schedule,
    build_foreach_batch_writer,
    run_streams,
)

DELIVERED_BAR_SCHEMA = f"{BAR_SCHEMA}, poll_id bigint, landed_at timestamp_ntz"
# Interval between full quote board snapshots. Other micro-batches write only changed rows.
BATCHES_PER_SNAPSHOT = 30
# Number of micro-batches whose emitted bar keys are compacted together.
BATCHES_PER_BUNDLE = 30


def load_bar_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed polls into a typed table for all analyses, and summarize it by day and symbol."""
    output_dir = resolve_output_folder(spark, "loaded-bars", output_dir)
    return (
        run_bar_loader(spark, PollFolder.of_table(data_dir), output_dir)
        .groupBy("trade_date", "symbol")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("ts").alias("minute_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("low").cast("double").alias("low"),
            F.max("high").cast("double").alias("high"),
            F.sum("volume").alias("total_volume"),
        )
    )


def run_bar_loader(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Append every valid delivery to ``bars``, and return that table.

    Invalid bars go to ``quarantine/bars`` with their raw values and a reason. Blank or malformed
    files go to ``quarantine/files`` with their raw text.
    """

    def build_table(name: str, schema: str, date_column: str) -> Table:
        full_schema = f"{schema}, {date_column} date, batch_id bigint"
        return Table(
            spark, f"{output_dir}/{name}", full_schema, [date_column, "batch_id"]
        )

    bars_table = build_table("bars", DELIVERED_BAR_SCHEMA, "trade_date")
    bar_quarantine = build_table(
        "quarantine/bars", f"{SCHEMAS['landed_bars']}, reason string", "landing_date"
    )
    file_quarantine = build_table(
        "quarantine/files", f"{SCHEMAS['poll_files']}, status string", "landing_date"
    )
    is_bar = F.col("status") == "bar"
    is_valid = F.col("reason").isNull()
    is_bad_file = F.col("status").isin("blank", "broken")

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        validated = (
            with_trade_date(parse_bars(explode_polls(polls)))
            .withColumns(
                {"reason": validation_error(), "landing_date": date_of("landed_at")}
            )
            # Only quarantined rows need their raw text, so null it out elsewhere before caching.
            .withColumn("file_text", F.when(is_bad_file, F.col("file_text")))
            .withColumn("price_data", F.when(~is_valid, F.col("price_data")))
        )
        with cached(validated):
            bars_table.append_batch(validated.filter(is_bar & is_valid), batch_id)
            bar_quarantine.append_batch(validated.filter(is_bar & ~is_valid), batch_id)
            file_quarantine.append_batch(validated.filter(is_bad_file), batch_id)

    run_streams(
        output_dir,
        schedule,
        load=build_foreach_batch_writer(feed.stream(spark), process_batch),
    )
    return bars_table.read().drop("batch_id")


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live feed, emitting each symbol and minute exactly once."""
    output_dir = resolve_output_folder(spark, "first-deliveries", output_dir)
    return run_first_deliveries(spark, PollFolder.of_table(data_dir), output_dir)


def run_first_deliveries(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Append the first valid delivery of each bar. Polls must be discovered in landing order.

    Duplicates are dropped however late they arrive, so no watermark could evict ``dropDuplicates``
    state. Seen keys are stored in tables instead: the output of recent micro-batches, plus a
    compacted table of all earlier keys. Each micro-batch reads only the date partitions of its own
    bars, and shuffles only the keys with matching minutes.
    """
    bars_table = Table(
        spark,
        f"{output_dir}/bars",
        f"{DELIVERED_BAR_SCHEMA}, trade_date date, batch_id bigint",
        partition_by=["trade_date", "batch_id"],
        sort_by=["ts"],
    )
    compacted_keys = replace(
        bars_table,
        path=f"{output_dir}/passed_keys",
        schema="symbol string, ts timestamp_ntz, trade_date date, batch_id bigint",
    )

    def read_seen_keys(batch_id: int, dates: list[str]) -> DataFrame:
        uncompacted_batch_ids = range(
            batch_id - batch_id % BATCHES_PER_BUNDLE, batch_id
        )
        recent_bars = bars_table.read_scope(
            trade_date=dates, batch_id=uncompacted_batch_ids
        )
        return recent_bars.select(*BAR_KEY).union(
            compacted_keys.read(dates).select(*BAR_KEY)
        )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_BUNDLE == 0:
            completed_ids = range(batch_id - BATCHES_PER_BUNDLE, batch_id)
            compacted_keys.append_batch(
                bars_table.read_scope(batch_id=completed_ids), batch_id
            )
        deduped = deduplicate_bars(
            get_valid_bars(extract_poll_bars(polls)), DELIVERY_ORDER
        ).select(
            *BAR_KEY,
            *NUMERIC_COLUMNS,
            "poll_id",
            "landed_at",
            date_of("ts").alias("trade_date"),
        )
        with cached(deduped):
            seen_keys = read_seen_keys(batch_id, bars_table.partitions_of(deduped))
            minutes = deduped.select("ts").distinct()
            if minutes.count() <= rows_per_task(spark):
                seen_keys = seen_keys.join(F.broadcast(minutes), "ts", "left_semi")
            bars_table.append_batch(
                deduped.join(seen_keys, list(BAR_KEY), "left_anti"), batch_id
            )

    stream = feed.in_landing_order().stream(spark)
    run_streams(
        output_dir, schedule, firsts=build_foreach_batch_writer(stream, process_batch)
    )
    return bars_table.read().select(
        *BAR_KEY, *as_doubles(*PRICES), "volume", "poll_id", "landed_at"
    )


def stream_latest_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live quote board with the latest bar per symbol, updated as polls land."""
    output_dir = resolve_output_folder(spark, "quote-board", output_dir)
    return run_quote_board(spark, PollFolder.of_table(data_dir), output_dir)


def run_quote_board(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Keep the last delivery of each symbol's latest minute, regardless of poll discovery order.

    Future-dated bars are excluded. Streaming state is one row per symbol. Micro-batches write
    changed rows to a ring buffer of ``slot`` partitions, which always holds a full snapshot outside
    the slot being overwritten. Each symbol's current row is the one with the highest ``bars_seen``.
    """
    board_table = Table(
        spark,
        f"{output_dir}/board",
        f"{BAR_SCHEMA}, landed_at timestamp_ntz, bars_seen bigint, slot int",
        partition_by=["slot"],
        sort_by=["symbol"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % (2 * BATCHES_PER_SNAPSHOT)
        if batch_id % BATCHES_PER_SNAPSHOT == 0:
            other_slots = board_table.read().filter(F.col("slot") != slot)
            batch_df = _get_latest_rows(
                batch_df.unionByName(other_slots, allowMissingColumns=True)
            )
        board_table.replace_partitions(batch_df.withColumn("slot", F.lit(slot)))

    writer = (
        get_valid_bars(extract_poll_bars(feed.stream(spark)))
        .filter(delay_seconds() >= 0)
        .groupBy("symbol")
        .agg(
            F.max(F.struct("ts", *DELIVERY_ORDER, *NUMERIC_COLUMNS)).alias("newest"),
            F.count("*").alias("bars_seen"),
        )
        .select("symbol", "newest.*", "bars_seen")
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    run_streams(output_dir, schedule, board=writer)
    quotes = _get_latest_rows(board_table.read())
    return quotes.select(
        *BAR_KEY, *as_doubles(*PRICES), "volume", "landed_at", "bars_seen"
    )


def _get_latest_rows(versions: DataFrame) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("bars_seen"))
    )
    return versions.withColumn("age", recency_rank).filter("age = 1").drop("age")
