"""Approximate daily heavy hitters by traded volume, tracked with a fixed number of counters.

This is the weighted Misra-Gries summary; see Agarwal et al., "Mergeable Summaries" (2012).
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of
from quotemill.sources.bars import get_valid_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import extract_poll_bars
from quotemill.storage import Table, cached, resolve_output_folder
from quotemill.streaming.runner import (
    CATCH_UP,
    Schedule,
    build_foreach_batch_writer,
    run_streams,
)

# A counter underestimates by at most daily volume / (MAX_COUNTERS + 1), or 0.4% of daily volume.
MAX_COUNTERS = 249


def approx_most_traded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find every symbol with at least 1% of daily volume, in memory independent of symbol count."""
    output_dir = resolve_output_folder(spark, "most-traded", output_dir)
    return run_most_traded(spark, PollFolder.of_table(data_dir), output_dir)


def run_most_traded(
    spark: SparkSession,
    feed: PollFolder,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> DataFrame:
    """Return the symbols that may have reached 1% of daily volume; each has at least 0.6%.

    The summary table is append-only: each micro-batch adds one summary per date it has bars for.
    """
    summary_table = Table(
        spark,
        f"{output_dir}/summary",
        "landing_date date, symbol string, volume bigint, batch_id bigint",
        partition_by=["landing_date", "batch_id"],
    )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        # Emit each bar twice: under its symbol, and under a null symbol for the exact daily total.
        volumes = get_valid_bars(extract_poll_bars(polls)).select(
            date_of("landed_at").alias("landing_date"),
            F.explode(F.array("symbol", F.lit(None))).alias("symbol"),
            "volume",
        )
        with cached(_summarize_partitions(volumes)) as counters:
            summary_table.append_batch(_merge_summaries(counters), batch_id)

    run_streams(
        output_dir,
        schedule,
        summary=build_foreach_batch_writer(feed.stream(spark), process_batch),
    )

    date_window = Window.partitionBy("landing_date")
    is_total = F.col("symbol").isNull()
    volume = F.col("volume")
    return (
        _merge_summaries(summary_table.read())
        .withColumn("day_volume", F.sum(F.when(is_total, volume)).over(date_window))
        .withColumn("counted", F.sum(F.when(~is_total, volume)).over(date_window))
        .withColumn(
            "shortfall", F.expr(f"(day_volume - counted) DIV {MAX_COUNTERS + 1}")
        )
        .filter(~is_total & F.expr("volume + shortfall >= (day_volume + 99) DIV 100"))
        .selectExpr("landing_date", "symbol", "volume AS volume_estimate", "day_volume")
    )


def _summarize_partitions(volumes: DataFrame) -> DataFrame:
    """Reduce each partition to one summary per date before the shuffle."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters_by_date = {}
        for batch in batches:
            for date in batch["landing_date"].unique():
                date_batch = batch.filter(pc.equal(batch["landing_date"], date))
                combined = pa.Table.from_batches(
                    [date_batch, *counters_by_date.get(date, [])]
                )
                sums = combined.group_by(["landing_date", "symbol"]).aggregate(
                    [("volume", "sum")]
                )
                volume = sums["volume_sum"]
                has_symbol = sums["symbol"].is_valid()
                sorted_volumes = volume.filter(has_symbol).sort("descending")
                if len(sorted_volumes) > MAX_COUNTERS:
                    volume = pc.if_else(
                        has_symbol,
                        pc.subtract(volume, sorted_volumes[MAX_COUNTERS]),
                        volume,
                    )
                summary = pa.table(
                    [sums["landing_date"], sums["symbol"], volume], schema=batch.schema
                )
                counters_by_date[date] = summary.filter(
                    pc.greater(volume, 0)
                ).to_batches()
        for counters in counters_by_date.values():
            yield from counters

    return volumes.mapInArrow(summarize, volumes.schema)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    sums = summaries.groupBy("landing_date", "symbol").agg(
        F.sum("volume").alias("volume")
    )
    return _prune_counters(sums.filter("symbol IS NOT NULL")).unionByName(
        sums.filter("symbol IS NULL")
    )


def _prune_counters(counters: DataFrame) -> DataFrame:
    """Subtract each date's largest evicted count from its counters, keeping the positive ones."""
    rank_window = Window.partitionBy("landing_date").orderBy(F.desc("volume"), "symbol")
    evicted_volume = F.when(F.col("place") > MAX_COUNTERS, F.col("volume")).otherwise(0)
    return (
        counters.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= MAX_COUNTERS + 1)
        .withColumn(
            "cut", F.max(evicted_volume).over(Window.partitionBy("landing_date"))
        )
        .selectExpr("landing_date", "symbol", "volume - cut AS volume")
        .filter("volume > 0")
    )
