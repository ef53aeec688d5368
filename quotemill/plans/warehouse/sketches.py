"""Approximate aggregations that merge fixed-size sketches to avoid shuffling bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of
from quotemill.operators.windows import HOURS
from quotemill.sources.bars import get_timestamped_bars, get_valid_bars
from quotemill.sources.tables import read_archive
from quotemill.storage import Table, resolve_output_folder

VOLUME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most 1/1000 of the row count.
QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's minute-volume quantiles, for use as thresholds for unusual trading."""
    quantiles = F.percentile_approx(
        "volume", list(VOLUME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_valid_bars(read_archive(spark, data_dir))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bar_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(VOLUME_QUANTILES)
            ],
            F.max("volume").alias("max_volume"),
        )
    )


def approx_distinct_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct symbols and bars that landed per hour, per day and overall.

    Hourly sketches are stored, and all estimates are computed from those sketches alone.
    """
    sketches = Table(
        spark,
        resolve_output_folder(spark, "hourly-sketches", output_dir),
        "hour_start timestamp_ntz, deliveries bigint, symbols binary, bars binary, "
        "landing_date date",
        partition_by=["landing_date"],
    )
    sketches.rebuild(
        build_hourly_sketches(get_timestamped_bars(read_archive(spark, data_dir)))
    )
    return estimate_by_period(sketches.read())


def build_hourly_sketches(bars: DataFrame) -> DataFrame:
    return (
        HOURS.assign(bars, "landed_at", "hour")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg(F.xxhash64("symbol"), HLL_LG_CONFIG_K).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "ts"), HLL_LG_CONFIG_K).alias("bars"),
        )
        .withColumn("landing_date", date_of("hour_start"))
    )


def estimate_by_period(sketches: DataFrame) -> DataFrame:
    hour = F.col("hour_start").cast("string")
    period_labels = F.array(
        F.substring(hour, 1, 13), F.substring(hour, 1, 10), F.lit("all")
    )
    return (
        sketches.withColumn("period_label", F.explode(period_labels))
        .groupBy("period_label")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_estimate"),
        )
    )
