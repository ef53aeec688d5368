"""Quarantine invalid archived bars and deduplicate valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of
from quotemill.functions.indicators import as_doubles
from quotemill.sources.bars import (
    BAR_KEY,
    DELIVERY_ORDER,
    NUMERIC_COLUMNS,
    PRICES,
    get_invalid_bars,
    get_valid_bars,
)
from quotemill.sources.tables import SCHEMAS, read_archive
from quotemill.storage import Table, resolve_output_folder


def quarantine_invalid_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid archived bar with its raw values and first validation failure."""
    quarantine = Table(
        spark,
        resolve_output_folder(spark, "quarantine", output_dir),
        f"{SCHEMAS['landed_bars']}, reason string, landing_date date",
        partition_by=["landing_date"],
    )
    invalid_bars = get_invalid_bars(read_archive(spark, data_dir))
    quarantine.rebuild(invalid_bars.withColumn("landing_date", date_of("landed_at")))
    return quarantine.read().select("poll_id", "pos", "symbol", "bar_time", "reason")


def deduplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last delivered valid bar per symbol and minute, with delivery and version counts."""
    return summarize_deliveries(get_valid_bars(read_archive(spark, data_dir)))


def summarize_deliveries(bars: DataFrame) -> DataFrame:
    """Aggregate valid bars to their distinct versions, then to one row per symbol and minute."""
    versions = bars.groupBy(*BAR_KEY, *NUMERIC_COLUMNS).agg(
        F.max(F.struct(*DELIVERY_ORDER)).alias("delivery"),
        F.min("landed_at").alias("first_landed_at"),
        F.count("*").alias("deliveries"),
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.max(F.struct("delivery", *NUMERIC_COLUMNS)).alias("last"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
        )
        .select("*", "last.*")
        .select(
            *BAR_KEY,
            *as_doubles(*PRICES),
            "volume",
            "delivery.landed_at",
            "first_landed_at",
            "deliveries",
            "versions",
        )
    )
