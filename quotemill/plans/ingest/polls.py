"""Parse, export and compact poll files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of
from quotemill.functions.indicators import as_doubles
from quotemill.sources.bars import PRICES, parse_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import bar_number, parse_polls, explode_polls, to_polls
from quotemill.sources.tables import (
    SCHEMAS,
    read_archive,
    read_polls,
    read_table,
    small_splits,
)
from quotemill.storage import Table, resolve_output_folder


def parse_poll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse poll files into typed bars, with a placeholder row for each file without bars.

    No records are dropped: unparseable values become null, and a file that is ``[]``, blank or
    malformed produces one row with ``bar_no`` 0 and the corresponding ``status``.
    """
    return parse_bars(explode_polls(read_polls(spark, data_dir))).select(
        "poll_id",
        bar_number(),
        "landed_at",
        "status",
        "symbol",
        "bar_time",
        "ts",
        *as_doubles(*PRICES),
        "volume",
    )


def export_nested_polls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the archive as polls, one JSON array per line, for replay or downstream consumers.

    Raw strings are preserved, even if invalid, and polls loaded more than once are deduplicated.
    Uncompressed output (``compression="none"``) is ten times the size of the archive.
    """
    export_folder = PollFolder(
        resolve_output_folder(spark, "exported-polls", output_dir),
        compression=compression,
    )
    with small_splits(spark):
        export_folder.land_new(to_polls(read_archive(spark, data_dir)))
    return parse_polls(export_folder.landed(spark)).select(
        "poll_id",
        F.size("bars").cast("bigint").alias("bar_count"),
        F.try_element_at("bars", F.lit(1))["symbol"].alias("first_symbol"),
        F.try_element_at("bars", F.lit(-1))["symbol"].alias("last_symbol"),
        F.col("file_text").alias("json_text"),
    )


def compact_poll_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact small poll files into a few large files per day and return a manifest."""
    output_path = resolve_output_folder(spark, "packed-polls", output_dir)
    return build_manifest(
        pack_polls(read_table(spark, data_dir, "poll_files"), output_path)
    )


def pack_polls(polls: DataFrame, output_path: str) -> DataFrame:
    """Write all polls verbatim, even malformed ones, to ``output_path``; return the full table.

    Date partitions are overwritten, so ``polls`` must contain every poll for the dates it covers.
    """
    table = Table(
        polls.sparkSession,
        output_path,
        f"{SCHEMAS['poll_files']}, landing_date date",
        partition_by=["landing_date"],
        sort_by=["poller_id", "landed_at"],
    )
    table.replace_partitions(polls.withColumn("landing_date", date_of("landed_at")))
    return table.read()


def build_manifest(compacted_polls: DataFrame) -> DataFrame:
    """Compute file counts and sizes per day and poller, shuffling SHA-256 digests, not full text."""
    return compacted_polls.groupBy("landing_date", "poller_id").agg(
        F.count("*").alias("file_count"),
        F.count_distinct(F.sha2("file_text", 256)).alias("distinct_texts"),
        F.sum(F.octet_length("file_text")).alias("total_bytes"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
