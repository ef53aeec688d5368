"""Parse and serialize poll files: one JSON array of nested bars, with all values as strings.

[{"symbol": "ABC", "timestamp": "2024-03-12 09:41:00",
  "priceData": {"open": "1.10", "high": "1.20", "low": "1.00", "close": "1.15", "volume": "7"}}]
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.json_text import parse_json_strict
from quotemill.sources.tables import PRICE_DATA_TYPE

POLL_TEXT_SCHEMA = (
    f"array<struct<symbol:string,timestamp:string,priceData:{PRICE_DATA_TYPE}>>"
)


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse ``file_text`` into a ``bars`` column, which is null unless the file is well-formed.

    A well-formed file contains exactly one JSON array of objects; ``[]`` is well-formed.
    """
    bars = F.col("bars")
    has_only_objects = F.forall(bars, lambda bar: bar.isNotNull())
    parsed = polls.withColumn(
        "bars", parse_json_strict(F.col("file_text"), POLL_TEXT_SCHEMA)
    )
    return parsed.withColumn("bars", F.when(has_only_objects, bars))


def explode_polls(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per raw bar. A file without bars yields one row with null ``pos``.

    ``status`` is 'bar', or the reason there are no bars: 'no_bars', 'blank' or 'broken'.
    """
    status = (
        F.when(F.size("bars") > 0, "bar")
        .when(F.col("bars").isNotNull(), "no_bars")
        .when(F.col("file_text") == "", "blank")
        .otherwise("broken")
    )
    return (
        parse_polls(polls)
        .withColumn("status", status)
        .select(
            *polls.columns, "status", F.posexplode_outer("bars").alias("pos", "bar")
        )
        .select(
            *polls.columns,
            "status",
            "pos",
            "bar.symbol",
            F.col("bar.timestamp").alias("bar_time"),
            F.col("bar.priceData").alias("price_data"),
        )
    )


def extract_poll_bars(polls: DataFrame) -> DataFrame:
    """Extract raw bars from well-formed files, with the archive table's columns."""
    return (
        explode_polls(polls)
        .filter("pos IS NOT NULL")
        .drop("status", "file_name", "file_text")
    )


def is_first_poll_row() -> Column:
    """Return a predicate matching exactly one ``explode_polls`` row per non-empty file."""
    return (F.col("status") != "blank") & (F.coalesce("pos", F.lit(0)) == 0)


def bar_number() -> Column:
    """Return the 1-based bar position of an ``explode_polls`` row, or 0 if the file has no bars."""
    return F.coalesce(F.col("pos") + 1, F.lit(0)).alias("bar_no")


def to_polls(raw_bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Serialize raw bars to ``poll_files`` rows in ``pos`` order; the inverse of ``explode_polls``.

    Exact duplicates are removed and rows with a null ``pos`` add no bar, which can produce ``[]``.
    A poll's arrival time is that of its latest row. ``extra_keys`` are additional grouping columns
    that distinguish polls with the same id.
    """
    bar = F.struct(
        "symbol",
        F.col("bar_time").alias("timestamp"),
        F.col("price_data").alias("priceData"),
    )
    indexed_bar = F.when(F.col("pos").isNotNull(), F.struct("pos", bar.alias("bar")))
    bars = F.sort_array(F.collect_set(indexed_bar))["bar"]
    return raw_bars.groupBy("poll_id", *extra_keys).agg(
        F.min("poller_id").alias("poller_id"),
        F.format_string("poll_%d.json", "poll_id").alias("file_name"),
        F.max("landed_at").alias("landed_at"),
        F.to_json(bars, {"ignoreNullFields": "false"}).alias("file_text"),
    )
