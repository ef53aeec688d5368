"""The stored bar table: one bar per symbol and minute, partitioned by trade date and hour.

The table is seeded from the archive. Upserts and backfills are idempotent and write only the
affected partitions. They record the keys in a change log before writing, so that derived tables
can refresh incrementally regardless of which job made the change.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import date_of
from quotemill.functions.indicators import as_doubles, mean_close
from quotemill.operators.series import with_trade_date
from quotemill.operators.windows import WINDOW, totals
from quotemill.sources.bars import (
    BAR_KEY,
    BAR_SCHEMA,
    NUMERIC_COLUMNS,
    PRICES,
    get_final_bars,
)
from quotemill.sources.polls import extract_poll_bars
from quotemill.sources.responses import RESPONSE_ORDER, extract_response_bars
from quotemill.sources.tables import read_archive, read_polls, read_responses
from quotemill.storage import (
    Table,
    cached,
    materialize,
    list_folder,
    create_empty_df,
    resolve_output_folder,
)

KEY_SCHEMA = "symbol string, ts timestamp_ntz"


def upsert_bar_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new polls into the bar table: insert new bars, apply revisions and skip stale bars.

    Returns the full table. ``merge_action`` indicates how each bar relates to the archive.
    """
    table = get_or_create_bar_table(
        spark, data_dir, resolve_output_folder(spark, "warehouse", output_dir)
    )
    upsert_bars(table, read_polled_bars(spark, data_dir))
    return table.read().select(
        *BAR_KEY, *as_doubles(*PRICES), "volume", "landed_at", "merge_action"
    )


def backfill_missing_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing bars from the history in raw responses, leaving existing bars unchanged.

    Returns the counts of existing and backfilled bars per symbol and date.
    """
    table = get_or_create_bar_table(
        spark, data_dir, resolve_output_folder(spark, "warehouse", output_dir)
    )
    insert_missing(table, read_response_bars(spark, data_dir))

    is_backfilled = F.col("merge_action") == "backfilled"
    return (
        table.read()
        .groupBy("symbol", "trade_date")
        .agg(
            F.count_if(~is_backfilled).alias("archived_bars"),
            F.count_if(is_backfilled).alias("added_bars"),
            *totals(),
        )
        .withColumn("avg_close", mean_close().value())
        .select(
            "symbol",
            "trade_date",
            "archived_bars",
            "added_bars",
            "total_volume",
            "avg_close",
        )
    )


def read_polled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read final bars from the newly landed polls."""
    return get_final_bars(extract_poll_bars(read_polls(spark, data_dir)))


def read_response_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read final bars from the history in raw responses."""
    response_bars = get_final_bars(
        extract_response_bars(read_responses(spark, data_dir)), RESPONSE_ORDER
    )
    return response_bars.withColumnRenamed("fetched_at", "landed_at")


def get_or_create_bar_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> Table:
    """Return the bar table, seeding it with the archive's final bars if it doesn't exist."""
    table = Table(
        spark,
        f"{warehouse_dir}/bars",
        f"{BAR_SCHEMA}, landed_at timestamp_ntz, merge_action string, trade_date date, hour int",
        partition_by=["trade_date", "hour"],
        sort_by=BAR_KEY,
    )
    archived_bars = _to_storage_schema(get_final_bars(read_archive(spark, data_dir)))
    table.seed(archived_bars.withColumn("merge_action", F.lit("kept")))
    return table


def upsert_bars(table: Table, changes: DataFrame) -> None:
    """Insert or replace final bars, unless the existing bar landed later."""
    with cached(_to_storage_schema(changes)) as incoming:
        existing = table.read(table.partitions_of(incoming)).selectExpr(
            *BAR_KEY,
            "landed_at AS stored_at",
            "merge_action IN ('kept', 'updated') AS archived",
        )
        upserts = (
            incoming.join(existing, list(BAR_KEY), "left")
            .filter("stored_at IS NULL OR landed_at >= stored_at")
            .withColumn(
                "merge_action",
                F.when(F.col("archived"), "updated").otherwise("inserted"),
            )
        )
        logged_changes = _log_changes(table, upserts)
    table.upsert(logged_changes, BAR_KEY, listed_in=logged_changes)


def insert_missing(table: Table, candidates: DataFrame) -> None:
    """Append final bars whose key is not yet in the table, without rewriting any files."""
    with cached(_to_storage_schema(candidates)) as incoming:
        existing = table.read(table.partitions_of(incoming))
        missing = incoming.join(existing, list(BAR_KEY), "left_anti")
        table.append(
            _log_changes(table, missing.withColumn("merge_action", F.lit("backfilled")))
        )


@contextmanager
def changes_for(derived: Table, bars: Table) -> Iterator[DataFrame]:
    """Yield the changed bar keys pending for ``derived``, and mark them processed on success."""
    log_dir = f"{bars.path}/_changes"
    pending = set(list_folder(bars.spark, log_dir)) - set(
        list_folder(bars.spark, f"{derived.path}/_seen")
    )
    if pending:
        yield bars.spark.read.schema(KEY_SCHEMA).parquet(
            *[f"{log_dir}/{entry}" for entry in pending]
        )
    else:
        yield create_empty_df(bars.spark, KEY_SCHEMA)
    for entry in pending:
        derived.mark(f"seen/{entry}")


def get_bars_for_window_dates(bars: Table, windows: DataFrame) -> DataFrame:
    """Read the bar table's partitions for the dates on which ``windows`` start or end."""
    boundary_dates = F.explode(F.array(*map(date_of, WINDOW))).alias("trade_date")
    return bars.read(bars.partitions_of(windows.select(boundary_dates)))


def with_report_hour(windows: DataFrame) -> DataFrame:
    """Add ``report_date`` and ``hour``, the partition columns of the derived tables."""
    start_col = "window_start"
    return windows.withColumns(
        {"report_date": date_of(start_col), "hour": F.hour(start_col)}
    )


def _log_changes(table: Table, changes: DataFrame) -> DataFrame:
    changes = materialize(changes.select(*table.columns))
    changes.select(*BAR_KEY).write.parquet(f"{table.path}/_changes/{uuid.uuid4().hex}")
    return changes


def _to_storage_schema(bars: DataFrame) -> DataFrame:
    return with_trade_date(
        bars.select(*BAR_KEY, *NUMERIC_COLUMNS, "landed_at", F.hour("ts").alias("hour"))
    )
