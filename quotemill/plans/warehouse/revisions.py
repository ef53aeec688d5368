"""Version history (SCD Type 2) of every bar, for auditing the inputs of past reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.indicators import as_doubles
from quotemill.operators.sequences import (
    lead_step,
    apply_window_steps,
    position,
    lag_step,
)
from quotemill.operators.series import with_trade_date
from quotemill.operators.sizes import apply_with_skew_split, in_hot_group
from quotemill.sources.bars import (
    BAR_KEY,
    BAR_SCHEMA,
    DELIVERY_ORDER,
    NUMERIC_COLUMNS,
    PRICES,
    get_valid_bars,
)
from quotemill.sources.tables import read_archive
from quotemill.storage import Table, resolve_output_folder


def bar_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each bar with its validity interval."""
    history = Table(
        spark,
        resolve_output_folder(spark, "bar-versions", output_dir),
        f"{BAR_SCHEMA}, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "trade_date date",
        partition_by=["trade_date"],
        sort_by=[*BAR_KEY, "version_no"],
    )
    history.rebuild(with_trade_date(build_bar_versions(read_archive(spark, data_dir))))
    return history.read().select(
        *BAR_KEY, "version_no", *as_doubles(*PRICES), "volume", "valid_from", "valid_to"
    )


def build_bar_versions(raw: DataFrame) -> DataFrame:
    """Create a version for each valid delivery whose OHLCV values differ from the previous one.

    Versions are numbered from 1, and reverting to earlier values creates a new version.
    ``valid_to`` is null for the current version.
    """
    return apply_with_skew_split(
        raw, in_hot_group(raw, "symbol", "bar_time"), _compute_versions
    )


def _compute_versions(raw: DataFrame, hot: bool) -> DataFrame:
    deliveries = get_valid_bars(raw).select(
        *BAR_KEY, *DELIVERY_ORDER, F.struct(*NUMERIC_COLUMNS).alias("numbers")
    )
    if hot:
        # Exact duplicates never create a version, and may be the only cause of the skew.
        deliveries = deliveries.distinct()
    lagged_deliveries = apply_window_steps(
        deliveries, BAR_KEY, DELIVERY_ORDER, {"before": lag_step("numbers")}, hot
    )
    changes = lagged_deliveries.filter("numbers IS DISTINCT FROM before").drop("before")
    steps = {"version_no": position(), "valid_to": lead_step("landed_at")}
    return apply_window_steps(changes, BAR_KEY, DELIVERY_ORDER, steps, hot).select(
        *BAR_KEY,
        F.col("version_no").cast("int"),
        "numbers.*",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
    )
