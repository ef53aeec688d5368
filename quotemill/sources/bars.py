"""Parse, validate and deduplicate raw bars.

A *raw* bar has the unparsed fields ``symbol``, ``bar_time`` and ``price_data``, whether it comes
from the archive, a poll file or a response. Each stage takes raw bars and is stricter than the
previous one:

* *parsed*: every bar, with ``ts`` and the OHLCV values, each null if it cannot be parsed
* *timestamped*: has a symbol and a ``ts``
* *valid*: timestamped, with complete and consistent OHLCV values
* *final*: the latest valid delivery for its symbol and minute
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.readings import (
    PRICE_TYPE,
    with_pushdown_barrier,
    read_bar_time,
    read_price,
    read_volume,
)
from quotemill.sources.tables import repartition_small_input, read_archive

PRICES = ("open", "high", "low", "close")
NUMERIC_COLUMNS = (*PRICES, "volume")
BAR_KEY = ("symbol", "ts")
DELIVERY_ORDER = ("landed_at", "poll_id", "pos")

BAR_SCHEMA = (
    f"symbol string, ts timestamp_ntz, open {PRICE_TYPE}, high {PRICE_TYPE}, low {PRICE_TYPE}, "
    f"close {PRICE_TYPE}, volume bigint"
)


def parse_bars(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "ts": read_bar_time(F.col("bar_time")),
            **{name: read_price(F.col(f"price_data.{name}")) for name in PRICES},
            "volume": read_volume(F.col("price_data.volume")),
        }
    )


def validation_error() -> Column:
    """Return the first validation error for a parsed bar, or null if it is valid."""
    return F.expr("""
        CASE
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'bad_price'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
            WHEN low <= 0 OR least(open, close) < low OR greatest(open, close) > high
                THEN 'bad_range'
        END
        """)


def get_timestamped_bars(raw: DataFrame) -> DataFrame:
    return _with_non_null_column(
        parse_bars(raw.filter("symbol IS NOT NULL")), "ts", F.col("ts")
    )


def get_valid_bars(raw: DataFrame) -> DataFrame:
    return _with_non_null_column(
        parse_bars(raw), "ts", F.when(validation_error().isNull(), F.col("ts"))
    )


def get_invalid_bars(raw: DataFrame) -> DataFrame:
    """Return the bars rejected by ``get_valid_bars``, each with its ``reason``."""
    return _with_non_null_column(parse_bars(raw), "reason", validation_error())


def get_final_bars(
    raw: DataFrame, delivery_order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    return deduplicate_bars(
        get_valid_bars(raw), [F.desc(name) for name in delivery_order]
    )


def deduplicate_bars(bars: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first bar per symbol and minute, sorted by ``order_by``.

    Spark also applies the limit before the shuffle, so each task shuffles at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*BAR_KEY).orderBy(*order_by))
    return bars.withColumn("place", row_number).filter("place = 1").drop("place")


def read_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive and return the latest valid bar per symbol and minute."""
    archive = repartition_small_input(read_archive(spark, data_dir), "bar_time")
    return get_final_bars(archive).select(*BAR_KEY, *NUMERIC_COLUMNS)


def _with_non_null_column(bars: DataFrame, name: str, value: Column) -> DataFrame:
    """Set the column ``name`` to ``value`` and drop the rows where it is null."""
    return bars.withColumn(name, with_pushdown_barrier(value)).filter(
        F.col(name).isNotNull()
    )
