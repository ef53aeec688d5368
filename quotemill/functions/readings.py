"""Parse a quote's string fields into typed values. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(13,4)"

# Accepted formats. A plain cast would also accept "1e3", "NaN", "+5" or "2024-3-6".
PRICE_PATTERN = r"\A *-?[0-9]{1,9}(?:\.[0-9]{1,4})? *\z"
VOLUME_PATTERN = r"\A *-?[0-9]{1,12} *\z"
BAR_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:00\z"


def read_price(text: Column) -> Column:
    """Parse a decimal with up to nine integer digits and four decimal places."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def read_volume(text: Column) -> Column:
    """Parse an integer with up to twelve digits."""
    return F.when(text.rlike(VOLUME_PATTERN), text.try_cast("bigint"))


def read_bar_time(text: Column) -> Column:
    """Parse a valid, minute-aligned timestamp in exchange local time."""
    return F.when(text.rlike(BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression to block predicate pushdown through it.

    When Spark pushes a filter below a projection, it re-parses the text for each column reference,
    which can triple the cost of a scan. Filters on the output of ``explode`` can't be pushed down.
    """
    return F.explode(F.array(expr))
