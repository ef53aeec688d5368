"""Parse quote service responses: JSON objects with dynamic keys, one of which holds recent bars.

{"Meta Data": {...}, "Time Series (1min)": {"2024-03-12 09:51:00": {"1. open": "1.10", ...}}}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.json_text import STANDARD_JSON, parse_json_strict
from quotemill.functions.readings import read_bar_time
from quotemill.sources.tables import PRICE_DATA_TYPE

RESPONSE_ORDER = ("fetched_at", "response_id")

# The service's time series key prefix and the field names of each series entry.
SERIES_KEY_PREFIX = "Time"
ENTRY_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

SERIES_SCHEMA = "map<string,struct<{}>>".format(
    ",".join(f"`{n}`:string" for n in ENTRY_FIELDS)
)
RAW_BARS_TYPE = f"array<struct<bar_time:string,price_data:{PRICE_DATA_TYPE}>>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` and replace it with the following columns.

    * ``series``: the series entries as structs of ``bar_time`` and ``price_data``, or null
    * ``newest``: the entry with the latest parseable timestamp, regardless of position, or null
    * ``outcome``: 'bar' if such an entry exists, otherwise the stage at which parsing failed:
      'no_body', 'broken', 'no_series' or 'no_bar'
    """
    members = F.map_entries(parse_json_strict(F.col("body"), "map<string,string>"))
    series_member = F.get(
        F.filter("members", lambda m: m["key"].startswith(SERIES_KEY_PREFIX)), 0
    )
    series = F.map_entries(
        F.from_json("series_member.value", SERIES_SCHEMA, STANDARD_JSON)
    )
    outcome = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("members").isNull(), "broken")
        .when(F.col("series_member").isNull(), "no_series")
        .when(F.exists("series", _has_parseable_time), "bar")
        .otherwise("no_bar")
    )
    # Parseable timestamps are fixed-width, so lexicographic order matches chronological order.
    latest_entry = F.array_max(F.filter("series", _has_parseable_time))
    return (
        responses.withColumn("members", members)
        .withColumn("series_member", series_member)
        .withColumn("series", series.cast(RAW_BARS_TYPE))
        .withColumns({"newest": latest_entry, "outcome": outcome})
        .drop("body", "members", "series_member")
    )


def extract_response_bars(responses: DataFrame) -> DataFrame:
    """Extract each series entry as a raw bar for the requested symbol."""
    entries = parse_responses(responses).select(
        *RESPONSE_ORDER, "symbol", F.inline_outer("series")
    )
    # With an inner explode, Spark infers an extra filter that would parse each body again.
    return entries.filter("bar_time IS NOT NULL")


def _has_parseable_time(entry: Column) -> Column:
    return read_bar_time(entry["bar_time"]).isNotNull()
