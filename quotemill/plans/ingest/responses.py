"""Convert raw quote service responses to polls and bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.indicators import as_doubles
from quotemill.operators.joins import salted_join
from quotemill.sources.bars import BAR_KEY, NUMERIC_COLUMNS, PRICES, get_valid_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import bar_number, explode_polls, to_polls
from quotemill.sources.responses import (
    RESPONSE_ORDER,
    parse_responses,
    extract_response_bars,
)
from quotemill.sources.tables import read_responses, read_watchlists
from quotemill.storage import resolve_output_folder


def responses_to_poll_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each poll with the latest bar for every watchlist symbol, as the poller does.

    Streaming jobs can use the output folder as a source. Returns the landed bars as raw strings.
    """
    landing_folder = PollFolder(
        resolve_output_folder(spark, "landed-polls", output_dir)
    )
    responses = read_responses(spark, data_dir)
    watchlists = read_watchlists(spark, data_dir)
    landing_folder.land_new(assemble_polls(responses, watchlists))
    return explode_polls(landing_folder.landed(spark)).select(
        "poll_id", bar_number(), "symbol", "bar_time", "price_data.*"
    )


def assemble_polls(
    responses: DataFrame, watchlists: DataFrame | None = None
) -> DataFrame:
    """Build one poll per ``poll_id`` from the latest bar of each response, in request order.

    With ``watchlists``, only symbols on the requesting poller's watchlist are included. A poll
    with no usable responses is ``[]``. A poll's arrival time is its last response's fetch time.
    """
    return to_polls(extract_latest_bars(responses, watchlists))


def extract_latest_bars(
    responses: DataFrame, watchlists: DataFrame | None
) -> DataFrame:
    """Extract each response's latest raw bar for `to_polls`; ``pos`` is null if it is excluded."""
    parsed = parse_responses(responses).drop("series", "outcome")
    is_usable = F.col("newest").isNotNull()
    if watchlists is not None:
        join_key = F.struct("poller_id", "symbol").alias("entry")
        watchlist_keys = watchlists.select(join_key, F.lit(True).alias("listed"))
        parsed = salted_join(
            parsed.select("*", join_key), watchlist_keys, "entry", "left"
        )
        is_usable &= F.col("listed")
    return parsed.select(
        "response_id",
        "poll_id",
        "poller_id",
        F.col("fetched_at").alias("landed_at"),
        F.when(is_usable, F.col("response_id")).alias("pos"),
        "symbol",
        "newest.*",
    )


def response_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full bar history from responses, not just the latest bars stored in polls.

    Returns the latest valid values per symbol and minute, and the number of times it was served.
    """
    return (
        get_valid_bars(extract_response_bars(read_responses(spark, data_dir)))
        .groupBy(*BAR_KEY)
        .agg(
            F.max(F.struct(*RESPONSE_ORDER, *NUMERIC_COLUMNS)).alias("last"),
            F.count("*").alias("times_served"),
        )
        .select(*BAR_KEY, "last.*", "times_served")
        .select(*BAR_KEY, *as_doubles(*PRICES), "volume", "response_id", "times_served")
    )
