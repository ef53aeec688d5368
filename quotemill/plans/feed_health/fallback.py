"""Fallback prices for failed quote service requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.clock import delay_seconds
from quotemill.functions.readings import with_pushdown_barrier
from quotemill.operators.joins import salted_join
from quotemill.operators.sequences import apply_window_steps, running_max
from quotemill.operators.sizes import in_hot_group
from quotemill.sources.bars import DELIVERY_ORDER, get_valid_bars
from quotemill.sources.responses import parse_responses
from quotemill.sources.tables import read_archive, read_responses
from quotemill.storage import materialize


def last_known_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest archived close as of each request that returned no bar."""
    responses = parse_responses(read_responses(spark, data_dir))
    failed = responses.withColumn(
        "failed", with_pushdown_barrier(F.col("outcome") != "bar")
    ).filter("failed")
    requests = materialize(failed.select("response_id", "symbol", "fetched_at"))
    return closes_as_of(requests, read_archive(spark, data_dir))


def closes_as_of(requests: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """As-of join each request to the valid bar with the latest ``ts`` landed by ``fetched_at``.

    Future-dated bars are ignored. Requests and deliveries are unioned into one timeline per
    symbol and the latest bar is forward-filled, which avoids a range join.
    """
    requested_bars = salted_join(
        raw_bars, requests.select("symbol").distinct(), "symbol", "left_semi"
    )
    deliveries = (
        get_valid_bars(requested_bars)
        .filter(delay_seconds() >= 0)
        .groupBy("symbol", F.col("landed_at").alias("moment"))
        .agg(F.max(F.struct("ts", *DELIVERY_ORDER, "close")).alias("bar"))
    )
    timeline = deliveries.unionByName(
        requests.withColumnRenamed("fetched_at", "moment"), allowMissingColumns=True
    )
    is_hot = in_hot_group(
        raw_bars.select("symbol").union(requests.select("symbol")), "symbol"
    )
    # Deliveries have a null response_id, so they sort before requests with the same timestamp.
    order_cols = ["moment", "response_id"]
    return (
        apply_window_steps(
            timeline, ["symbol"], order_cols, {"known": running_max("bar")}, is_hot
        )
        .filter("response_id IS NOT NULL")
        .select(
            "response_id",
            "symbol",
            F.col("moment").alias("fetched_at"),
            "known.ts",
            F.col("known.close").cast("double").alias("close"),
            "known.landed_at",
        )
    )
