"""Detect bars that are well-formed but almost certainly contain a price error.

Uses a Hampel filter with a per-symbol scale. The scale is estimated from valid bars only, but every
bar with a parseable price is scored, because the rankings consume those bars without validation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import MINUTES_PER_DAY, epoch_minute
from quotemill.sources.bars import (
    BAR_KEY,
    PRICES,
    get_timestamped_bars,
    validation_error,
)
from quotemill.sources.tables import read_archive
from quotemill.storage import materialize

# Each price is compared with the median close of its own minute and this many rows on either side.
NEIGHBOURS = 5
# At least three observations are needed to identify which one is the outlier.
MIN_CONTEXT = 3
# Lower bound on the typical per-minute move, so that a tick in a flat series is not flagged.
MIN_TYPICAL_MOVE = 0.0005
# An error counts as a decimal shift if its log10 is within this distance of a nonzero integer.
SHIFT_TOLERANCE = 0.1
# Replaces non-positive prices, whose logarithm is undefined.
EPSILON = 1e-6


def bad_price_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars with likely feed errors in their prices before they distort the rankings."""
    return find_suspect_bars(read_archive(spark, data_dir))


def find_suspect_bars(raw: DataFrame, min_score: float = 25.0) -> DataFrame:
    """Return one row per symbol, minute and suspect set of prices, even if later corrected.

    * ``expected_price`` is a rolling median, which tracks level shifts but ignores isolated spikes.
    * ``worst_price`` names the price column that deviates most from it. ``score`` is that deviation
      in units of the symbol's ``normal_move``, adjusted for the time gap between the two prices.
    * ``kind`` is 'not_positive', 'decimal_shift' if the error is a power of ten, or 'spike' if the
      score exceeds ``min_score``. The last two require at least three valid minutes in the window.
    * ``is_valid`` indicates whether the bar passes standard validation.
    """
    quotes = materialize(
        get_timestamped_bars(raw)
        .groupBy(*BAR_KEY, *PRICES)
        .agg(
            F.bool_or(validation_error().isNull()).alias("is_valid"),
            F.count("*").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
        )
    ).withColumns({name: F.col(name).cast("double") for name in PRICES})
    # Materialize so that Spark knows the size and can broadcast the result if it is small enough.
    outlier_minutes = materialize(_find_outlier_minutes(quotes, min_score))

    errors = [
        F.struct(_abs_log_error(name).alias("error"), F.lit(name).alias("name"))
        for name in PRICES
    ]
    error = F.col("worst.error")
    score = F.col("score")
    log10_error = error / F.log(F.lit(10))
    is_decimal_shift = (
        F.abs(log10_error - F.greatest(F.round(log10_error), F.lit(1)))
        < SHIFT_TOLERANCE
    )
    kind = (
        F.when(F.least(*PRICES) <= 0, "not_positive")
        .when(is_decimal_shift, "decimal_shift")
        .when(score > min_score, "spike")
    )
    return (
        quotes.join(outlier_minutes, list(BAR_KEY))
        .withColumn("worst", F.greatest(*errors))
        .withColumn("score", error / F.col("normal_move") / F.col("allowance"))
        .select(
            *BAR_KEY,
            *PRICES,
            "expected_price",
            "normal_move",
            F.col("worst.name").alias("worst_price"),
            score,
            kind.alias("kind"),
            "is_valid",
            "deliveries",
            "first_landed_at",
        )
        .filter("kind IS NOT NULL")
    )


def _find_outlier_minutes(quotes: DataFrame, min_score: float) -> DataFrame:
    """Return the minutes with a candidate outlier price, along with each symbol's typical move."""
    context = materialize(_local_context(quotes))
    normal_move = F.greatest(
        F.percentile_approx("move", 0.75, 1000), F.lit(MIN_TYPICAL_MOVE)
    )
    symbol_scales = context.groupBy("symbol").agg(normal_move.alias("normal_move"))
    error = F.greatest(_abs_log_error("lowest"), _abs_log_error("highest"))
    is_shift_candidate = error / F.log(F.lit(10)) > 1 - SHIFT_TOLERANCE
    exceeds_threshold = is_shift_candidate | (
        error / F.col("normal_move") / F.col("allowance") > min_score
    )
    is_outlier = (F.col("lowest") <= 0) | (
        exceeds_threshold & (F.col("context_size") >= MIN_CONTEXT)
    )
    return context.join(symbol_scales, "symbol").filter(is_outlier)


def _local_context(quotes: DataFrame) -> DataFrame:
    """Compute the price range, time-scaled move and rolling median per symbol and minute."""
    symbol_window = Window.partitionBy("symbol").orderBy("ts")
    valid_quote = F.when(
        F.col("is_valid"), F.struct("deliveries", "first_landed_at", "close")
    )
    observation = F.when(F.col("close").isNotNull(), F.struct("close", "minute"))
    neighbours = F.collect_list(observation).over(
        symbol_window.rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    median = F.get("nearby", F.floor(F.size("nearby") / 2).cast("int"))
    abs_log_return = F.abs(F.log(F.col("close") / F.lag("close").over(symbol_window)))
    move = abs_log_return / _drift_tolerance(F.lag("minute").over(symbol_window))
    return (
        quotes.groupBy(*BAR_KEY)
        .agg(
            F.max(valid_quote)["close"].alias("close"),
            F.min(F.least(*PRICES)).alias("lowest"),
            F.max(F.greatest(*PRICES)).alias("highest"),
        )
        .withColumn("minute", epoch_minute(F.col("ts")))
        .withColumns({"nearby": F.sort_array(neighbours), "move": move})
        .select(
            *BAR_KEY,
            "lowest",
            "highest",
            "move",
            median["close"].alias("expected_price"),
            _drift_tolerance(median["minute"]).alias("allowance"),
            F.size("nearby").alias("context_size"),
        )
    )


def _drift_tolerance(other_minute: Column) -> Column:
    """Return the square-root-of-time drift factor, capping gaps such as weekends at one day."""
    gap_minutes = F.abs(F.col("minute") - other_minute)
    return F.sqrt(F.least(F.greatest(gap_minutes, F.lit(1)), F.lit(MINUTES_PER_DAY)))


def _abs_log_error(column: str) -> Column:
    price = F.when(F.col(column) <= 0, EPSILON).otherwise(F.col(column))
    return F.abs(F.log(price / F.col("expected_price")))
