"""Technical indicator formulas over the columns produced by the window operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.exact import Ratio

# Standard relative strength index (RSI) thresholds.
OVERBOUGHT_ABOVE = 70
OVERSOLD_BELOW = 30


def mean_close() -> Ratio:
    return Ratio(F.col("close_sum"), F.col("close_count"))


def mean_open() -> Ratio:
    return Ratio(F.col("open_sum"), F.col("open_count"))


def profit() -> Ratio:
    """Return the mean close minus the mean open."""
    return mean_close() - mean_open()


def profit_values() -> dict[str, Column]:
    """Return the profit report columns, keyed by name."""
    return {
        "avg_close": mean_close().value(),
        "avg_open": mean_open().value(),
        "profit": profit().value(),
    }


def gain(change: Column) -> Column:
    """Return the price increase, or 0 if the change is negative or null."""
    return F.greatest(change, F.lit(0))


def loss(change: Column) -> Column:
    """Return the magnitude of the price decrease, or 0 if the change is positive or null."""
    return F.greatest(-change, F.lit(0))


def rsi() -> Ratio:
    """Return the RSI, ``100 * gains / (gains + losses)``; 0 if gains are 0, even with no losses."""
    gains, losses = F.col("gains"), F.col("losses")
    return Ratio(gains * 100, F.when(gains == 0, 1).otherwise(gains + losses))


def rsi_signal() -> Column:
    """Label the RSI 'overbought', 'oversold' or 'neutral' (bounds inclusive); null stays null."""
    ratio = rsi()
    return (
        F.when(ratio.numerator > ratio.denominator * OVERBOUGHT_ABOVE, "overbought")
        .when(ratio.numerator < ratio.denominator * OVERSOLD_BELOW, "oversold")
        .when(ratio.numerator.isNotNull(), "neutral")
    )


def as_doubles(*names: str) -> list[Column]:
    """Cast exact price columns to double for reporting."""
    return [F.col(name).cast("double").alias(name) for name in names]
