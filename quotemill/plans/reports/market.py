"""Market-wide profit and volume reports computed from cleaned historical bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import epoch_minute
from quotemill.functions.exact import Ratio
from quotemill.functions.indicators import profit
from quotemill.operators.ranking import best_symbol
from quotemill.operators.windows import (
    TEN_MINUTES,
    TEN_MINUTES_EVERY_FIVE,
    WINDOW,
    Windows,
    day_to_date_window,
    window_totals,
)
from quotemill.sources.bars import read_final_bars


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols and sum their volumes per 10-minute window."""
    return compute_market_breadth(read_final_bars(spark, data_dir))


def compute_market_breadth(
    bars: DataFrame, windows: Windows = TEN_MINUTES
) -> DataFrame:
    """Compute breadth; ``breadth_line`` is the day's running total of advancers minus decliners."""
    sign = F.col("sign")
    volume = F.col("total_volume")
    return (
        window_totals(bars, windows)
        .withColumn("sign", profit().sign())
        .groupBy(*WINDOW)
        .agg(
            F.count_if(sign > 0).alias("advancers"),
            F.count_if(sign < 0).alias("decliners"),
            F.count_if(sign == 0).alias("unchanged"),
            F.sum(F.when(sign > 0, volume).otherwise(0)).alias("up_volume"),
            F.sum(F.when(sign < 0, volume).otherwise(0)).alias("down_volume"),
        )
        .withColumn(
            "breadth_line",
            F.sum(F.expr("advancers - decliners")).over(day_to_date_window()),
        )
    )


def profit_leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many consecutive windows each profit leader stayed in first place."""
    return find_leader_streaks(read_final_bars(spark, data_dir))


def find_leader_streaks(
    bars: DataFrame, windows: Windows = TEN_MINUTES_EVERY_FIVE
) -> DataFrame:
    """Find streaks of consecutive windows with the same leader; an empty window ends a streak."""
    leaders = (
        window_totals(bars, windows)
        .groupBy("window_end")
        .agg(
            best_symbol(profit().sort_key(), profit().value().alias("profit")).alias(
                "leader"
            )
        )
        .select("window_end", "leader.symbol", "leader.profit")
    )
    # Gaps and islands: window_end minus row_number * step is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("window_end"))
    return (
        leaders.withColumn(
            "streak", epoch_minute(F.col("window_end")) - row_number * windows.step
        )
        .groupBy("symbol", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.max("profit").alias("best_profit"),
        )
        .select(
            "first_window_end",
            "last_window_end",
            "symbol",
            "window_count",
            "best_profit",
        )
    )


def volume_confirmed_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a price moved on unusually high volume, which tends to confirm a trend."""
    return find_volume_confirmed_moves(read_final_bars(spark, data_dir))


def find_volume_confirmed_moves(
    bars: DataFrame, baseline_minutes: int = 30, min_volume_ratio: int = 2
) -> DataFrame:
    """Return price moves whose volume per bar is at least ``min_volume_ratio`` times the baseline.

    The baseline is the average volume per bar over the preceding ``baseline_minutes``.
    """
    baseline_window = (
        Window.partitionBy("symbol")
        .orderBy(epoch_minute(F.col("window_start")))
        .rangeBetween(-baseline_minutes, -1)
    )
    current = Ratio(F.col("total_volume"), F.col("bar_count"))
    baseline = Ratio(F.col("volume_before"), F.col("bars_before"))
    threshold = Ratio(baseline.numerator * min_volume_ratio, baseline.denominator)
    return (
        window_totals(bars, TEN_MINUTES)
        .withColumns(
            {
                "volume_before": F.sum("total_volume").over(baseline_window),
                "bars_before": F.sum("bar_count").over(baseline_window),
            }
        )
        .filter(
            (baseline.sign() > 0)
            & ((current - threshold).sign() >= 0)
            & (profit().sign() != 0)
        )
        .select(
            *WINDOW,
            "symbol",
            F.when(profit().sign() > 0, "up").otherwise("down").alias("direction"),
            profit().value().alias("profit"),
            current.value().alias("avg_volume"),
            baseline.value().alias("baseline_volume"),
        )
    )
