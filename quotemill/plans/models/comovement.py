"""Correlations, co-movement groups and market betas computed from minute returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.exact import split_for_exact_sum
from quotemill.operators.components import connected_components
from quotemill.operators.joins import salted_join
from quotemill.operators.pairs import (
    cross_tile_pairs,
    daily_series,
    watchlist_pairs,
    align_pair_returns,
    intra_tile_pairs,
)
from quotemill.operators.series import minute_returns
from quotemill.sources.bars import read_final_bars
from quotemill.sources.tables import read_watchlists
from quotemill.storage import materialize

# Minimum sample size, in minutes, for a meaningful estimate.
MIN_MINUTES = 30
# Means of identical values can differ by this relative amount due to floating-point error.
RELATIVE_TOLERANCE = 1e-14


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between symbols that share a watchlist."""
    return correlate_watchlist_pairs(
        read_final_bars(spark, data_dir), read_watchlists(spark, data_dir)
    )


def correlate_watchlist_pairs(
    bars: DataFrame, watchlists: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Return the Pearson correlation per pair sharing a watchlist; null if a series is constant.

    Symbols with fewer than ``min_minutes`` returns are filtered out before pairs are generated.
    """
    return_series = materialize(daily_series(minute_returns(bars)))
    active_entries = _filter_active_entries(watchlists, return_series, min_minutes)
    return _compute_correlations(
        materialize(watchlist_pairs(active_entries)), return_series, min_minutes
    )


def _filter_active_entries(
    watchlists: DataFrame, return_series: DataFrame, min_minutes: int
) -> DataFrame:
    minute_counts = return_series.groupBy("symbol").agg(F.sum("known").alias("known"))
    active_symbols = minute_counts.filter(F.col("known") >= min_minutes)
    return materialize(salted_join(watchlists, active_symbols, "symbol", "left_semi"))


def _compute_correlations(
    pairs: DataFrame, return_series: DataFrame, min_minutes: int
) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    stddev_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return (
        align_pair_returns(pairs, return_series)
        .groupBy("cell", "symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("shared_minutes"),
            F.when(
                _is_non_constant(x) & _is_non_constant(y),
                F.try_divide(F.covar_pop(x, y), stddev_product),
            ).alias("r"),
        )
        .filter(F.col("shared_minutes") >= min_minutes)
        .selectExpr(
            "symbol_a",
            "symbol_b",
            "shared_minutes",
            "r / greatest(abs(r), 1) AS correlation",
        )
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated watchlist symbols so that picks from one group count as one exposure."""
    return group_correlated_symbols(
        read_final_bars(spark, data_dir), read_watchlists(spark, data_dir)
    )


def group_correlated_symbols(
    bars: DataFrame, watchlists: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Find connected components of correlated pairs, each labelled with its smallest symbol.

    Pairs within short watchlists and within the tiles of long ones are processed first. The many
    cross-tile pairs are materialized and correlated only if they are not already connected.
    """
    return_series = materialize(daily_series(minute_returns(bars)))
    active_entries = _filter_active_entries(watchlists, return_series, MIN_MINUTES)

    def build_edges(pairs: DataFrame) -> DataFrame:
        is_correlated = F.col("correlation") >= min_correlation
        return (
            _compute_correlations(pairs, return_series, MIN_MINUTES)
            .filter(is_correlated)
            .select("symbol_a", "symbol_b")
        )

    roots = connected_components(
        build_edges(materialize(intra_tile_pairs(active_entries)))
    )
    unconnected_pairs = materialize(cross_tile_pairs(active_entries, roots))
    if not unconnected_pairs.isEmpty():
        roots = connected_components(roots.union(build_edges(unconnected_pairs)))
    roots = roots.toDF("symbol", "group_symbol")
    members = (
        watchlists.select("symbol")
        .distinct()
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
    )
    non_root_counts = roots.groupBy("group_symbol").agg(F.count("*").alias("others"))
    return salted_join(
        members, non_root_counts, "group_symbol", "left", sized_by=roots
    ).selectExpr("symbol", "group_symbol", "1 + coalesce(others, 0) AS group_size")


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta, alpha and R-squared against the market return."""
    return fit_betas(read_final_bars(spark, data_dir))


def fit_betas(bars: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Regress each symbol's returns on the mean return of all other symbols in the same minute.

    This leave-one-out mean is derived by subtracting the symbol's return from the minute's total.
    Returns are split into parts that sum exactly, so the subtraction adds no rounding error.
    """
    parts = {
        f"part_{n}": part
        for n, part in enumerate(split_for_exact_sum(F.col("minute_return")))
    }
    returns = materialize(minute_returns(bars).drop("day_start"))
    market_totals = materialize(
        returns.groupBy("ts").agg(
            (F.count("*") - 1).alias("others"),
            *[F.sum(part).alias(name) for name, part in parts.items()],
        )
    )
    market_return = sum(F.col(name) - part for name, part in parts.items()) / F.col(
        "others"
    )
    x, y, beta = F.col("x"), F.col("y"), F.col("beta")
    slope = F.when(
        _is_non_constant(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    return (
        salted_join(returns, market_totals.filter("others > 0"), "ts")
        .select("symbol", market_return.alias("x"), F.col("minute_return").alias("y"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minute_count"),
            F.when(_is_non_constant(x), slope).alias("beta"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.when(_is_non_constant(y), F.try_divide(F.var_pop(x), F.var_pop(y))).alias(
                "variance_ratio"
            ),
        )
        .filter(F.col("minute_count") >= min_minutes)
        .select(
            "symbol",
            "minute_count",
            beta,
            (y - beta * x).alias("alpha"),
            (beta * beta * F.col("variance_ratio")).alias("r_squared"),
        )
    )


def _is_non_constant(values: Column) -> Column:
    return F.max(values) - F.min(values) > F.abs(F.max(values)) * RELATIVE_TOLERANCE
