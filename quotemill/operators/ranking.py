"""Rank symbols within a window by exact metric: descending, nulls last, ties broken by symbol."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.sequences import apply_window_steps, position
from quotemill.operators.windows import WINDOW

RANK_ORDER = ("key_high", "key_low", "symbol")


def select_rank_columns(
    df: DataFrame, sort_key: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Select the window, symbol, ``values`` and ``RANK_ORDER`` columns."""
    value_cols = [value.alias(name) for name, value in values.items()]
    with_sort_key = df.select(
        *WINDOW, "symbol", *value_cols, sort_key.alias("sort_key")
    )
    return with_sort_key.select("*", "sort_key.*").drop("sort_key")


def rank_symbols(
    df: DataFrame, use_slices: bool, by: Sequence[str] = ("window_end",)
) -> DataFrame:
    """Add ``rank`` to the output of ``select_rank_columns``.

    Set ``use_slices`` to rank windows with many symbols in parallel slices.
    """
    ranked = apply_window_steps(df, by, RANK_ORDER, {"rank": position()}, use_slices)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def best_symbol(sort_key: Column, *values: Column | str) -> Column:
    """Aggregate to a struct of the top-ranked ``symbol`` and its ``values``.

    Unlike ranking, this uses map-side aggregation: each task shuffles one candidate per group.
    """
    return F.min(F.struct(sort_key.alias("sort_key"), "symbol", *values))
