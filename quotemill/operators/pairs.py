"""Align the per-minute returns of symbols that share a watchlist.

Joining minute rows to pairs would shuffle a symbol's full history once per pair. Instead, pairs are
partitioned into *cells*: a short watchlist is a single cell, while a long one is split into tiles,
with one cell per pair of tiles. A symbol's returns are shuffled once to each cell that needs them,
as one array per day, and are exploded into per-pair minute rows only within that cell's task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import MINUTES_PER_DAY, minute_of_day
from quotemill.operators.joins import salted_join
from quotemill.operators.sizes import shuffle_tasks
from quotemill.storage import materialize

# Limits a cell to about 128 symbols and 4,096 pairs, regardless of how pairs are distributed.
SYMBOLS_PER_TILE = 64


def watchlist_pairs(watchlists: DataFrame) -> DataFrame:
    """Return distinct pairs sharing a watchlist, with their ``cell`` in the longest shared list."""
    return _deduplicate_pairs(_self_join_on_watchlist(_with_tile(watchlists)))


def intra_tile_pairs(watchlists: DataFrame) -> DataFrame:
    """Return pairs within a short watchlist or a tile. The pair count is linear in list length."""
    left, right = _self_join_sides(_with_tile(watchlists))
    return _deduplicate_pairs(left.join(right, "poller_id").filter("tile_a = tile_b"))


def cross_tile_pairs(watchlists: DataFrame, roots: DataFrame) -> DataFrame:
    """Return cross-tile pairs that are not already connected in ``roots`` (``node``, ``root``)."""
    long_lists = _with_tile(watchlists).filter(F.col("length") > SYMBOLS_PER_TILE)
    entries = salted_join(
        long_lists, roots.withColumnRenamed("node", "symbol"), "symbol", "left"
    )
    entries = materialize(entries.withColumn("root", F.coalesce("root", "symbol")))
    return _deduplicate_pairs(
        _self_join_on_watchlist(entries).filter("tile_a <> tile_b AND root_a <> root_b")
    )


def daily_series(returns: DataFrame) -> DataFrame:
    """Collect minute returns into one ``series`` per symbol and day, with their count as ``known``.

    ``series.returns`` has one element per minute from ``series.first_minute``, with nulls for gaps.
    """
    minute = F.col("minute")
    day_window = Window.partitionBy("symbol", "day_start").orderBy("ts")
    gap_minutes = F.coalesce(minute - F.lag(minute).over(day_window) - 1, F.lit(0))
    null_padding = F.array_repeat(F.lit(None).cast("double"), gap_minutes)
    segments = F.sort_array(F.collect_list(F.struct("minute", "piece")))["piece"]
    series = F.struct(
        F.min(minute).alias("first_minute"), F.flatten(segments).alias("returns")
    )
    return (
        returns.withColumn("minute", minute_of_day(F.col("ts")))
        .withColumn("piece", F.array_append(null_padding, F.col("minute_return")))
        .groupBy("symbol", "day_start")
        .agg(F.count("*").alias("known"), series.alias("series"))
    )


def align_pair_returns(pairs: DataFrame, series_df: DataFrame) -> DataFrame:
    """Align returns ``x`` (``symbol_a``) and ``y`` (``symbol_b``) on the minutes where both exist.

    ``pairs`` must have a ``cell`` column, and ``series_df`` is the output of ``daily_series``.
    Include ``cell`` in downstream grouping keys to avoid shuffling the result.
    """
    symbol_cols = ("symbol_a", "symbol_b")
    cell_symbols = pairs.select(
        "cell", F.explode(F.array(*symbol_cols)).alias("symbol")
    ).distinct()
    cell_series = (
        salted_join(cell_symbols, series_df, "symbol", fan_out=MINUTES_PER_DAY)
        .repartition(shuffle_tasks(pairs.sparkSession), "cell")
        .groupBy("cell", "day_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "series"))).alias(
                "series"
            )
        )
    )
    cell_pairs = pairs.groupBy("cell").agg(
        F.collect_list(F.struct(*symbol_cols)).alias("pairs")
    )
    return (
        cell_series.join(cell_pairs.hint("shuffle_hash"), "cell")
        .select("cell", "series", F.inline("pairs"))
        .selectExpr(
            "cell", *symbol_cols, "series[symbol_a] AS a", "series[symbol_b] AS b"
        )
        .select("*", F.posexplode("a.returns").alias("offset", "x"))
        .withColumn(
            "y", F.expr("get(b.returns, offset + a.first_minute - b.first_minute)")
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .select("cell", *symbol_cols, "x", "y")
    )


def _with_tile(watchlists: DataFrame) -> DataFrame:
    """Add the watchlist ``length`` and a hash-assigned ``tile`` to each entry."""
    lengths = watchlists.groupBy("poller_id").agg(F.count("*").alias("length"))
    tile = F.pmod(F.xxhash64("symbol"), F.ceil(F.col("length") / SYMBOLS_PER_TILE))
    return salted_join(watchlists, lengths, "poller_id").withColumn("tile", tile)


def _self_join_sides(entries: DataFrame) -> list[DataFrame]:
    non_key_cols = [name for name in entries.columns if name != "poller_id"]
    return [
        entries.withColumnsRenamed({c: f"{c}_{side}" for c in non_key_cols})
        for side in "ab"
    ]


def _self_join_on_watchlist(entries: DataFrame) -> DataFrame:
    max_length = entries.agg(F.max("length")).first()[0]
    return salted_join(*_self_join_sides(entries), "poller_id", fan_out=max_length or 1)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    tile_cols = ("tile_a", "tile_b")
    cell = F.xxhash64("poller_id", F.least(*tile_cols), F.greatest(*tile_cols)).alias(
        "cell"
    )
    return (
        pairs.filter("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.max(F.struct("length_a", "poller_id", cell))["cell"].alias("cell"))
    )
