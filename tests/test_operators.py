"""Tests for the skew-handling operators against plain Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from quotemill.functions.clock import EPOCH
from quotemill.operators import sequences
from quotemill.operators.analyses import aggregate_arrival_panes
from quotemill.operators.components import connected_components
from quotemill.operators.decay import decayed_sums
from quotemill.operators.joins import salted_join
from quotemill.operators.pairs import (
    cross_tile_pairs,
    daily_series,
    watchlist_pairs,
    align_pair_returns,
    intra_tile_pairs,
)
from quotemill.operators.sizes import in_hot_group
from quotemill.operators.strength import moves_by_arrival
from quotemill.operators.windows import Windows
from quotemill.session import setting
from quotemill.sources.bars import parse_bars
from quotemill.storage import materialize, list_folder, get_work_folder
from tests.building import archive, make_bar, utc
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about half its rows on one key, and some null keys and labels."""
    rng = Random(2)
    keys = rng.choices(["hot", None, *"abcdefgh"], [9, *[1] * 9], k=400)
    rows = [
        (key, n, rng.randint(-9, 9), rng.choice([None, n]))
        for n, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "key string, n int, amount int, label int")


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, which would hide skew."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("hot", [False, True, "measured"])
def test_window_steps_match_python_reference(skewed, hot):
    steps = {
        "position": sequences.position(),
        "running_sum": sequences.running_sum("amount"),
        "group_sum": sequences.group_sum("amount"),
        "running_max": sequences.running_max("amount"),
        "running_min": sequences.running_min("amount"),
        "previous": sequences.lag_step("label"),
        "following": sequences.lead_step("label"),
    }
    hot = in_hot_group(skewed, "key") if hot == "measured" else hot
    result_df = sequences.apply_window_steps(skewed, ["key"], ["n"], steps, hot)

    groups = defaultdict(list)
    for key, *values in skewed.collect():
        groups[key].append(values)
    expected = []
    for row_ids, amounts, labels in (zip(*group) for group in groups.values()):
        expected += zip(
            row_ids,
            range(1, len(row_ids) + 1),
            accumulate(amounts),
            [sum(amounts)] * len(row_ids),
            accumulate(amounts, max),
            accumulate(amounts, min),
            [None, *labels],
            [*labels[1:], None],
        )
    assert collect_sorted_tuples(result_df, "n", *steps) == sorted(expected)


@pytest.mark.usefixtures("tiny_tasks")
def test_row_numbering_spreads_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 800, 1, 16).selectExpr(
        "id DIV 800 AS key", "id DIV 800 AS time"
    )
    steps = {"position": sequences.position()}
    numbered_df = sequences.apply_window_steps(
        duplicates_df, ["key"], ["time"], steps, in_hot_group(duplicates_df, "key")
    )
    assert collect_sorted_tuples(numbered_df, "position") == [
        (n,) for n in range(1, 801)
    ]
    assert max_partition_share(numbered_df) < 0.3


@pytest.mark.usefixtures("tiny_tasks", "plain_shuffles")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], ["key", "extra"]
    )
    salted_df = salted_join(skewed, lookup_df, "key", how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


@pytest.mark.usefixtures("tiny_tasks", "plain_shuffles")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(2000).withColumn("key", F.expr("id DIV 2000"))
    lookup_df = spark.range(5).toDF("key")
    assert max_partition_share(df.join(lookup_df, "key")) == 1
    assert max_partition_share(salted_join(df, lookup_df, "key")) < 0.3


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, "key", "full")


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(3).sample(range(40), 40)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, (100, 199), (300, 300)], ["a", "b"]
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert (
        collect_sorted_tuples(connected_components(edges_df), "node", "root")
        == expected
    )


def test_connected_components_keeps_only_final_iteration_on_disk(spark):
    edges_df = materialize(spark.range(12).selectExpr("id", "id + 1 AS next"))
    before = set(list_folder(spark, get_work_folder(spark)))
    roots_df = connected_components(edges_df)
    after = set(list_folder(spark, get_work_folder(spark)))
    assert before < after and len(after - before) == 1
    assert collect_sorted_tuples(roots_df, "node", "root") == [
        (node, 0) for node in range(1, 13)
    ]


@pytest.mark.usefixtures("tiny_tasks", "plain_shuffles")
def test_small_watchlist_uses_one_cell_and_large_watchlist_is_split(spark):
    watchlists = {n: ["HOT", f"A{n}", f"B{n}", f"C{n}"] for n in range(50)}
    watchlists |= {50: ["HOT", "A0"], 51: [f"LONG{n}" for n in range(300)]}
    entries = [
        (poller_id, symbol)
        for poller_id, symbols in watchlists.items()
        for symbol in symbols
    ]
    pairs = watchlist_pairs(
        spark.createDataFrame(entries, ["poller_id", "symbol"])
    ).collect()

    expected = {
        pair
        for symbols in watchlists.values()
        for pair in combinations(sorted(symbols), 2)
    }
    assert sorted(pair[:2] for pair in pairs) == sorted(expected)
    symbols_by_cell = {}
    for a, b, cell in pairs:
        symbols_by_cell.setdefault(cell, set()).update((a, b))
    assert [
        len(symbols) for symbols in symbols_by_cell.values() if "HOT" in symbols
    ] == [4] * 50
    assert max(map(len, symbols_by_cell.values())) < 160


@pytest.mark.usefixtures("tiny_tasks", "plain_shuffles")
def test_cross_tile_pairs_exclude_intra_tile_and_already_connected_pairs(spark):
    symbols = [f"S{n:03}" for n in range(200)]
    watchlist_df = spark.createDataFrame(
        [(1, symbol) for symbol in symbols], ["poller_id", "symbol"]
    )
    roots_df = spark.createDataFrame(
        [(node, symbols[0]) for node in symbols[1:150]], ["node", "root"]
    )
    intra_tile = {pair[:2] for pair in intra_tile_pairs(watchlist_df).collect()}
    cross_tile = {
        pair[:2] for pair in cross_tile_pairs(watchlist_df, roots_df).collect()
    }

    assert len(intra_tile) < 32 * len(symbols)
    assert cross_tile == set(combinations(symbols, 2)) - intra_tile - set(
        combinations(symbols[:150], 2)
    )


def test_pair_returns_align_on_shared_minutes(spark):
    rng = Random(9)
    minutes = [utc(minute) for minute in range(590, 610)]
    returns = {
        f"S{n}": {ts: rng.random() for ts in rng.sample(minutes, 8)} for n in range(30)
    }
    pairs = [("S0", "UNKNOWN"), *rng.sample(list(combinations(returns, 2)), 150)]
    returns_df = spark.createDataFrame(
        [
            (symbol, ts.replace(hour=0, minute=0), ts, value)
            for symbol, values in returns.items()
            for ts, value in values.items()
        ],
        "symbol string, day_start timestamp_ntz, ts timestamp_ntz, minute_return double",
    )

    pair_rows = [(*pair, index % 11) for index, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(pair_rows, ["symbol_a", "symbol_b", "cell"])
    aligned_df = align_pair_returns(pairs_df, daily_series(returns_df))

    assert collect_sorted_tuples(
        aligned_df, "symbol_a", "symbol_b", "x", "y"
    ) == sorted(
        (a, b, returns[a][ts], returns[b][ts])
        for a, b in pairs[1:]
        for ts in returns[a].keys() & returns[b].keys()
    )


@pytest.mark.parametrize("factor", [0.9, 0.001])
def test_decayed_sums_follow_the_recurrence_across_blocks(spark, factor):
    rng = Random(4)
    gaps = rng.choices([1, 2, 50, 9000], [80, 10, 9, 1], k=2000)
    times = list(accumulate(gaps, initial=-999))
    amounts = [rng.choice([0.0, rng.random() * 1e6]) for _ in times]
    df = spark.createDataFrame(
        zip(["k"] * len(times), times, amounts), ["key", "clock", "x"]
    )

    expected = [amounts[0]]
    for (previous, current), amount in zip(pairwise(times), amounts[1:]):
        expected.append(expected[-1] * factor ** (current - previous) + amount)
    result = collect_sorted_tuples(
        decayed_sums(df, "key", "clock", ["x"], factor), "clock", "x"
    )
    assert [x for _, x in result] == pytest.approx(expected, rel=1e-11, abs=1e-290)


@pytest.mark.parametrize(
    "windows", [Windows(10, 1), Windows(7, 3), Windows(25, 1), Windows(4, 4)]
)
def test_gains_and_losses_match_reference_for_sliding_and_tumbling_windows(
    spark, windows
):
    rng = Random(5)
    records = [
        (rng.randrange(12), rng.choice([None, *range(-2, 9)]), utc(rng.randrange(40)))
        for _ in range(150)
    ]
    raw_df = archive(
        spark,
        [
            make_bar("A", minute, close, landed_at=landed_at)
            for minute, close, landed_at in records
        ],
    )
    moves_df = moves_by_arrival(
        aggregate_arrival_panes(parse_bars(raw_df), ["symbol", "bar_time"]), windows
    )

    records.sort(key=lambda record: (record[0], record[1] is not None, record[1]))
    expected = []
    for start in map(utc, range(-windows.length, 40)):
        end = start + timedelta(minutes=windows.length)
        closes = [close for _, close, landed_at in records if start <= landed_at < end]
        changes = [Decimal(b - a) for a, b in pairwise(closes) if None not in (a, b)]
        if closes and not (start - EPOCH) % timedelta(minutes=windows.step):
            gains = [c for c in changes if c > 0]
            losses = [-c for c in changes if c < 0]
            expected.append((end, len(closes), sum(gains), sum(losses)))
    assert (
        collect_sorted_tuples(moves_df, "window_end", "bar_count", "gains", "losses")
        == expected
    )


def test_windows_reject_step_greater_than_length():
    with pytest.raises(ValueError, match="step"):
        Windows(5, 10)
