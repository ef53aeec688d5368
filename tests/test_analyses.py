"""Tests for the four analyses and their derived signals against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from quotemill.functions.clock import timestamp_ntz_lit
from quotemill.operators.windows import MINUTES
from quotemill.plans.feed_health.fallback import closes_as_of
from quotemill.plans.ingest.ticks import to_polled_bars, build_bars
from quotemill.plans.reports.rankings import (
    get_most_profitable,
    get_most_traded,
    rank_averages,
    rank_strengths,
)
from quotemill.plans.signals.backtests import backtest_rsi_strategy
from quotemill.plans.signals.moving_averages import find_crossovers, compute_ema
from quotemill.plans.signals.strength import compute_daily_rsi, compute_wilder_rsi
from quotemill.sources.bars import get_timestamped_bars, get_final_bars
from tests.building import archive, make_bar, exchange_time, make_bar_series, utc
from tests.comparing import collect_sorted_tuples


def make_timestamped_bars(spark, rows):
    return get_timestamped_bars(archive(spark, rows))


def filter_first_window(df):
    return df.filter(F.col("window_start") == timestamp_ntz_lit(exchange_time(0)))


def test_averages_include_duplicates_skip_invalid_closes_and_tie_exactly(spark):
    duplicate_bar = make_bar("REPEATED", 1, 4)
    bars = [
        *[make_bar("REPEATED", 0, 1), duplicate_bar, duplicate_bar],
        *make_bar_series("PATCHY", [2, "N/A"]),
        *make_bar_series("BLIND", ["N/A"]),
        # In double precision, the mean of 0.1 and 0.2 is slightly greater than 0.15.
        *make_bar_series("TIED_B", ["0.1", "0.2"]),
        *make_bar_series("TIED_A", ["0.15"]),
        make_bar("NEXT_WINDOW", 10, 99),
    ]
    ranked_df = filter_first_window(rank_averages(make_timestamped_bars(spark, bars)))
    assert collect_sorted_tuples(
        ranked_df, "rank", "symbol", "bar_count", "avg_closing_price"
    ) == [
        (1, "REPEATED", 3, 3.0),
        (2, "PATCHY", 2, 2.0),
        (3, "TIED_A", 1, 0.15),
        (4, "TIED_B", 2, 0.15),
        (5, "BLIND", 1, None),
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_ranks_skewed_window_correctly(spark):
    closes = {f"S{n:03}": n * 7 % 30 for n in range(200)}
    bars = [make_bar(symbol, 0, close) for symbol, close in closes.items()]
    expected = enumerate(sorted(closes, key=lambda symbol: -closes[symbol]), 1)
    ranked_df = filter_first_window(rank_averages(make_timestamped_bars(spark, bars)))
    assert collect_sorted_tuples(ranked_df, "rank", "symbol") == list(expected)


def test_single_bar_appears_in_both_sliding_windows(spark):
    ranked_df = rank_averages(make_timestamped_bars(spark, [make_bar("A", 4, 1)]))
    assert collect_sorted_tuples(ranked_df, "window_end") == [
        (exchange_time(5),),
        (exchange_time(10),),
    ]


def test_most_profitable_allows_losses_and_averages_open_and_close_independently(spark):
    bars = [
        make_bar("A", 0, 5, open="N/A"),
        *[make_bar("B", 0, 4, open=6), make_bar("B", 1, 6, open="N/A")],
        make_bar("C", 0, 1, open=2),
    ]
    most_profitable_df = filter_first_window(
        get_most_profitable(make_timestamped_bars(spark, bars))
    )
    assert collect_sorted_tuples(
        most_profitable_df, "symbol", "avg_close", "profit", "symbol_count"
    ) == [("B", 5.0, -1.0, 3)]


def test_volume_ties_are_broken_by_ascending_symbol(spark):
    bars = [
        *make_bar_series("b", [1, 1], volume=2**32),
        make_bar("C", 0, 1, volume=2**33),
        make_bar("A", 0, 1, volume=-2),
    ]
    assert [
        row[2:] for row in get_most_traded(make_timestamped_bars(spark, bars)).collect()
    ] == [("C", 2**33, "b", 2**33, 2**34 - 2)]


def test_analyses_run_on_bars_built_from_ticks(spark):
    trades = [
        ("A", 0.9, 3.0),
        ("A", 0.1, 1.5),
        ("A", 0.5, float("nan")),
        ("B", 0.2, 9.0),
    ]
    ticks_df = spark.createDataFrame(
        [
            (symbol, exchange_time(minute), 0, price, 1)
            for symbol, minute, price in trades
        ],
        "symbol string, ts timestamp_ntz, tick_id bigint, price double, size bigint",
    )
    most_profitable_df = filter_first_window(
        get_most_profitable(to_polled_bars(build_bars(ticks_df, MINUTES)))
    )
    assert collect_sorted_tuples(most_profitable_df, "symbol", "profit") == [("A", 1.5)]


def test_ranks_symbols_by_rsi(spark):
    bars = [
        *make_bar_series("RISING", [1, 2, 4]),
        *make_bar_series("FALLING", [3, 1]),
        *make_bar_series("FLAT", [5, 5]),
        *make_bar_series("MIXED", [10, 13, 12, 12]),
        *make_bar_series("GAPPED", [9, "N/A", 1, 2, 1]),
        *[
            make_bar("REVISED", 0, 3),
            make_bar("REVISED", 0, 2),
            make_bar("REVISED", 1, 0),
        ],
    ]
    ranked_df = filter_first_window(rank_strengths(make_timestamped_bars(spark, bars)))
    assert collect_sorted_tuples(
        ranked_df, "rank", "symbol", "rsi", "avg_gain", "avg_loss"
    ) == [
        (1, "RISING", 100.0, 1.0, 0.0),
        (2, "MIXED", 75.0, 0.75, 0.25),
        (3, "GAPPED", 50.0, 0.2, 0.2),
        (4, "REVISED", 25.0, 1 / 3, 1.0),
        (5, "FALLING", 0.0, 0.0, 1.0),
        (6, "FLAT", 0.0, 0.0, 0.0),
    ]


def test_rsi_requires_ten_polls_not_just_ten_bars(spark):
    symbol_a_bars = make_bar_series("A", range(10))
    symbol_b_bars = [{**row, "symbol": "B", "pos": 1} for row in symbol_a_bars]
    ranked_df = rank_strengths(
        make_timestamped_bars(spark, symbol_a_bars + symbol_b_bars)
    )
    assert collect_sorted_tuples(ranked_df, "window_start", "symbol") == [
        (exchange_time(0), symbol) for symbol in "AB"
    ]


def test_rsi_signal_is_neutral_at_thresholds(spark):
    def make_series_with_warmup(symbol, *closes):
        return make_bar_series(symbol, ["1"] * 8 + list(closes))

    bars = [
        *make_series_with_warmup("ABOVE_70", "1.7001", "1.4001"),
        *make_series_with_warmup("AT_30", "1.3", "0.6"),
        *make_series_with_warmup("AT_70", "1.7", "1.4"),
        *make_series_with_warmup("FLAT", "1", "1"),
        *make_series_with_warmup("TOO_SHORT", "2"),
    ]
    signals_df = compute_daily_rsi(get_final_bars(archive(spark, bars))).filter(
        "signal IS NOT NULL"
    )
    assert dict(collect_sorted_tuples(signals_df, "symbol", "signal")) == {
        "ABOVE_70": "overbought",
        "AT_30": "neutral",
        "AT_70": "neutral",
        "FLAT": "oversold",
    }


def test_close_equal_to_sma_is_not_a_crossover(spark):
    bars_df = get_final_bars(
        archive(spark, make_bar_series("A", [1, 2, 2, 3, 3, 1, 5]))
    )
    assert collect_sorted_tuples(
        find_crossovers(bars_df, length=2), "ts", "signal", "sma"
    ) == [
        (exchange_time(5), "sell", 2.0),
        (exchange_time(6), "buy", 3.0),
    ]


def test_backtest_exits_on_stop_loss_overbought_and_day_end(spark):
    closes = [100] * 10 + [99, 98, 110, 50, 50]
    trades_df = backtest_rsi_strategy(
        get_final_bars(archive(spark, make_bar_series("A", closes)))
    )
    assert collect_sorted_tuples(
        trades_df, "entry_ts", "exit_ts", "exit_reason", "profit"
    ) == [
        (exchange_time(9), exchange_time(10), "stop", -1.0),
        (exchange_time(11), exchange_time(12), "overbought", 12.0),
        (exchange_time(13), exchange_time(14), "day_end", 0.0),
    ]


def test_ema_decays_across_missing_minutes(spark):
    ema_df = compute_ema(
        archive(spark, [*make_bar_series("A", [8, 16]), make_bar("A", 3, 4)]), period=3
    )
    assert [
        ema for _, ema in collect_sorted_tuples(ema_df, "ts", "ema")
    ] == pytest.approx([8, 12, 6])


def test_wilder_smoothing_is_seeded_with_simple_averages(spark):
    rsi_df = compute_wilder_rsi(
        archive(spark, make_bar_series("A", [5, 8, 7, 5])), period=2
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(rsi_df, "ts", "avg_gain", "avg_loss", "rsi")
    ]
    assert actual == [pytest.approx((1.5, 0.5, 75)), pytest.approx((0.75, 1.25, 37.5))]


def test_fallback_close_has_no_lookahead_bias(spark):
    bars = [
        make_bar("A", 1, 1, landed_at=utc(2)),
        make_bar("A", 0, 2, landed_at=utc(3)),
        make_bar("A", 300, 3, landed_at=utc(3)),
        make_bar("A", 1, 4, landed_at=utc(5)),
    ]
    requests_df = spark.createDataFrame(
        [(minute, "A", utc(minute)) for minute in (1, 4, 5)],
        "response_id bigint, symbol string, fetched_at timestamp_ntz",
    )
    closes_df = closes_as_of(requests_df, archive(spark, bars))
    assert collect_sorted_tuples(closes_df, "response_id", "close") == [
        (1, None),
        (4, 1.0),
        (5, 4.0),
    ]
