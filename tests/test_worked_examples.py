"""Small examples with hand-calculated results that validate the jobs and their reference SQL."""

from datetime import date

import pytest

from quotemill import jobs
from tests.building import (
    make_bar,
    exchange_time,
    make_poll,
    make_response_body,
    make_bar_series,
    utc,
    write_tables,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_gain_and_loss_are_zero_when_current_or_previous_close_is_invalid(run):
    result_df = run(
        jobs.bar_gain_loss,
        landed_bars=make_bar_series("A", [5, 7, "N/A", 4, 3]) + [make_bar("A", 1, 6)],
    )
    assert collect_sorted_tuples(
        result_df, "rn", "close", "prev_close", "gain", "loss"
    ) == [
        (1, 5, None, 0, 0),
        (2, 6, 5, 1, 0),
        (3, 7, 6, 1, 0),
        (4, None, 7, 0, 0),
        (5, 4, None, 0, 0),
        (6, 3, 4, 0, 1),
    ]


def test_counts_polls_and_bars_per_window(run):
    polls = [
        make_poll(
            0,
            [
                make_bar("A", 0, 1),
                make_bar("A", 0, 1),
                make_bar("a", 0, 1),
                make_bar(None, 0, 1),
            ],
        )
    ]
    polls += [make_poll(9, text) for text in ["[]"] * 8 + ["[{", ""]]
    result_df = run(jobs.window_poll_counts, poll_files=polls)
    metric_columns = [
        "poll_count",
        "barless_polls",
        "bar_count",
        "symbol_count",
        "rsi_ready",
    ]
    assert collect_sorted_tuples(result_df, "window_end", *metric_columns)[8:11] == [
        (utc(9), 1, 0, 4, 2, False),
        (utc(10), 10, 9, 4, 2, True),
        (utc(11), 9, 9, 0, 0, False),
    ]


def test_stock_picks_use_latest_bar_per_response(run):
    bars_by_symbol = {
        "A": [
            make_bar("A", 0, 9, open=1, volume=900),
            make_bar("A", 1, 2, open=1, volume=30),
        ],
        "B": [make_bar("B", 1, 5, open=2, volume=20)],
    }
    poll_metadata = {"poll_id": 1, "poller_id": 1, "fetched_at": utc(2)}
    responses = [
        {
            **poll_metadata,
            "response_id": response_id,
            "symbol": symbol,
            "body": make_response_body(bars),
        }
        for response_id, (symbol, bars) in enumerate(bars_by_symbol.items())
    ]
    result_df = run(jobs.responses_to_stock_picks, quote_responses=responses)
    assert collect_sorted_tuples(
        result_df, "analysis", "window_end", "symbol", "metric"
    ) == [
        ("hvt", utc(10), "A", 30),
        ("mps", utc(5), "B", 3),
        ("mps", utc(10), "B", 3),
    ]


def test_confirmed_pick_requires_profit_and_rsi_at_most_70(run):
    bars = [
        *make_bar_series("OVERBOUGHT", [2, 3, 4], open=1, low=1, volume=900),
        *make_bar_series("FLAT", [2, 2, 2], volume=800),
        *make_bar_series("AT_THE_LIMIT", [2, 9, 6], open=1, low=1, volume=20),
        *make_bar_series("SMALL", [3, 2, 2], open=1, low=1, volume=10),
    ]
    polls = [make_poll(3, bars), *(make_poll(4, "[]") for _ in range(9))]
    result_df = run(jobs.stream_confirmed_picks, poll_files=polls)
    picks = collect_sorted_tuples(
        result_df, "symbol", "total_volume", "rsi", "qualifier_count"
    )
    assert picks == [("AT_THE_LIMIT", 60, 70, 2)]


def test_latest_bars_apply_revisions_and_ignore_stale_and_future_bars(run):
    deliveries = [
        make_bar("A", 1, 1),
        make_bar("A", 1, 2),
        make_bar("A", 0, 3),
        make_bar("A", 99, 4),
    ]
    polls = [make_poll(2 + index, [bar]) for index, bar in enumerate(deliveries)]
    result_df = run(jobs.stream_latest_bars, poll_files=polls)
    assert collect_sorted_tuples(result_df, "close", "landed_at", "bars_seen") == [
        (2, utc(3), 3)
    ]


def test_newer_bar_of_any_symbol_closes_window_and_late_bars_are_counted(run):
    polls = [
        make_poll(1, [make_bar("A", 0, 2)]),
        make_poll(6, [make_bar("B", 5, 1)]),
        make_poll(7, [make_bar("A", 1, 4)]),
    ]
    result_df = run(jobs.stream_early_closing_windows, poll_files=polls).filter(
        "symbol = 'A'"
    )
    assert collect_sorted_tuples(
        result_df, "window_end", "closed_at", "avg_closing_price", "dropped_bars"
    ) == [
        (exchange_time(5), utc(6), 2, 1),
        (exchange_time(10), None, 3, 0),
    ]


def test_beta_of_symbol_more_volatile_than_market(run):
    # The returns alternate between 1 and -0.5 for the market, and between 3 and -0.75 for A.
    bars = make_bar_series("MARKET", [1, 2] * 16) + make_bar_series("A", [1, 4] * 16)
    result_df = run(jobs.market_beta, landed_bars=bars).filter("symbol = 'A'")
    (regression_stats,) = collect_sorted_tuples(
        result_df, "minute_count", "beta", "alpha", "r_squared"
    )
    assert regression_stats == pytest.approx((31, 2.5, 0.5, 1))


def test_feed_latency_per_poller(run):
    bars = [make_bar("A", 0, 1, landed_at=utc(minute)) for minute in (-1, 0.5, 10, 11)]
    result_df = run(jobs.feed_latency, landed_bars=bars)
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (1, date(2024, 3, 12), 4, 1, 1, 30, 660, 660)
    ]


def test_gap_over_ten_minutes_starts_new_poller_run(run):
    polls = [
        make_poll(0, make_bar_series("A", [1])),
        make_poll(10, "[]"),
        make_poll(20.5, "[{"),
    ]
    result_df = run(jobs.poller_runs, poll_files=polls)
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (1, utc(0), utc(10), 2, 1, 600_000, None),
        (1, utc(20.5), utc(20.5), 1, 1, 0, 630_000),
    ]


def test_watchlist_coverage_counts_misses_only_in_valid_files(run):
    contents = [
        make_bar_series("A", [1]),
        "[]",
        "[{",
        make_bar_series("a", [1]),
        make_bar_series("A", ["N/A"]),
        "[]",
    ]
    polls = [make_poll(minute, content) for minute, content in enumerate(contents)]
    watchlists = [
        {"poller_id": poller_id, "list_pos": 0, "symbol": "A"} for poller_id in (1, 2)
    ]
    result_df = run(jobs.watchlist_coverage, poll_files=polls, watchlists=watchlists)
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (1, "A", 5, 2, 2, utc(4)),
        (2, "A", 0, 0, 0, None),
    ]


def test_full_rankings_and_signals_for_single_window(run):
    bars = make_bar_series("UP", [1, 2, 3, 4, 5], open=1) + make_bar_series(
        "DOWN", [5, 4, 3, 2, 3], open=5, volume=7
    )

    def collect_window_rows(job, *columns):
        result_df = run(job, landed_bars=bars).filter(
            f"window_end = '{exchange_time(10)}'"
        )
        return collect_sorted_tuples(result_df, "symbol", *columns)

    assert collect_window_rows(jobs.profit_by_bar_time, "profit", "rank") == [
        ("DOWN", -1.6, 2),
        ("UP", 2, 1),
    ]
    assert collect_window_rows(jobs.volume_by_bar_time, "total_volume") == [
        ("DOWN", 35),
        ("UP", 500),
    ]
    signals = collect_window_rows(jobs.rsi_window_signals, "rsi", "signal")
    assert signals == [("DOWN", 25, "oversold"), ("UP", 100, "overbought")]
