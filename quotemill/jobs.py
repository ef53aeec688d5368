"""Every ready-made job, in one place.

Each takes a session and the folder of the input tables and returns a DataFrame; its docstring
says what it is for. ``quotemill list`` prints them all.
"""

from quotemill.plans.feed_health.audits import (
    arrival_vs_bar_time_sma,
    missing_minute_gaps,
    reconcile_archive_with_responses,
    repeat_volume_inflation,
)
from quotemill.plans.feed_health.fallback import last_known_close
from quotemill.plans.feed_health.pollers import (
    feed_latency,
    poller_runs,
    response_outcomes,
    watchlist_coverage,
    window_poll_counts,
)
from quotemill.plans.ingest.cleaning import deduplicate_bars, quarantine_invalid_bars
from quotemill.plans.ingest.filters import trading_session_filter, watchlist_filter
from quotemill.plans.ingest.polls import (
    compact_poll_files,
    export_nested_polls,
    parse_poll_files,
)
from quotemill.plans.ingest.responses import (
    response_history_bars,
    responses_to_poll_files,
)
from quotemill.plans.ingest.ticks import ticks_to_bars
from quotemill.plans.models.bad_prices import bad_price_detection
from quotemill.plans.models.clusters import symbol_clusters
from quotemill.plans.models.comovement import (
    comovement_groups,
    market_beta,
    watchlist_correlations,
)
from quotemill.plans.models.forecasts import next_window_direction, next_window_volume
from quotemill.plans.reports.market import (
    market_breadth,
    profit_leader_streaks,
    volume_confirmed_moves,
)
from quotemill.plans.reports.rankings import (
    most_profitable_stock,
    profit_by_bar_time,
    rsi_by_bar_time,
    rsi_window_signals,
    sma_by_bar_time,
    stock_to_buy,
    volume_by_bar_time,
)
from quotemill.plans.reports.replay import replay_archive_reports
from quotemill.plans.reports.sql_views import sql_indicator_board
from quotemill.plans.reports.watchlists import watchlist_picks
from quotemill.plans.signals.backtests import (
    rsi_signal_returns,
    rsi_strategy_trades,
    volume_pick_backtest,
)
from quotemill.plans.signals.moving_averages import (
    exponential_moving_average,
    sma_crossovers,
    sma_length_sweep,
)
from quotemill.plans.signals.strength import (
    bar_gain_loss,
    rsi_episodes,
    rsi_signals,
    smoothed_rsi,
)
from quotemill.plans.warehouse.average_report import refresh_changed_windows
from quotemill.plans.warehouse.bar_table import backfill_missing_bars, upsert_bar_table
from quotemill.plans.warehouse.restatement import nightly_restatement
from quotemill.plans.warehouse.revisions import bar_revision_history
from quotemill.plans.warehouse.rollups import (
    daily_session_summary,
    forward_filled_closes,
    intraday_volume_profile,
    resample_bars,
)
from quotemill.plans.warehouse.sketches import (
    approx_distinct_bars,
    approx_volume_quantiles,
)
from quotemill.streaming.alerts import stream_rsi_alerts, stream_silent_symbols
from quotemill.streaming.bar_tables import (
    load_bar_table,
    stream_first_deliveries,
    stream_latest_bars,
)
from quotemill.streaming.bar_time import (
    stream_bar_time_sma,
    stream_early_closing_windows,
)
from quotemill.streaming.landing import stream_response_landing
from quotemill.streaming.most_traded import approx_most_traded
from quotemill.streaming.picks import stream_confirmed_picks, stream_watchlist_buy_picks
from quotemill.streaming.reports import (
    live_timed_run,
    responses_to_stock_picks,
    stream_four_analyses,
    stream_profit_report,
    stream_rsi_report,
    stream_sma_report,
    stream_volume_report,
)
from quotemill.streaming.totals import stream_restart_from_checkpoint

__all__ = [
    "approx_distinct_bars",
    "approx_most_traded",
    "approx_volume_quantiles",
    "arrival_vs_bar_time_sma",
    "backfill_missing_bars",
    "bad_price_detection",
    "bar_gain_loss",
    "bar_revision_history",
    "comovement_groups",
    "compact_poll_files",
    "daily_session_summary",
    "deduplicate_bars",
    "exponential_moving_average",
    "export_nested_polls",
    "feed_latency",
    "forward_filled_closes",
    "intraday_volume_profile",
    "last_known_close",
    "live_timed_run",
    "load_bar_table",
    "market_beta",
    "market_breadth",
    "missing_minute_gaps",
    "most_profitable_stock",
    "next_window_direction",
    "next_window_volume",
    "nightly_restatement",
    "parse_poll_files",
    "poller_runs",
    "profit_by_bar_time",
    "profit_leader_streaks",
    "quarantine_invalid_bars",
    "reconcile_archive_with_responses",
    "refresh_changed_windows",
    "repeat_volume_inflation",
    "replay_archive_reports",
    "resample_bars",
    "response_history_bars",
    "response_outcomes",
    "responses_to_poll_files",
    "responses_to_stock_picks",
    "rsi_by_bar_time",
    "rsi_episodes",
    "rsi_signal_returns",
    "rsi_signals",
    "rsi_strategy_trades",
    "rsi_window_signals",
    "sma_by_bar_time",
    "sma_crossovers",
    "sma_length_sweep",
    "smoothed_rsi",
    "sql_indicator_board",
    "stock_to_buy",
    "stream_bar_time_sma",
    "stream_confirmed_picks",
    "stream_early_closing_windows",
    "stream_first_deliveries",
    "stream_four_analyses",
    "stream_latest_bars",
    "stream_profit_report",
    "stream_response_landing",
    "stream_restart_from_checkpoint",
    "stream_rsi_alerts",
    "stream_rsi_report",
    "stream_silent_symbols",
    "stream_sma_report",
    "stream_volume_report",
    "stream_watchlist_buy_picks",
    "symbol_clusters",
    "ticks_to_bars",
    "trading_session_filter",
    "upsert_bar_table",
    "volume_by_bar_time",
    "volume_confirmed_moves",
    "volume_pick_backtest",
    "watchlist_correlations",
    "watchlist_coverage",
    "watchlist_filter",
    "watchlist_picks",
    "window_poll_counts",
]
