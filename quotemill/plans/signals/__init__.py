"""Per-bar indicators, derived trading signals and their backtests."""
