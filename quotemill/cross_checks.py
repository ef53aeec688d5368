"""DuckDB reference queries for cross-checking job output on small datasets.

Each job's query is stored next to its code as ``<job>.sql``. It is written for clarity, not for
scale, and expects the input tables as views. It may use the shared CTEs listed below, which
represent prices as integer ticks (0.0001) so that sums and ties are exact.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent

# CTE name -> (SQL file, source relation if the file is a template shared by several inputs).
SHARED_CTES = {
    "parsed_polls": ("sources/parsed_polls.sql", None),
    "raw_poll_bars": ("sources/raw_poll_bars.sql", None),
    "parsed_responses": ("sources/parsed_responses.sql", None),
    "raw_response_bars": ("sources/raw_response_bars.sql", None),
    "archive_bars": ("sources/typed_bars.sql", "landed_bars"),
    "poll_bars": ("sources/typed_bars.sql", "raw_poll_bars"),
    "response_bars": ("sources/typed_bars.sql", "raw_response_bars"),
    "final_bars": ("sources/final_bars.sql", "archive_bars"),
    "final_poll_bars": ("sources/final_bars.sql", "poll_bars"),
    "final_response_bars": ("sources/final_bars.sql", "response_bars"),
    "newest_response_bars": ("sources/newest_response_bars.sql", None),
    "archive_windows": ("operators/bar_time_windows.sql", "archive_bars"),
    "final_windows": ("operators/bar_time_windows.sql", "final_bars"),
    "restated_bars": ("sources/restated_bars.sql", None),
    "restated_windows": ("operators/bar_time_windows.sql", "restated_bars"),
    "archive_strength": ("operators/window_strength.sql", None),
    "archive_reports": ("operators/arrival_reports.sql", "archive_bars"),
    "poll_reports": ("operators/arrival_reports.sql", "poll_bars"),
    "response_reports": ("operators/arrival_reports.sql", "newest_response_bars"),
    "well_polled": ("operators/well_polled_windows.sql", None),
    "daily_rsi": ("operators/trailing_rsi.sql", None),
    "minute_returns": ("operators/minute_returns.sql", None),
    "watchlist_correlations": ("plans/models/watchlist_correlations.sql", None),
}


def build_cross_check_queries() -> dict[str, str]:
    """Return the full reference query for each job that has one, keyed by job name."""
    files = [*PACKAGE_DIR.glob("plans/*/*.sql"), *PACKAGE_DIR.glob("streaming/*.sql")]
    return {path.stem: with_shared_steps(path.read_text()) for path in sorted(files)}


@cache
def with_shared_steps(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on."""
    ctes: list[str] = []
    for name, (file, source) in reversed(SHARED_CTES.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in [statement, *ctes]):
            body = Template((PACKAGE_DIR / file).read_text()).safe_substitute(
                source=source
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
