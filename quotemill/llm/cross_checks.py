"""DuckDB reference queries for cross-checking the output of some jobs on small datasets.

Each query is stored in this directory as ``<job>.sql`` and expects the input tables as views, with
unique, non-null ids. It compares words and vectors directly, with no hashing or search.
"""

from collections.abc import Callable
from pathlib import Path


def build_cross_check_query(job: Callable) -> str:
    """Return the reference query for a function in `jobs`."""
    return Path(__file__).with_name(f"{job.__name__}.sql").read_text()
