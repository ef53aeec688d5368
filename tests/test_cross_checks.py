"""Tests that each job with a DuckDB cross-check query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill import jobs
from quotemill.cross_checks import build_cross_check_queries
from tests.comparing import assert_same_rows, run_sql
from tests.settings import NON_UTC_SETTINGS, SMALL_TASK_SETTINGS, NON_ANSI_SETTINGS

# Approximate aggregations, ML models and the live run are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_distinct_bars",
    "approx_most_traded",
    "approx_volume_quantiles",
    "bad_price_detection",
    "live_timed_run",
    "next_window_direction",
    "next_window_volume",
    "symbol_clusters",
}

# Maps each input fixture name to the session settings used to run jobs on it.
SETTINGS_BY_INPUT = {
    "small_dir": NON_ANSI_SETTINGS,
    "unruly_dir": SMALL_TASK_SETTINGS | NON_UTC_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield result futures for the selected tests, run concurrently as planning dominates small jobs."""
    input_dirs = {
        tables: request.getfixturevalue(tables) for tables in SETTINGS_BY_INPUT
    }

    def run_job(job, tables):
        session = spark.newSession()
        for key, value in SETTINGS_BY_INPUT[tables].items():
            session.conf.set(key, value)
        return getattr(jobs, job)(session, input_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_exact_job_has_a_cross_check_query():
    assert set(build_cross_check_queries()) == set(jobs.__all__) - JOBS_WITHOUT_SQL


@pytest.mark.parametrize("tables", ["small_dir", "unruly_dir"])
@pytest.mark.parametrize("job", sorted(build_cross_check_queries()))
def test_job_matches_cross_check_query(request, runs, job, tables):
    expected = run_sql(
        build_cross_check_queries()[job], request.getfixturevalue(tables)
    )
    assert_same_rows(runs[job, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("job", jobs.__all__)
def test_empty_input_returns_no_rows(runs, job, tables):
    assert runs[job, tables].result().num_rows == 0
