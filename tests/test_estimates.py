"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from quotemill import jobs
from quotemill.cross_checks import with_shared_steps
from quotemill.streaming.most_traded import MAX_COUNTERS, run_most_traded
from tests.building import make_bar, land, make_poll
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "unruly_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(query, data_dir):
    """Run a DuckDB query and return its rows keyed by the first column."""
    rows = run_sql(with_shared_steps(query), data_dir).to_pylist()
    return {key: values for key, *values in map(dict.values, rows)}


def test_approx_volume_quantiles_are_within_rank_error(spark, data_dir):
    query = "SELECT symbol, list(volume) FROM archive_bars WHERE valid GROUP BY 1"
    exact_results = query_exact_results(query, data_dir)
    rows = jobs.approx_volume_quantiles(spark, data_dir).collect()

    assert sorted(row.symbol for row in rows) == sorted(exact_results)
    for row in rows:
        volumes = np.array(exact_results[row.symbol][0])
        assert (row.bar_count, row.max_volume) == (len(volumes), volumes.max())
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in volumes
            assert (volumes < estimate).sum() <= (quantile + 0.01) * len(volumes) + 1
            assert (volumes <= estimate).sum() >= (quantile - 0.01) * len(volumes) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, ts))
        FROM archive_bars,
            unnest([strftime(landed_at, '%Y-%m-%d %H'), landed_at::DATE::TEXT, 'all']) AS p(period)
        WHERE dated
        GROUP BY 1
    """
    exact_results = query_exact_results(query, data_dir)
    rows = jobs.approx_distinct_bars(spark, data_dir).collect()

    assert sorted(row.period_label for row in rows) == sorted(exact_results)
    for label, row_count, *estimates in rows:
        assert row_count == exact_results[label][0]
        assert estimates == pytest.approx(exact_results[label][1:], rel=0.05, abs=2)


def test_finds_heavy_hitters_with_more_symbols_than_counters(spark, tmp_path):
    rng, exact_volumes = Random(6), Counter()
    for batch_id in range(3):
        volumes = {f"SMALL{batch_id}_{n}": rng.randint(50, 150) for n in range(1000)}
        volumes |= {"STEADY": 1200, f"BURST{batch_id}": 9000, f"MINOR{batch_id}": 1500}
        exact_volumes.update(volumes)
        bars = [
            make_bar(symbol, 0, 1, volume=volume) for symbol, volume in volumes.items()
        ]
        zero_volume_poll = make_poll(24 * 60, [make_bar("IDLE", 0, 1, volume=0)])
        feed = land(tmp_path / "in", [make_poll(batch_id, bars), zero_volume_poll])
        rows = run_most_traded(spark, feed, f"{tmp_path}/out").collect()

    assert sorted(row.symbol for row in rows) == [
        "BURST0",
        "BURST1",
        "BURST2",
        "STEADY",
    ]
    for row in rows:
        assert row.day_volume == exact_volumes.total()
        assert row.volume_estimate == pytest.approx(
            exact_volumes[row.symbol], abs=0.005 * exact_volumes.total()
        )
    summary_df = spark.read.parquet(f"{tmp_path}/out/summary").filter("batch_id = 2")
    assert summary_df.filter("symbol IS NOT NULL").count() <= MAX_COUNTERS
