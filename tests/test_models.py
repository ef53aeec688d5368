"""Tests for the models, using simple baselines on held-out data and injected anomalies."""

from random import Random

import numpy as np
import pytest

from quotemill import jobs
from quotemill.cross_checks import with_shared_steps
from quotemill.plans.models.bad_prices import find_suspect_bars
from quotemill.plans.models.clusters import FEATURES, cluster_symbols
from quotemill.plans.models.comovement import group_correlated_symbols
from quotemill.plans.models.forecasts import (
    TRAIN_BEFORE,
    forecast_direction,
    forecast_volume,
    build_window_samples,
)
from quotemill.sources.bars import get_final_bars
from tests.building import archive, make_bar, exchange_time, make_bar_series
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples

SAMPLES_QUERY = """
    SELECT a.symbol, a.window_end, sign(a.profit_numerator) AS sign, a.total_volume,
        b.profit_numerator > 0 AS went_up, b.total_volume AS next_volume
    FROM final_windows a
    JOIN final_windows b ON b.symbol = a.symbol AND b.window_start = a.window_end
    WHERE a.tumbling
"""
PROFILES_QUERY = """
    SELECT symbol, avg(ln(close / 1e4)) AS log_price, avg(ln(1 + volume)) AS log_volume,
        avg((high - low) / close) AS relative_range
    FROM final_bars
    GROUP BY symbol
    HAVING count(*) >= 10
"""
PREVIOUS_WEEK_OFFSET_MINUTES = -7 * 24 * 60


def join_ground_truth(forecasts, data_dir):
    """Return the training set and the test set joined to forecasts, asserting a 1:1 match."""
    samples = run_sql(with_shared_steps(SAMPLES_QUERY), data_dir).to_pandas()
    is_training = samples.window_end < TRAIN_BEFORE
    training = samples[is_training]
    held_out = samples[~is_training]
    forecasts = forecasts.toArrow().to_pandas()
    scored = held_out.merge(forecasts)
    assert len(scored) == len(held_out) == len(forecasts) > 1000
    return training, scored


def test_direction_forecast_beats_per_sign_base_rate(spark, sample_dir, tmp_path):
    forecasts_df = jobs.next_window_direction(spark, sample_dir, str(tmp_path))
    training, scored = join_ground_truth(forecasts_df, sample_dir)

    def log_loss(probability):
        return -np.log(np.where(scored.went_up, probability, 1 - probability)).mean()

    baseline = scored["sign"].map(training.groupby("sign").went_up.mean())
    assert log_loss(scored.up_probability) < log_loss(baseline)
    assert list(tmp_path.glob("*/metadata"))


def test_volume_forecast_beats_linear_baseline(spark, sample_dir):
    training, scored = join_ground_truth(
        jobs.next_window_volume(spark, sample_dir), sample_dir
    )

    def mean_squared_error(log_volume):
        return ((log_volume - np.log1p(scored.next_volume)) ** 2).mean()

    coefficients = np.polyfit(
        np.log1p(training.total_volume), np.log1p(training.next_volume), 1
    )
    baseline = np.polyval(coefficients, np.log1p(scored.total_volume))
    assert mean_squared_error(np.log1p(scored.predicted_volume)) < mean_squared_error(
        baseline
    )


def test_features_do_not_leak_future_bars(spark):
    history = make_bar_series("A", [3, 1, 4, 1, 5, 9, 2, 6, 5, 3])
    future_variants = [
        [make_bar("A", 10, 9, open=1, low=1, volume=7)],
        [make_bar("A", 10, 1, volume=9000)],
    ]
    row_a, row_b = (
        build_window_samples(get_final_bars(archive(spark, history + bars))).first()
        for bars in future_variants
    )
    assert {name for name in row_a.asDict() if row_a[name] != row_b[name]} == {
        "went_up",
        "next_volume",
    }


@pytest.mark.parametrize(
    ("training", "volume"),
    [
        ([], 1000),
        (make_bar_series("A", [1] * 11, PREVIOUS_WEEK_OFFSET_MINUTES, volume=0), 0),
    ],
    ids=["no case", "one case"],
)
def test_forecasts_handle_insufficient_training_data(spark, tmp_path, training, volume):
    samples_df = build_window_samples(
        get_final_bars(archive(spark, training + make_bar_series("A", [1] * 11)))
    )
    assert collect_sorted_tuples(
        forecast_direction(samples_df, str(tmp_path)), "up_probability"
    ) == [(0.5,)]
    assert collect_sorted_tuples(
        forecast_volume(samples_df, str(tmp_path)), "predicted_volume"
    ) == [(volume,)]


def test_cluster_inertia_is_close_to_best_reference_k_means_run(spark, sample_dir):
    clustered = jobs.symbol_clusters(spark, sample_dir).toArrow()
    assert_same_rows(
        clustered.drop("cluster_id"),
        run_sql(with_shared_steps(PROFILES_QUERY), sample_dir),
    )
    points = clustered.select(list(FEATURES)).to_pandas().to_numpy()
    points = (points - points.mean(0)) / points.std(0)

    def inertia(labels):
        return sum(
            points[labels == n].var(0).sum() * (labels == n).sum() for n in set(labels)
        )

    def run_reference_k_means(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = [points[labels == n].mean(0) for n in set(labels)]
        return labels

    actual_labels = clustered["cluster_id"].to_numpy()
    assert set(actual_labels) == {0, 1, 2, 3}
    assert inertia(actual_labels) <= 1.1 * min(
        inertia(run_reference_k_means(seed)) for seed in range(30)
    )


def test_identical_profiles_share_a_cluster_even_with_fewer_than_k_clusters(spark):
    prices = {"A": 1, "B": 1, "C": 1, "D": 1, "E": 50}
    bars = [
        row
        for symbol, price in prices.items()
        for row in make_bar_series(symbol, [price] * 10)
    ]
    clustered_df = cluster_symbols(
        get_final_bars(archive(spark, bars + make_bar_series("BRIEF", [9] * 9)))
    )
    assert collect_sorted_tuples(clustered_df, "symbol", "cluster_id") == list(
        zip("ABCDE", [0, 0, 0, 0, 1])
    )


def test_flags_injected_anomalies_but_not_real_price_moves(spark):
    rng = Random(8)

    def make_noisy_prices(base_price, noise, minutes=40):
        return [
            f"{base_price * (1 + rng.uniform(-noise, noise)):.4f}"
            for _ in range(minutes)
        ]

    normal_bars = [
        *make_bar_series("CALM", make_noisy_prices(100, 0.001)),
        *make_bar_series("WILD", make_noisy_prices(1, 0.3)),
        *make_bar_series(
            "SPLIT", make_noisy_prices(100, 0.001) + make_noisy_prices(10, 0.001)
        ),
        *make_bar_series("BRIEF", [1, 10]),
    ]
    # Synthetic feed errors. The last one is the only record for its minute.
    anomalous_bars = [
        make_bar("CALM", 5, 1000),
        make_bar("CALM", 12, 100, open=10, low=10),
        make_bar("CALM", 20, 150),
        make_bar("CALM", 28, 100, open=0),
        make_bar("CALM", 40, 1000, open=100, high=100, low=100),
    ]
    suspect_df = find_suspect_bars(archive(spark, normal_bars + anomalous_bars))
    assert collect_sorted_tuples(suspect_df, "symbol", "ts", "kind", "is_valid") == [
        ("CALM", exchange_time(5), "decimal_shift", True),
        ("CALM", exchange_time(12), "decimal_shift", True),
        ("CALM", exchange_time(20), "spike", True),
        ("CALM", exchange_time(28), "not_positive", False),
        ("CALM", exchange_time(40), "decimal_shift", False),
    ]


def test_flags_anomalies_across_month_boundary_and_with_per_symbol_scale(spark):
    next_month_offset = 20 * 24 * 60
    bars = [
        *make_bar_series("PAUSED", [100] * 60),
        *make_bar_series("PAUSED", [100, 1000], next_month_offset),
        *make_bar_series("FLAT", [50] * 20 + [60] + [50] * 20),
        make_bar("ALONE", 0, 0),
    ]
    assert collect_sorted_tuples(
        find_suspect_bars(archive(spark, bars)), "symbol", "ts", "kind"
    ) == [
        ("ALONE", exchange_time(0), "not_positive"),
        ("FLAT", exchange_time(20), "spike"),
        ("PAUSED", exchange_time(next_month_offset + 1), "decimal_shift"),
    ]


def test_groups_correlated_symbols_across_large_watchlist(spark):
    rng = Random(4)
    price_series = [[rng.randint(900, 1100) for _ in range(120)] for _ in range(40)]
    symbols = [f"S{n:03}" for n in range(160)]
    bars = [
        row
        for n, symbol in enumerate(symbols)
        for row in make_bar_series(symbol, price_series[n % 40])
    ]
    watchlist_df = spark.createDataFrame(
        [(1, symbol) for symbol in symbols], ["poller_id", "symbol"]
    )

    groups_df = group_correlated_symbols(
        get_final_bars(archive(spark, bars)), watchlist_df
    )

    expected = [(symbol, symbols[n % 40], 4) for n, symbol in enumerate(symbols)]
    assert (
        collect_sorted_tuples(groups_df, "symbol", "group_symbol", "group_size")
        == expected
    )
