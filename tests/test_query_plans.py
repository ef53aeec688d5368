"""Tests for physical plan properties that affect performance on a large archive."""

import pytest
from pyspark.sql import functions as F

from quotemill import jobs
from quotemill.operators.analyses import (
    PROFIT,
    RSI,
    SMA,
    VOLUME,
    aggregate_arrival_panes,
    nullify_unused_columns,
)
from quotemill.operators.sizes import rows_per_task
from quotemill.operators.strength import minute_ranges
from quotemill.plans.reports.rankings import rank_strengths
from quotemill.plans.reports.replay import replay_reports
from quotemill.plans.warehouse.rollups import aggregate_sessions
from quotemill.sources.bars import get_timestamped_bars, read_final_bars, parse_bars
from quotemill.sources.tables import read_archive
from tests.building import make_bar_series, write_tables
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_moving_average_prunes_nested_price_schema_to_close(spark, small_dir, plan_of):
    read_schema = "ReadSchema: struct<symbol:string,bar_time:string,price_data:struct<close:string>>"
    plan = plan_of(jobs.sma_by_bar_time(spark, small_dir))
    assert read_schema in plan and "PushedFilters: [IsNotNull(symbol)]" in plan


@pytest.mark.parametrize(
    "report",
    [replay_reports, lambda raw_df: rank_strengths(get_timestamped_bars(raw_df))],
    ids=["replay", "rsi"],
)
def test_report_with_poll_minimum_scans_archive_once(spark, small_dir, report):
    raw_df = read_archive(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert report(raw_df.mapInArrow(count_rows, raw_df.schema)).collect()
    assert rows_read.value == raw_df.count()


def test_minute_ranges_reads_and_parses_only_time_and_close(spark, small_dir, plan_of):
    plan = plan_of(minute_ranges(get_timestamped_bars(read_archive(spark, small_dir))))
    assert "price_data:struct<close:string>>" in plan and plan.count("RLIKE") == 2


@pytest.mark.parametrize(
    ("analyses", "numbers"),
    [([SMA, RSI], 1), ([VOLUME], 1), ([PROFIT], 2), ([PROFIT, VOLUME], 3)],
)
def test_panes_parse_only_required_columns(
    spark, small_dir, plan_of, analyses, numbers
):
    bars_df = nullify_unused_columns(
        analyses, parse_bars(read_archive(spark, small_dir))
    )
    assert (
        plan_of(aggregate_arrival_panes(bars_df, ["symbol"])).count("RLIKE") == numbers
    )


def test_each_field_is_parsed_once_despite_downstream_filters(
    spark, small_dir, plan_of
):
    time_and_numeric_field_count = 6
    plan = plan_of(aggregate_sessions(read_final_bars(spark, small_dir)))
    assert plan.count("RLIKE") == time_and_numeric_field_count


def test_duplicates_are_dropped_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(read_final_bars(spark, small_dir))


@pytest.mark.parametrize(
    ("job", "parses"),
    [("parse_poll_files", 1), ("window_poll_counts", 1), ("response_history_bars", 2)],
)
def test_each_level_of_json_is_parsed_once(spark, small_dir, plan_of, job, parses):
    assert plan_of(getattr(jobs, job)(spark, small_dir)).count("from_json(") == parses


@pytest.mark.parametrize(
    "job",
    ["last_known_close", "rsi_by_bar_time", "rsi_strategy_trades", "watchlist_picks"],
)
def test_plan_avoids_nested_loop_joins_python_udfs_and_single_partitions(
    spark, small_dir, plan_of, job
):
    plan = plan_of(getattr(jobs, job)(spark, small_dir))
    for operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert operator not in plan


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("job", ["exponential_moving_average", "smoothed_rsi"])
def test_smoothing_keeps_partition_size_bounded(spark, tmp_path, job):
    bars = [
        row for n in range(100) for row in make_bar_series(f"S{n}", [1, n + 3, 2] * 4)
    ]
    data_dir = write_tables(tmp_path, landed_bars=bars)

    smoothed_df = getattr(jobs, job)(spark, data_dir)

    symbol_partitions = smoothed_df.select(
        "symbol", F.spark_partition_id().alias("task")
    ).toPandas()
    assert 12 * symbol_partitions.groupby("task")[
        "symbol"
    ].nunique().max() <= 3 * rows_per_task(spark)
    assert_matches_sql(smoothed_df, job, data_dir)
