"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quotemill import jobs
from quotemill.sources.poll_folder import PollFolder
from quotemill.streaming import bar_tables
from quotemill.streaming.alerts import run_rsi_alerts, run_silence_alarms
from quotemill.streaming.bar_tables import run_bar_loader, run_first_deliveries
from quotemill.streaming.bar_time import run_averages_with_grace_period
from tests.building import (
    make_arrow_table,
    make_bar,
    exchange_time,
    land,
    write_raw_poll_files,
    make_poll,
    make_bar_series,
    utc,
    write_tables,
)
from tests.comparing import assert_matches_sql, get_file_mtimes, collect_sorted_tuples
from tests.unruly_feed import generate_edge_case_tables

ORDER_DEPENDENT_JOBS = [
    "stream_bar_time_sma",
    "stream_early_closing_windows",
    "stream_first_deliveries",
    "stream_rsi_alerts",
    "stream_silent_symbols",
]
ORDER_INDEPENDENT_JOBS = [
    "load_bar_table",
    "stream_confirmed_picks",
    "stream_four_analyses",
    "stream_latest_bars",
    "stream_watchlist_buy_picks",
]


def split_into_three_parts(polls, keep_arrival_order):
    if not keep_arrival_order:
        return [polls[part::3] for part in range(3)]
    get_landed_at = itemgetter("landed_at")
    timestamps = sorted(map(get_landed_at, polls))
    cutoffs = timestamps[len(timestamps) // 4], timestamps[len(timestamps) * 3 // 5]
    parts = groupby(
        sorted(polls, key=get_landed_at),
        lambda row: [get_landed_at(row) > c for c in cutoffs],
    )
    return [list(part) for _, part in parts]


def delete_last_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash just after a micro-batch write."""
    commit_dirs = list(output_dir.glob("**/checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / name).unlink()


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS + ORDER_INDEPENDENT_JOBS)
def test_restarts_and_micro_batch_replay_are_idempotent(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    first, second, third = split_into_three_parts(
        tables["poll_files"], job in ORDER_DEPENDENT_JOBS
    )
    source_dir = tmp_path / "in/poll_files.parquet"
    output_dir = tmp_path / "out"
    data_dir = write_tables(source_dir.parent, watchlists=tables["watchlists"])
    source_dir.unlink()

    def land_and_run(polls):
        land(source_dir, polls)
        return getattr(jobs, job)(spark, data_dir, str(output_dir))

    land_and_run(first)
    land_and_run(second)
    delete_last_commit(output_dir)
    assert_matches_sql(land_and_run(third), job, data_dir)


def test_landing_resumes_mid_poll_and_writes_each_poll_exactly_once(spark, tmp_path):
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "out"
    responses = sorted(
        tables["quote_responses"], key=itemgetter("fetched_at", "response_id")
    )
    poll_ids = [row["poll_id"] for row in responses]
    mid_poll_indices = [
        i for i, poll_id in enumerate(poll_ids) if poll_id in poll_ids[:i]
    ]
    data_dir = write_tables(tmp_path / "in", watchlists=tables["watchlists"])
    source_dir = tmp_path / "in/quote_responses.parquet"
    source_dir.unlink()
    source_dir.mkdir()

    def append_and_run(start, end):
        new_responses = make_arrow_table("quote_responses", responses[start:end])
        pq.write_table(new_responses, source_dir / f"{start}.parquet")
        return jobs.stream_response_landing(
            spark, data_dir, str(output_dir), complete=end is None
        )

    first_split = mid_poll_indices[len(mid_poll_indices) // 3]
    second_split = mid_poll_indices[-1]
    assert append_and_run(0, first_split).count() > 0
    append_and_run(first_split, second_split)
    delete_last_commit(output_dir)
    mtimes_before = get_file_mtimes(output_dir / "polls")
    landed_df = append_and_run(second_split, None)

    assert_matches_sql(landed_df, "stream_response_landing", data_dir)
    assert mtimes_before.items() <= get_file_mtimes(output_dir / "polls").items()
    assert (
        PollFolder(f"{output_dir}/polls").read(spark).count()
        == landed_df.filter("bar_no <= 1").count()
    )


@pytest.mark.parametrize(
    "job", [*ORDER_DEPENDENT_JOBS[:3], "approx_most_traded", "stream_latest_bars"]
)
def test_micro_batch_write_size_does_not_grow_with_history(spark, tmp_path, job):
    def run_and_count_written_rows(days):
        mtimes_before = get_file_mtimes(tmp_path / "out")
        polls = [
            make_poll(day * 1440 + 1, [make_bar(f"S{day}", day * 1440, 1)])
            for day in days
        ]
        land(tmp_path / "poll_files.parquet", polls)
        getattr(jobs, job)(spark, str(tmp_path), f"{tmp_path}/out")
        new_files = get_file_mtimes(tmp_path / "out").keys() - mtimes_before.keys()
        return sum(
            pq.read_metadata(path).num_rows
            for path in new_files
            if path.suffix == ".parquet"
        )

    assert run_and_count_written_rows(range(20)) >= 20
    assert 0 < run_and_count_written_rows([20]) < 10


def test_quote_board_retains_inactive_symbol_when_slot_is_reused(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bar_tables, "BATCHES_PER_SNAPSHOT", 2)
    polls = [
        make_poll(n + 1, [make_bar(symbol, n, n + 1)])
        for n, symbol in enumerate("ABAAAA")
    ]
    feed = replace(write_raw_poll_files(tmp_path / "in", polls), files_per_batch=1)
    board_df = bar_tables.run_quote_board(spark, feed, f"{tmp_path}/out")
    assert collect_sorted_tuples(board_df, "symbol", "close", "bars_seen") == [
        ("A", 6.0, 5),
        ("B", 2.0, 1),
    ]


def test_deduplicates_against_compacted_batches_without_reading_old_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bar_tables, "BATCHES_PER_BUNDLE", 2)
    poll_symbols = ["A", "AB", "BC", "ACD", "ABCDE"]
    output_dir = tmp_path / "out"
    polls = [
        make_poll(n, [make_bar(symbol, 0, n) for symbol in symbols])
        for n, symbols in enumerate(poll_symbols, 1)
    ]

    def land_and_run(polls):
        feed = replace(write_raw_poll_files(tmp_path / "in", polls), files_per_batch=1)
        return run_first_deliveries(spark, feed, str(output_dir))

    land_and_run(polls[:3])
    delete_last_commit(output_dir)
    land_and_run([])
    # Corrupt the first two batches' output so that the stream fails if it reads them.
    backups = {
        file: file.read_bytes()
        for file in output_dir.glob("bars/*/batch_id=[01]/*.parquet")
    }
    for file in backups:
        file.write_bytes(b"not Parquet")
    land_and_run(polls[3:])
    for file, content in backups.items():
        file.write_bytes(content)

    assert len(backups) == 2
    assert collect_sorted_tuples(land_and_run([]), "symbol", "close") == list(
        zip("ABCDE", range(1, 6))
    )


def test_run_without_new_files_writes_nothing(spark, unruly_dir, tmp_path):
    jobs.stream_restart_from_checkpoint(spark, unruly_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "totals")

    rerun_df = jobs.stream_restart_from_checkpoint(spark, unruly_dir, str(tmp_path))

    assert mtimes_before and get_file_mtimes(tmp_path / "totals") == mtimes_before
    assert_matches_sql(rerun_df, "stream_restart_from_checkpoint", unruly_dir)


def test_parquet_backlog_is_not_split_out_of_arrival_order(spark, tmp_path):
    for minute in (2, 1):
        land(tmp_path / "in", [make_poll(minute, [make_bar("A", 0, minute)])])
    feed = PollFolder(f"{tmp_path}/in", "parquet", bytes_per_batch=1)
    with pytest.warns(UserWarning, match="batch limit"):
        first_deliveries_df = run_first_deliveries(spark, feed, f"{tmp_path}/out")
    assert collect_sorted_tuples(first_deliveries_df, "landed_at") == [(utc(1),)]


def test_raw_file_backlog_is_processed_oldest_first(spark, tmp_path):
    closes = [*range(10, 23), 1, 1]
    polls = [
        make_poll(minute + 0.5, [make_bar("A", minute, close)])
        for minute, close in enumerate(closes)
    ]
    feed = replace(
        write_raw_poll_files(tmp_path / "in", polls[::-1]), files_per_batch=6
    )

    alerts_df = run_rsi_alerts(spark, feed, f"{tmp_path}/out")

    assert len(list(tmp_path.glob("out/checkpoints/*/commits/[0-9]*"))) == 3
    assert collect_sorted_tuples(alerts_df, "ts", "signal") == [
        (exchange_time(9), "overbought"),
        (exchange_time(13), "oversold"),
    ]


def test_missing_source_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.stream_volume_report(spark, str(tmp_path))


def test_loader_quarantines_invalid_bars_and_files(spark, tmp_path):
    polls = [
        make_poll(0, make_bar_series("A", [1, "N/A"])),
        make_poll(1, "[]"),
        make_poll(2, "[{"),
        make_poll(3, ""),
    ]
    loaded_df = run_bar_loader(spark, land(tmp_path / "in", polls), f"{tmp_path}/out")

    bad_bars_df = spark.read.parquet(f"{tmp_path}/out/quarantine/bars").select(
        "*", "price_data.*"
    )
    bad_files_df = spark.read.parquet(f"{tmp_path}/out/quarantine/files")
    assert collect_sorted_tuples(loaded_df, "ts") == [(exchange_time(0),)]
    assert collect_sorted_tuples(bad_bars_df, "close", "reason") == [
        ("N/A", "bad_price")
    ]
    assert collect_sorted_tuples(bad_files_df, "file_text", "status") == [
        ("", "blank"),
        ("[{", "broken"),
    ]


def test_silence_alarm_fires_during_gap_and_resolves_when_data_resumes(spark, tmp_path):
    def run_and_collect_alarms(*polls):
        alarms_df = run_silence_alarms(
            spark, land(tmp_path / "in", polls), f"{tmp_path}/out"
        )
        return collect_sorted_tuples(alarms_df, "alarm_at", "resumed_at")

    assert (
        run_and_collect_alarms(
            make_poll(0, make_bar_series("A", [1])), make_poll(10, "[]")
        )
        == []
    )
    assert run_and_collect_alarms(make_poll(11, "")) == [(utc(10), None)]
    assert run_and_collect_alarms(make_poll(25, make_bar_series("A", ["N/A"]))) == [
        (utc(10), utc(25))
    ]


def test_window_is_published_after_grace_period(spark, tmp_path):
    def land_and_run(*polls):
        run_averages_with_grace_period(
            spark, land(tmp_path / "in", polls), f"{tmp_path}/out"
        )

    land_and_run(make_poll(4, [make_bar("A", 4, 1), make_bar("A", 300, 50)]))
    assert not list(tmp_path.glob("out/averages/*/*/*.parquet"))
    land_and_run(
        make_poll(14, [make_bar("A", 4, 3)]), make_poll(16, [make_bar("A", 4, 70)])
    )

    published_df = spark.read.parquet(f"{tmp_path}/out/averages")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/set_aside").select(
        "reason", "price_data.*"
    )
    assert collect_sorted_tuples(published_df, "window_end", "avg_closing_price") == [
        (exchange_time(5), 2.0)
    ]
    assert collect_sorted_tuples(rejected_df, "reason", "close") == [
        ("future", "50"),
        ("late", "70"),
    ]
