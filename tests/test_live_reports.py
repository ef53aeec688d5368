"""Tests for the report stream's file output, console output and publication timing."""

import json
import time
from dataclasses import replace
from datetime import timedelta

import pytest

from quotemill import jobs
from quotemill.cross_checks import build_cross_check_queries
from quotemill.operators.analyses import RSI, SMA, VOLUME
from quotemill.streaming import arrival_windows, reports
from quotemill.streaming.arrival_windows import WindowRange, merge_ranges, split_ranges
from quotemill.streaming.reports import build_report_stream, run_reports
from quotemill.streaming.runner import CATCH_UP, Schedule
from tests.building import make_bar, land, make_poll, utc, write_tables
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    collect_sorted_tuples,
)

FAST_SCHEDULE = Schedule(every_seconds=0.1)


@pytest.fixture
def set_clock(monkeypatch):
    def freeze_time(minute):
        for module in (arrival_windows, reports):
            monkeypatch.setattr(module, "utc_now", lambda: utc(minute))

    return freeze_time


def list_report_names(output_dir):
    return sorted(
        path.name.removeprefix("report=")
        for path in output_dir.glob("reports/report=*")
    )


def make_poll_with_volume(minute, volume):
    return make_poll(minute, [make_bar("A", 0, 1, volume=volume)])


def test_writes_one_ranked_file_per_report_and_prints_top_symbols(
    spark, tmp_path, capsys
):
    bars = [
        make_bar("A", 0, 1, volume=9),
        make_bar("B", 0, 3, volume=5),
        make_bar("C", 0, 2, open=1, volume=7),
    ]
    feed = land(
        tmp_path / "in",
        [
            make_poll(1, bars),
            make_poll(30, "[]"),
            make_poll(40, "[{"),
            make_poll(50, ""),
        ],
    )

    run_reports(spark, feed, f"{tmp_path}/out/", CATCH_UP)

    rankings = {}
    for report_dir in tmp_path.glob("out/reports/report=*"):
        (file,) = report_dir.glob("*.txt")
        symbols = [json.loads(line)["symbol"] for line in file.read_text().splitlines()]
        rankings[report_dir.name] = "".join(symbols)
    assert rankings == {
        "report=sma_2024-03-12_14-05-00": "BCA",
        "report=sma_2024-03-12_14-10-00": "BCA",
        "report=mps_2024-03-12_14-05-00": "CAB",
        "report=mps_2024-03-12_14-10-00": "CAB",
        "report=hvt_2024-03-12_14-10-00": "ACB",
    }
    assert capsys.readouterr().out.splitlines()[2:] == [
        "2024-03-12 14:10:00 UTC  Stock to buy, by volume: A 9",
        "2024-03-12 14:10:00 UTC  Most profitable stock: C avg_close=2 avg_open=1 profit=1",
        "2024-03-12 14:10:00 UTC  Average closing price: B 3, C 2, A 1",
    ]
    assert list(tmp_path.glob("out/**/checkpoints/*/commits/0"))


def test_different_reports_can_share_an_output_directory(spark, tmp_path):
    feed = land(tmp_path / "in", [make_poll_with_volume(1, 5)])
    run_reports(spark, feed, f"{tmp_path}/out", CATCH_UP, [SMA])
    volumes_df = run_reports(spark, feed, f"{tmp_path}/out", CATCH_UP, [VOLUME])
    assert collect_sorted_tuples(volumes_df, "analysis", "total_volume") == [("hvt", 5)]
    assert len(list_report_names(tmp_path / "out")) == 3


def test_any_non_blank_file_counts_towards_rsi_poll_minimum(spark, tmp_path):
    rising_polls = [
        make_poll(minute, [make_bar("A", minute, minute + 1)]) for minute in (0, 9)
    ]
    polls_without_bars = [make_poll(5, text) for text in ["[]"] * 6 + ["[{", ""]]
    feed = land(tmp_path / "in", rising_polls + polls_without_bars)
    assert run_reports(spark, feed, f"{tmp_path}/out", CATCH_UP, [RSI]).isEmpty()

    land(tmp_path / "in", [make_poll(5, "[]")])
    reports_df = run_reports(spark, feed, f"{tmp_path}/out", CATCH_UP, [RSI])
    assert collect_sorted_tuples(reports_df, "window_end", "rsi") == [(utc(10), 100.0)]


def test_late_file_rewrites_only_affected_windows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrival_windows, "SPANS_PER_PUBLICATION", 1)
    feed = land(
        tmp_path / "in", [make_poll_with_volume(1, 1), make_poll_with_volume(121, 2)]
    )
    run_reports(spark, feed, f"{tmp_path}/out", CATCH_UP, [VOLUME])
    unaffected_dir = tmp_path / "out/reports/report=hvt_2024-03-12_16-10-00"
    mtimes_before = get_file_mtimes(unaffected_dir)

    land(tmp_path / "in", [make_poll_with_volume(9, 10)])
    reports_df = run_reports(spark, feed, f"{tmp_path}/out", CATCH_UP, [VOLUME])

    assert collect_sorted_tuples(reports_df, "window_end", "total_volume") == [
        (utc(10), 11),
        (utc(130), 2),
    ]
    assert mtimes_before and get_file_mtimes(unaffected_dir) == mtimes_before


def test_live_window_is_published_by_wall_clock_time(spark, tmp_path, set_clock):
    output_dir = tmp_path / "out"
    feed = land(
        tmp_path / "in", [make_poll_with_volume(-1, 1), make_poll_with_volume(1, 2)]
    )
    stream, sink = build_report_stream(spark, feed, str(output_dir), [VOLUME])

    set_clock(2)
    with stream.running(FAST_SCHEDULE) as query:
        query.processAllAvailable()
        stream.publish_ended_by(utc(9.9))
        assert list_report_names(output_dir) == ["hvt_2024-03-12_14-00-00"]
        stream.publish_ended_by(utc(10))
        assert len(list_report_names(output_dir)) == 2

        set_clock(12)
        land(tmp_path / "in", [make_poll_with_volume(11, 3)])
        query.processAllAvailable()
        assert len(list_report_names(output_dir)) == 2

    assert collect_sorted_tuples(sink.read(), "total_volume") == [(1,), (2,), (3,)]


def test_restart_publishes_pending_windows_of_interrupted_run(
    spark, tmp_path, set_clock
):
    feed = land(tmp_path / "in", [make_poll_with_volume(1, 5)])
    stream, sink = build_report_stream(spark, feed, f"{tmp_path}/out", [VOLUME])
    set_clock(2)
    with pytest.raises(KeyboardInterrupt), stream.running(FAST_SCHEDULE) as query:
        query.processAllAvailable()
        raise KeyboardInterrupt
    assert sink.read().isEmpty()

    resumed_df = run_reports(spark, feed, f"{tmp_path}/out", CATCH_UP, [VOLUME])
    assert collect_sorted_tuples(resumed_df, "window_end", "total_volume") == [
        (utc(10), 5)
    ]


def test_timed_run_from_now_skips_earlier_polls_and_stops(spark, tmp_path, set_clock):
    feed = land(
        tmp_path / "in",
        [
            make_poll_with_volume(3, 1),
            make_poll_with_volume(4, 2),
            make_poll_with_volume(13, 4),
            make_poll_with_volume(13.5, 8),
        ],
    )
    set_clock(3.5)
    start_time = time.monotonic()

    reports_df = run_reports(
        spark, feed, f"{tmp_path}/out", Schedule(0.1, 2), [VOLUME], from_now=True
    )

    assert time.monotonic() - start_time >= 2 and not spark.streams.active
    assert collect_sorted_tuples(reports_df, "window_end", "total_volume") == [
        (utc(13.5), 6),
        (utc(23.5), 8),
    ]


def test_timed_run_drains_backlog_before_stopping(spark, tmp_path):
    for minute in range(4):
        feed = replace(
            land(tmp_path / "in", [make_poll_with_volume(minute, 1)]), files_per_batch=1
        )
    reports_df = run_reports(
        spark, feed, f"{tmp_path}/out", Schedule(0.1, 0.1), [VOLUME]
    )
    assert collect_sorted_tuples(reports_df, "total_volume") == [(4,)]


def test_timed_run_includes_only_polls_within_its_duration(spark, tmp_path):
    polls = [
        make_poll_with_volume(0.9, 1),
        make_poll_with_volume(1, 2),
        make_poll_with_volume(31.1, 4),
        make_poll_with_volume(31.2, 8),
    ]
    reports_df = jobs.live_timed_run(
        spark, write_tables(tmp_path, poll_files=polls), start=utc(1)
    )
    volumes_df = reports_df.filter("analysis = 'hvt'")
    assert collect_sorted_tuples(volumes_df, "window_end", "metric") == [
        (utc(11), 2),
        (utc(41), 4),
    ]


def test_future_dated_file_does_not_close_windows_early(spark, tmp_path, set_clock):
    feed = land(
        tmp_path / "in", [make_poll_with_volume(1, 2), make_poll_with_volume(600, 1)]
    )
    stream, _ = build_report_stream(spark, feed, f"{tmp_path}/out", [VOLUME])
    set_clock(2)
    with stream.running(FAST_SCHEDULE) as query:
        query.processAllAvailable()
        assert list_report_names(tmp_path / "out") == []


def test_timed_run_aligns_windows_to_first_poll(spark, tmp_path):
    def write_polls(dir_name, start):
        bars = [
            [make_bar("A", n, n % 7 + 1, open=4), make_bar("B", n, n % 3 + 3)]
            for n in range(30)
        ]
        polls = [make_poll(start + n * 0.75, content) for n, content in enumerate(bars)]
        return write_tables(tmp_path / dir_name, poll_files=polls)

    reports_df = jobs.live_timed_run(spark, write_polls("shifted", start=2.5))

    offset = timedelta(minutes=2.5)
    aligned_bounds = {
        name: reports_df[name] - offset for name in ("window_start", "window_end")
    }
    expected = run_sql(
        build_cross_check_queries()["stream_four_analyses"],
        write_polls("aligned", start=0),
    )
    assert_same_rows(reports_df.withColumns(aligned_bounds).toArrow(), expected)


def test_ranges_merge_when_contiguous_and_split_between_window_ends():
    def make_range(first, last):
        return WindowRange(utc(first), utc(last))

    merged = merge_ranges(
        [make_range(30, 40), make_range(1, 10), make_range(2, 3), make_range(11, 20)]
    )
    assert merged == [make_range(1, 20), make_range(30, 40)]
    assert split_ranges(merged, utc(0.9)) == ([], merged)
    assert split_ranges(merged, utc(30.5)) == (
        [make_range(1, 20), make_range(30, 30)],
        [make_range(31, 40)],
    )
    assert split_ranges(merged, utc(40)) == (merged, [])
