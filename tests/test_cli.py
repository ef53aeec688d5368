"""Tests for the command-line interface."""

import pytest

from quotemill import cli, jobs
from quotemill.streaming.runner import Schedule
from tests.building import make_bar, make_poll_text, make_bar_series, write_tables
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def quotemill(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in", landed_bars=make_bar_series("A", [1, 4, "N/A"])
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["watch", "in"],
        ["watch", "in", "out", "more"],
        ["watch", "", "out"],
        ["watch", "in", "in/out"],
        ["run", "no_such_job", "in"],
        ["run", "rsi_signals", "in", "--output-dir", "out"],
    ],
)
def test_invalid_arguments_print_usage_without_starting_spark(
    monkeypatch, capsys, arguments
):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert capsys.readouterr().err.startswith("usage: quotemill")


def test_watch_triggers_every_minute_for_half_an_hour_by_default(
    quotemill, monkeypatch
):
    calls = []
    monkeypatch.setattr(cli, "publish_reports", lambda *args: calls.append(args))
    quotemill("watch", "in/", "out/")

    ((_, feed, output_dir, schedule, analyses, from_now),) = calls
    assert (feed.path, output_dir, schedule, from_now) == (
        "in",
        "out",
        Schedule(60, 1810),
        False,
    )
    assert [analysis.label for analysis in analyses] == ["sma", "mps", "rsi", "hvt"]


def test_watch_reads_raw_poll_files(quotemill, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/quotes_1.json").write_text(
        make_poll_text([make_bar("A", 0, 1, volume=7)])
    )
    stdout = quotemill(
        "watch", tmp_path / "in", tmp_path / "out", "--catch-up", "--analyses", "hvt"
    )
    assert "Stock to buy, by volume: A 7" in stdout


def test_watch_parses_one_poll_per_line_and_reports_malformed_polls(
    spark, tmp_path, capsys
):
    lines = [
        make_poll_text([make_bar("A", 0, 1, volume=7)]),
        "[{",
        "",
        make_poll_text([make_bar("A", 1, 1, volume=2)]),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/quotes.txt").write_text("\n".join(lines))
    watch_args = ["watch", f"{tmp_path}/in", "--catch-up"]

    cli.main([*watch_args, f"{tmp_path}/out", "--analyses", "hvt"])
    captured = capsys.readouterr()
    assert (
        "Stock to buy, by volume: A 9" in captured.out
        and "Skipped 1 broken polls" in captured.err
    )

    cli.main(
        [*watch_args, f"{tmp_path}/other", "--analyses", "hvt", "--layout", "json"]
    )
    assert "Skipped 3 broken polls" in capsys.readouterr().err


def test_watch_replays_export_with_original_arrival_times(
    quotemill, data_dir, tmp_path
):
    quotemill(
        "run", "export_nested_polls", data_dir, "--output-dir", tmp_path / "polls"
    )
    stdout = quotemill("watch", tmp_path / "polls", tmp_path / "out", "--catch-up")
    assert "2024-03-12 14:10:00 UTC  Stock to buy, by volume: A 300" in stdout


def test_run_writes_job_tables_and_saves_result(spark, quotemill, data_dir, tmp_path):
    options = [
        "--output-dir",
        tmp_path / "kept",
        "--save",
        tmp_path / "saved",
        "--format",
        "csv",
    ]
    quotemill("run", "quarantine_invalid_bars", data_dir, *options)
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/kept"), "reason") == [
        ("bad_price",)
    ]
    assert collect_sorted_tuples(
        spark.read.csv(f"{tmp_path}/saved", header=True), "reason"
    ) == [("bad_price",)]


def test_sql_queries_registered_views(quotemill, data_dir):
    assert "|2.5 " in quotemill("sql", data_dir, "SELECT avg_closing_price FROM sma")


def test_list_describes_every_job(quotemill):
    descriptions = dict(
        line.split(maxsplit=1) for line in quotemill("list").splitlines()
    )
    assert list(descriptions) == jobs.__all__
