"""Tests that jobs writing tables are idempotent and rewrite only the affected partitions."""

import gzip
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from quotemill import jobs, storage
from quotemill.operators.analyses import VOLUME
from quotemill.plans.ingest.polls import pack_polls
from quotemill.plans.signals.moving_averages import find_crossovers
from quotemill.plans.warehouse import restatement
from quotemill.plans.warehouse.bar_table import get_or_create_bar_table
from quotemill.sources.polls import POLL_TEXT_SCHEMA
from quotemill.sources.tables import read_polls
from quotemill.storage import WORK_FOLDER_SETTING, Table, materialize, get_work_folder
from tests.building import (
    make_bar,
    exchange_time,
    make_poll,
    make_response_body,
    make_bar_series,
    utc,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_tuples,
)

MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize(
    "job",
    [
        "backfill_missing_bars",
        "bar_revision_history",
        "compact_poll_files",
        "daily_session_summary",
        "export_nested_polls",
        "nightly_restatement",
        "quarantine_invalid_bars",
        "responses_to_poll_files",
        "upsert_bar_table",
    ],
)
def test_job_is_idempotent(spark, unruly_dir, tmp_path, job):
    for _ in range(2):
        stored_df = getattr(jobs, job)(spark, unruly_dir, f"{tmp_path}/out/")
    assert_matches_sql(stored_df, job, unruly_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.approx_distinct_bars,
        jobs.bar_revision_history,
        jobs.daily_session_summary,
        jobs.quarantine_invalid_bars,
        jobs.replay_archive_reports,
    ],
)
def test_rebuild_from_smaller_archive_matches_fresh_run(spark, tmp_path, job):
    today_bars = make_bar_series("A", [1, "N/A"])
    yesterday_bars = make_bar_series("A", [2, "N/A"], -MINUTES_PER_DAY)
    job(
        spark,
        write_tables(tmp_path / "both", landed_bars=today_bars + yesterday_bars),
        f"{tmp_path}/out",
    )
    subset_dir = write_tables(tmp_path / "today", landed_bars=today_bars)
    rebuilt_df = job(spark, subset_dir, f"{tmp_path}/out")
    assert_same_rows(rebuilt_df.toArrow(), job(spark, subset_dir).toArrow())


def test_rebuild_drops_only_in_scope_partitions_and_can_restore_them(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "value int, kind string, part int", ["kind", "part"]
    )
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 1)], table.schema)
    table.rebuild(df)
    table.rebuild(df.filter("value = 2"), kind=["a"])
    assert collect_sorted_tuples(table.read(), "value") == [(2,), (3,)]
    table.rebuild(df.filter("value = 1"), part=[1])
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (2,)]


def test_revised_bar_rewrites_only_its_hour_partition(spark, tmp_path):
    bars = [make_bar("A", 60 * hour, 1) for hour in range(5)]
    revision = make_poll(9, make_bar_series("A", [2]))
    data_dir = write_tables(tmp_path / "in", landed_bars=bars, poll_files=[revision])
    get_or_create_bar_table(spark, data_dir, str(tmp_path))
    date_partition = tmp_path / "bars/trade_date=2024-03-12"
    mtimes_before = get_file_mtimes(date_partition)
    jobs.upsert_bar_table(spark, data_dir, str(tmp_path))
    assert {
        path.parent.name
        for path in mtimes_before.keys() ^ get_file_mtimes(date_partition).keys()
    } == {"hour=10"}


@pytest.fixture
def revised_and_backfilled(tmp_path):
    response = {
        "response_id": 1,
        "poll_id": 1,
        "poller_id": 1,
        "symbol": "C",
        "fetched_at": utc(5),
    }
    return write_tables(
        tmp_path / "in",
        landed_bars=[
            make_bar("A", 0, 2),
            make_bar("B", 0, 3),
            make_bar("A", -MINUTES_PER_DAY, 5),
        ],
        poll_files=[make_poll(2, [make_bar("A", 0, 7)])],
        quote_responses=[
            response | {"body": make_response_body([make_bar("C", 1, 4)])}
        ],
    )


def test_refresh_includes_backfilled_bars(spark, tmp_path, revised_and_backfilled):
    refresh = jobs.refresh_changed_windows
    for job in (refresh, jobs.backfill_missing_bars, refresh):
        job(spark, revised_and_backfilled, f"{tmp_path}/out")
    report = spark.read.parquet(f"{tmp_path}/out/moving_averages")
    expected_in_both_windows = 2 * [("A", 5), ("A", 7), ("B", 3), ("C", 4)]
    assert collect_sorted_tuples(report, "symbol", "avg_close") == sorted(
        expected_in_both_windows
    )


def test_restatement_recovers_from_interruption_after_merge(
    spark, tmp_path, monkeypatch, revised_and_backfilled
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(restatement, "restate", Mock(side_effect=KeyboardInterrupt))
        jobs.nightly_restatement(spark, revised_and_backfilled, f"{tmp_path}/out")
    yesterday_partition = tmp_path / "out/rankings/report_date=2024-03-11"
    mtimes_before = get_file_mtimes(yesterday_partition)

    rankings = jobs.nightly_restatement(
        spark, revised_and_backfilled, f"{tmp_path}/out"
    )

    averages = rankings.filter(
        f"analysis = 'sma' AND window_end = '{exchange_time(10)}'"
    )
    assert collect_sorted_tuples(
        averages, "rank", "symbol", "metric", "old_rank", "old_metric"
    ) == [
        (1, "A", 7.0, 2, 2.0),
        (2, "C", 4.0, None, None),
        (3, "B", 3.0, 1, 3.0),
    ]
    assert mtimes_before and get_file_mtimes(yesterday_partition) == mtimes_before


def test_restatement_ranks_near_equal_averages_exactly_without_caching_upserts(
    spark, tmp_path, monkeypatch
):
    lower_price = "999999999.9998"
    higher_price = "999999999.9999"
    bars = [
        row
        for n in range(10)
        for row in make_bar_series(f"S{n}", [lower_price, *[higher_price] * n])
    ]
    tied_with_s1 = make_poll(9, make_bar_series("A", [lower_price, higher_price] * 3))
    data_dir = write_tables(tmp_path, landed_bars=bars, poll_files=[tied_with_s1])
    monkeypatch.setattr(storage, "cached", Mock(wraps=storage.cached))

    rankings = jobs.nightly_restatement(spark, data_dir)

    averages = rankings.filter(
        f"analysis = 'sma' AND window_end = '{exchange_time(10)}'"
    )
    unchanged_ranks = [(rank, f"S{10 - rank}", rank) for rank in range(1, 9)]
    changed_ranks = [(9, "A", None), (10, "S1", 9), (11, "S0", 10)]
    assert (
        collect_sorted_tuples(averages, "rank", "symbol", "old_rank")
        == unchanged_ranks + changed_ranks
    )
    storage.cached.assert_not_called()


def test_materialize_writes_to_shared_work_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(WORK_FOLDER_SETTING) in path for path in files)


def test_get_work_folder_raises_on_cluster_without_shared_folder():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=WORK_FOLDER_SETTING):
        get_work_folder(Mock(conf={}, sparkContext=spark_context))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key int, value string, part int", ["part"])

    def to_df(*rows):
        return spark.createDataFrame(rows, table.schema)

    table.seed(to_df((1, "old", 1), (2, "old", 2), (3, "old", 2)))
    mtimes_before = get_file_mtimes(tmp_path / "part=1")
    table.seed(to_df((1, "seeded again", 1)))
    table.upsert(to_df((3, "new", 2), (4, "new", 3)), ["key"])

    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (4, "new"),
    ]
    assert collect_sorted_tuples(table.read([3, 9]), "key") == [(4,)]
    assert get_file_mtimes(tmp_path / "part=1") == mtimes_before


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), "key int, value string, part int", ["part"])
    seed_df = spark.createDataFrame([(1, "old", 1), (2, "old", 1)], table.schema)
    table.seed(seed_df)

    def delete_partition_and_interrupt(*_):
        for file in (tmp_path / "part=1").iterdir():
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace_partitions", delete_partition_and_interrupt)
        table.upsert(spark.createDataFrame([(2, "new", 1)], table.schema), ["key"])

    table.seed(seed_df)
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "old"),
        (2, "new"),
    ]
    table.upsert(spark.createDataFrame([(2, "newer", 1)], table.schema), ["key"])
    table.seed(seed_df)
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "old"),
        (2, "newer"),
    ]


def test_crossovers_from_stored_bar_table_match_reference_sql(
    spark, small_dir, tmp_path
):
    bars = get_or_create_bar_table(spark, small_dir, str(tmp_path)).read()
    assert_matches_sql(find_crossovers(bars), "sma_crossovers", small_dir)


def test_refresh_matches_rebuild_and_skips_unaffected_dates(spark, tmp_path):
    revised_bar = make_bar("A", 0, 7)
    stale_bar = make_bar("A", 9, 99)
    new_bar = make_bar("A", 1, 4)
    data_dir = write_tables(
        tmp_path / "in",
        landed_bars=[
            make_bar("A", -MINUTES_PER_DAY, 5),
            make_bar("A", 0, 2),
            make_bar("A", 9, 1),
            make_bar("B", 0, 3),
        ],
        poll_files=[make_poll(2, [revised_bar, stale_bar, new_bar])],
    )
    report_dir = tmp_path / "out/moving_averages"
    yesterday_partition = "report_date=2024-03-11"

    changes = jobs.refresh_changed_windows(spark, data_dir, str(tmp_path / "out"))
    mtimes_before = get_file_mtimes(report_dir / yesterday_partition)
    jobs.refresh_changed_windows(spark, data_dir, str(tmp_path / "out"))

    assert collect_sorted_tuples(
        changes, "window_end", "old_avg_close", "new_avg_close"
    ) == [
        (exchange_time(5), 2.0, 5.5),
        (exchange_time(10), 1.5, 4.0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(report_dir)), "symbol", "window_end", "avg_close"
    ) == [
        ("A", exchange_time(5 - MINUTES_PER_DAY), 5.0),
        ("A", exchange_time(10 - MINUTES_PER_DAY), 5.0),
        ("A", exchange_time(5), 5.5),
        ("A", exchange_time(10), 4.0),
        ("A", exchange_time(15), 1.0),
        ("B", exchange_time(5), 3.0),
        ("B", exchange_time(10), 3.0),
    ]
    assert (
        mtimes_before
        and get_file_mtimes(report_dir / yesterday_partition) == mtimes_before
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("copies", [1, 50])
def test_reverting_to_earlier_values_creates_new_version(spark, tmp_path, copies):
    closes = ["1", "1.00", "2", "N/A", "2", "1"]
    bars = [
        make_bar("A", 0, close, landed_at=utc(minute))
        for minute, close in enumerate(closes)
    ]
    history = jobs.bar_revision_history(
        spark, write_tables(tmp_path, landed_bars=bars * copies)
    )
    assert collect_sorted_tuples(
        history, "version_no", "close", "valid_from", "valid_to"
    ) == [
        (1, 1.0, utc(0), utc(2)),
        (2, 2.0, utc(2), utc(5)),
        (3, 1.0, utc(5), None),
    ]


def test_single_session_summary_rewrites_only_its_partition(spark, small_dir, tmp_path):
    jobs.daily_session_summary(spark, small_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    stored_df = jobs.daily_session_summary(
        spark, small_dir, str(tmp_path), date(2024, 3, 11)
    )

    assert_matches_sql(stored_df, "daily_session_summary", small_dir)
    rewritten_partitions = {
        path.parent for path in get_file_mtimes(tmp_path).keys() ^ mtimes_before.keys()
    }
    assert rewritten_partitions == {tmp_path / "trade_date=2024-03-11"}


def test_export_is_gzipped_and_read_directly_from_output(spark, tmp_path):
    duplicate_bars = [make_bar("A", 0, 1), make_bar("A", 0, 1)]
    data_dir = write_tables(
        tmp_path / "in", landed_bars=[*duplicate_bars, make_bar("B", 1, 2)]
    )
    output_dir = tmp_path / "out"

    exported_df = jobs.export_nested_polls(spark, data_dir, str(output_dir))

    texts = [
        gzip.decompress(file.read_bytes()).decode()
        for file in output_dir.glob("*/arrived=*/part-*")
    ]
    lines = sorted((line,) for text in texts for line in text.splitlines())
    assert len(lines) == 3 and collect_sorted_tuples(exported_df, "json_text") == lines
    assert all(str(output_dir) in file for file in exported_df.inputFiles())
    bars = spark.read.json(
        str(output_dir), DataType.fromDDL(POLL_TEXT_SCHEMA).elementType
    )
    assert collect_sorted_tuples(bars, "symbol") == [("A",), ("A",), ("B",)]


def test_pack_polls_is_lossless(spark, unruly_dir, tmp_path):
    polls = read_polls(spark, unruly_dir)
    packed_df = pack_polls(polls, str(tmp_path))
    assert collect_sorted_tuples(packed_df, *polls.columns) == collect_sorted_tuples(
        polls, *polls.columns
    )


def test_replay_of_single_analysis_and_date_rewrites_only_its_partition(
    spark, tmp_path
):
    before_utc_midnight = 10 * 60 - 12
    bars = [
        row
        for price, symbol in enumerate("CAB", 1)
        for row in make_bar_series(
            symbol, range(price, 30), before_utc_midnight, volume=price
        )
    ]
    data_dir = write_tables(tmp_path / "in", landed_bars=bars)
    output_dir = tmp_path / "out"
    jobs.replay_archive_reports(spark, data_dir, str(output_dir))
    mtimes_before = get_file_mtimes(output_dir)

    stored_df = jobs.replay_archive_reports(
        spark, data_dir, str(output_dir), [VOLUME], date(2024, 3, 13)
    )

    assert_matches_sql(stored_df, "replay_archive_reports", data_dir)
    rewritten_partitions = {
        path.parent
        for path in get_file_mtimes(output_dir).keys() ^ mtimes_before.keys()
    }
    assert rewritten_partitions == {output_dir / "analysis=hvt/report_date=2024-03-13"}
    for path in output_dir.rglob("*.parquet"):
        sort_keys = [
            (row["window_end"], row["rank"]) for row in pq.read_table(path).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
