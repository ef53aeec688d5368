"""Tests for parsing and storing poll files, quote responses and their bars."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quotemill.plans.ingest.responses import assemble_polls
from quotemill.sources.bars import get_final_bars, get_invalid_bars, get_valid_bars
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import (
    POLL_TEXT_SCHEMA,
    extract_poll_bars,
    explode_polls,
    to_polls,
)
from quotemill.sources.responses import parse_responses
from tests.building import (
    archive,
    make_bar,
    make_df,
    write_raw_poll_files,
    make_poll,
    make_poll_text,
    make_response_body,
    make_bar_series,
    utc,
)
from tests.comparing import collect_sorted_tuples


def make_response(response_id, symbol, body, poll_id=1):
    return {
        "response_id": response_id,
        "poll_id": poll_id,
        "poller_id": 1,
        "symbol": symbol,
        "fetched_at": utc(response_id),
        "body": body,
    }


def test_explode_polls_emits_at_least_one_row_per_file(spark):
    text = make_poll_text(make_bar_series("A", [1, 2]))
    # Synthetic corruption. The truncated file contains one complete bar, which must be ignored.
    texts = [text, "[{}]", "[]", "", text[:-20], "[{}, 5]", "[null]", "{}"]
    polls = make_df(
        spark, "poll_files", [make_poll(0, t, poll_id=n) for n, t in enumerate(texts)]
    )

    assert collect_sorted_tuples(
        explode_polls(polls), "poll_id", "pos", "status", "symbol"
    ) == [
        (0, 0, "bar", "A"),
        (0, 1, "bar", "A"),
        (1, 0, "bar", None),
        (2, None, "no_bars", None),
        (3, None, "blank", None),
        *[(poll_id, None, "broken", None) for poll_id in range(4, 8)],
    ]


def test_invalid_bars_report_first_failed_validation(spark):
    invalid_cases = [
        ("no_symbol", make_bar(None, 0, "N/A")),
        ("bad_time", make_bar("A", 0, "N/A", bar_time="soon")),
        ("bad_price", make_bar("A", 0, 5, price_data=None)),
        ("bad_price", make_bar("A", 0, 5, high="NaN", volume=-1)),
        ("bad_volume", make_bar("A", 0, 0, volume=-1)),
        ("bad_range", make_bar("A", 0, 0)),
        ("bad_range", make_bar("A", 0, 5, low=6, high=4)),
        ("bad_range", make_bar("A", 0, 5, open="5.0001")),
    ]
    valid_bars = [make_bar("a ", 0, " 5 ", volume=0), make_bar("", 0, "0.0001")]
    raw_df = archive(spark, [row for _, row in invalid_cases] + valid_bars)

    expected = [(row["poll_id"], reason) for reason, row in invalid_cases]
    assert (
        collect_sorted_tuples(get_invalid_bars(raw_df), "poll_id", "reason") == expected
    )
    assert collect_sorted_tuples(get_valid_bars(raw_df), "symbol") == [("",), ("a ",)]


def test_get_final_bars_keeps_latest_valid_delivery(spark):
    deliveries = [
        make_bar("A", 0, 1, landed_at=utc(1), poll_id=9),
        make_bar("A", 0, 2, landed_at=utc(2), poll_id=3, pos=7),
        make_bar("A", 0, 3, landed_at=utc(2), poll_id=4, pos=1),
        make_bar("A", 0, 4, landed_at=utc(2), poll_id=4, pos=0),
        make_bar("A", 0, "N/A", landed_at=utc(3)),
    ]
    assert collect_sorted_tuples(
        get_final_bars(archive(spark, deliveries * 2)), "close"
    ) == [(Decimal(3),)]


def test_parse_responses_classifies_outcomes(spark):
    bodies = {
        "no_body": None,
        "broken": make_response_body(make_bar_series("A", [1]))[:-1],
        "no_series": '{"Note": "Time out", "Meta": {"Time Zone": "Eastern"}}',
        "no_bar": make_response_body([make_bar("A", 0, 1, bar_time="soon")]),
        "bar": make_response_body([make_bar("A", 0, "N/A")]),
    }
    rows = [make_response(0, outcome, body) for outcome, body in bodies.items()]
    parsed_df = parse_responses(make_df(spark, "quote_responses", rows))
    assert collect_sorted_tuples(parsed_df, "symbol", "outcome") == [
        (name, name) for name in sorted(bodies)
    ]


def test_assemble_polls_keeps_latest_bar_per_watchlist_symbol(spark):
    bars_a = make_bar_series("A", [1, " 2 "])
    bars_b = make_bar_series("B", [3, 4])
    responses = [
        make_response(1, "B", make_response_body(reversed(bars_b))),
        make_response(2, "UNLISTED", make_response_body(bars_a)),
        make_response(
            3, "A", make_response_body([*bars_a, make_bar("A", 0, 9, bar_time="soon")])
        ),
        make_response(4, "A", None),
        make_response(5, "A", "{}", poll_id=2),
    ]
    watchlists = spark.createDataFrame(
        [(1, "A"), (1, "B"), (2, "UNLISTED")], ["poller_id", "symbol"]
    )

    polls = assemble_polls(make_df(spark, "quote_responses", responses), watchlists)

    compact_json = (
        make_poll_text([bars_b[1], bars_a[1]]).replace('": ', '":').replace(", ", ",")
    )
    assert collect_sorted_tuples(polls, "landed_at", "file_text") == [
        (utc(4), compact_json),
        (utc(5), "[]"),
    ]


@pytest.mark.parametrize("layout", ["files", "json", "parquet"])
def test_land_new_preserves_bars_and_is_idempotent(spark, tmp_path, layout):
    rows = [
        make_bar('odd "\n\\ 𝐀', 0, " 1 ", poll_id=-1),
        make_bar(None, 0, None, poll_id=-1, pos=1, bar_time=None),
        make_bar("B", 1, 2, poll_id=2, poller_id=7, price_data=None),
    ]
    folder = PollFolder(str(tmp_path / "polls"), layout)
    for _ in range(2):
        folder.land_new(to_polls(archive(spark, rows * 2)))

    columns = ["poll_id", "pos", "poller_id", "symbol", "bar_time", "price_data"]
    landed_df = extract_poll_bars(folder.landed(spark))
    assert collect_sorted_tuples(landed_df, *columns) == collect_sorted_tuples(
        archive(spark, rows), *columns
    )
    assert folder.read(spark).count() == 2


@pytest.mark.usefixtures("foreign_zone")
def test_json_layout_preserves_arrival_time_microseconds(spark, tmp_path):
    arrival_time = utc(0).replace(microsecond=999_999)
    folder = PollFolder(f"{tmp_path}/polls", "json")
    folder.land(
        make_df(spark, "poll_files", [make_poll(0, "[]", landed_at=arrival_time)])
    )
    assert collect_sorted_tuples(folder.read(spark), "landed_at") == [(arrival_time,)]


def test_large_poll_is_read_without_truncation(spark, tmp_path):
    text = F.concat(F.lit("["), F.repeat(F.lit(" "), 25_000_000), F.lit("]"))
    folder = PollFolder(f"{tmp_path}/polls", "json")
    folder.land(
        make_df(spark, "poll_files", [make_poll(0, "")]).withColumn("file_text", text)
    )
    assert collect_sorted_tuples(explode_polls(folder.read(spark)), "status") == [
        ("no_bars",)
    ]


def test_raw_poll_files_are_readable_as_plain_json(spark, tmp_path):
    PollFolder(str(tmp_path)).land(
        to_polls(archive(spark, make_bar_series("A", [1, 2])))
    )
    schema = DataType.fromDDL(POLL_TEXT_SCHEMA).elementType
    bars = spark.read.json(str(tmp_path), schema).select("symbol", "priceData.*")
    assert collect_sorted_tuples(bars, "symbol", "close") == [("A", "1"), ("A", "2")]


@pytest.mark.usefixtures("foreign_zone")
def test_raw_poll_file_uses_mtime_as_arrival_time(spark, tmp_path):
    folder = write_raw_poll_files(
        tmp_path, [make_poll(2, "[]"), make_poll(3, "[]", file_name="with space.json")]
    )
    polls = replace(folder, since=utc(3)).read(spark)
    assert collect_sorted_tuples(polls, "landed_at", "file_text") == [(utc(3), "[]")]
