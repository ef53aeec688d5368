"""Tests for string parsing, exact arithmetic, and exchange-time/UTC handling."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from quotemill.functions.clock import (
    folder_stamp,
    from_instant,
    iter_hour_partitions,
    in_session,
    to_instant,
    to_utc,
)
from quotemill.functions.exact import Ratio, split_for_exact_sum
from quotemill.functions.json_text import parse_json_strict
from quotemill.functions.readings import read_bar_time, read_price, read_volume


@pytest.fixture
def assert_maps(spark):
    def check(function, input_type, expected):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect())
            == expected
        )

    return check


def test_read_price_parses_only_valid_decimals(assert_maps):
    valid = ["1", "-0.0001", "  12.5 ", "999999999.9999", "007.10"]
    invalid = [
        None,
        "",
        "NaN",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1.23456",
        "1234567890",
        "1,204.5",
    ]
    invalid_chars = [
        "1\n",
        "\t1",
        "1\N{NO-BREAK SPACE}",
        "- 1",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    expected = {text: Decimal(text) for text in valid} | dict.fromkeys(
        invalid + invalid_chars
    )
    assert_maps(read_price, "string", expected)


def test_read_volume_parses_only_valid_integers(assert_maps):
    valid = {"0": 0, " -7 ": -7, "999999999999": 999_999_999_999}
    invalid = [None, "", "1.0", "+1", "N/A", "1000000000000"]
    assert_maps(read_volume, "string", valid | dict.fromkeys(invalid))


@pytest.mark.usefixtures("foreign_zone")
def test_read_bar_time_parses_only_valid_minute_timestamps(assert_maps):
    valid = ["2024-02-29 09:30:00", "2024-03-10 02:30:00", "1969-12-31 23:59:00"]
    out_of_range = ["2023-02-29 09:30:00", "2024-03-12 24:00:00", "0000-01-01 00:00:00"]
    malformed = [
        None,
        "2024-03-12 09:30:01",
        "2024-3-12 09:30:00",
        " 2024-03-12 09:30:00",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid}
    assert_maps(
        read_bar_time, "string", expected | dict.fromkeys(out_of_range + malformed)
    )


def test_json_must_be_exactly_one_value(assert_maps):
    valid = {"[1, 2]": [1, 2], " [] \n": []}
    # Synthetic bad input: truncated, concatenated, with trailing data, or of the wrong type.
    invalid = [
        None,
        "",
        "[1, 2",
        "[1][2]",
        "[1],[2]",
        "[1] x",
        "[1]]",
        '[1],"x":2',
        "{}",
        "1",
    ]
    assert_maps(
        lambda col: parse_json_strict(col, "array<int>"),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_to_utc_uses_earlier_offset_in_dst_gap_or_overlap(assert_maps):
    expected = {
        datetime(2024, 3, 8, 9, 30): datetime(2024, 3, 8, 14, 30),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 7, 30),
        datetime(2024, 3, 11, 9, 30): datetime(2024, 3, 11, 13, 30),
        datetime(2024, 11, 3, 1, 30): datetime(2024, 11, 3, 5, 30),
    }
    assert_maps(to_utc, "timestamp_ntz", expected)


def test_trading_session_includes_open_and_excludes_close(assert_maps):
    expected = {
        datetime(2024, 3, 8, 9, 29, 59): False,
        datetime(2024, 3, 8, 9, 30): True,
        datetime(2024, 3, 8, 15, 59, 59): True,
        datetime(2024, 3, 8, 16): False,
        datetime(2024, 3, 9, 12): False,
    }
    assert_maps(in_session, "timestamp_ntz", expected)


@pytest.mark.usefixtures("foreign_zone")
def test_utc_timestamps_ignore_spark_session_time_zone(assert_maps):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 1, 999_999)
    assert_maps(folder_stamp, "timestamp_ntz", {dst_gap_ts: "2024-03-10_02-30-01"})
    round_trip = {dst_gap_ts: dst_gap_ts}
    assert_maps(lambda ts: from_instant(to_instant(ts)), "timestamp_ntz", round_trip)


def test_hour_partitions_include_both_bounds():
    partitions = iter_hour_partitions(
        datetime(2024, 3, 8, 23, 59), datetime(2024, 3, 9, 1)
    )
    assert list(partitions) == ["2024-03-08_23", "2024-03-09_00", "2024-03-09_01"]


def test_sort_key_orders_ratios_beyond_double_precision(spark):
    rng = Random(1)
    ratios = [
        (Decimal("0.3"), 3),
        (Decimal("0.1"), 1),
        (Decimal("-0.7"), 7),
        (Decimal(0), 5),
    ]
    for _ in range(200):
        count = rng.randint(1, 3000)
        total = Decimal("999999999.9999") * count - Decimal("0.0001") * rng.randint(
            0, 2
        )
        ratios.append((total * rng.choice([1, -1]), count))
    rows = [(row_id, *ratio) for row_id, ratio in enumerate(ratios)]
    undefined_rows = [(-2, None, 1), (-1, Decimal(1), 0)]

    df = spark.createDataFrame(
        rows + undefined_rows, "id int, total decimal(28,4), count bigint"
    )
    sorted_df = df.orderBy(Ratio(F.col("total"), F.col("count")).sort_key(), "id")

    expected = sorted(rows, key=lambda row: -Fraction(row[1]) / row[2]) + undefined_rows
    assert [row.id for row in sorted_df.collect()] == [row[0] for row in expected]


def test_differences_of_means_stay_exact_over_billions_of_rows(spark):
    count = 50 * 10**9
    sums = [
        (Decimal(301) * count + Decimal("0.0001") * n, Decimal(300) * count)
        for n in (0, 2, 1)
    ]
    df = spark.createDataFrame(sums, "closes decimal(28,4), opens decimal(28,4)")
    profit = Ratio(F.col("closes"), F.lit(count)) - Ratio(F.col("opens"), F.lit(count))
    assert df.orderBy(profit.sort_key()).collect() == sorted(sums, reverse=True)


def test_split_sum_avoids_catastrophic_cancellation(spark):
    large, small = 123_456.789, 1.1e-9
    df = spark.createDataFrame([(large,), (small,)], "value double")
    parts = zip(split_for_exact_sum(F.col("value")), split_for_exact_sum(F.lit(large)))
    remainder = df.agg(
        sum(F.sum(part) - large_part for part, large_part in parts)
    ).first()[0]
    assert remainder == small != (large + small) - large
