"""Tests for zone, route key and wall-clock time column expressions."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetflow.functions import clock, zones
from fleetflow.functions.clock import PeriodRange, TimeWindow
from fleetflow.functions.columns import is_finite, integer_divide
from tests.support import parse_ts, create_df


def evaluate_column(spark, schema, rows, column):
    return [
        value for (value,) in create_df(spark, schema, rows).select(column).collect()
    ]


def test_zone_parsing_accepts_only_ascii_digits_up_to_999(spark):
    # Synthetic zone strings, most of them deliberately malformed.
    valid = {"7": 7, " 7 ": 7, "007": 7, "0" * 30 + "999": 999, "0": 0}
    invalid = [
        "",
        " ",
        "N/A",
        "1.5",
        "-1",
        "+7",
        "1000",
        "1 2",
        "7\n",
        "\t7",
        "７",
        "9" * 30,
    ]
    rows = [(text,) for text in [*valid, *invalid]]

    strict = evaluate_column(
        spark, "text string", rows, zones.parse_zone_strict("text")
    )
    lenient = evaluate_column(
        spark, "text string", rows, zones.parse_zone_lenient("text")
    )

    assert strict == [*valid.values(), *[None] * len(invalid)]
    assert lenient == [*valid.values(), *[0] * len(invalid)]


def test_route_key_encoding_round_trips(spark):
    pairs = [(239, 237), (0, 0), (999, 999), (0, 999)]
    schema = "pu_zone bigint, do_zone bigint"
    key = zones.route_key()
    assert evaluate_column(spark, schema, pairs, key) == [
        1239237,
        1000000,
        1999999,
        1000999,
    ]
    decoded = F.struct(zones.pickup_zone(key), zones.dropoff_zone(key))
    assert evaluate_column(spark, schema, pairs, decoded) == pairs


def test_integer_divide_truncates_toward_zero(spark):
    assert evaluate_column(
        spark, "n bigint", [(7,), (-7,)], integer_divide("n", 2)
    ) == [3, -3]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [(0.0,), (-1e308,), (float("nan"),), (float("inf"),), (float("-inf"),)]
    assert evaluate_column(spark, "x double", values, is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_timestamps_are_floored_to_wall_clock_hour(spark):
    rows = [
        (parse_ts("2019-03-10 02:30"),),
        (parse_ts("2018-11-04 01:59:59.9"),),
        (parse_ts("1969-12-31 23:30"),),
    ]
    assert evaluate_column(spark, "ts timestamp_ntz", rows, clock.hour_start("ts")) == [
        ts.replace(minute=0, second=0, microsecond=0) for (ts,) in rows
    ]
    periods = evaluate_column(spark, "ts timestamp_ntz", rows, clock.to_period("ts"))
    assert periods == [2019031002, 2018110401, 1969123123]


def test_durations_ignore_daylight_saving_and_truncate_toward_zero(spark):
    start = parse_ts("2019-03-10 01:30")
    end = parse_ts("2019-03-10 03:30:00.9")
    rows = [(start, end), (end, start)]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_column(spark, schema, rows, clock.seconds_between("a", "b")) == [
        7200,
        -7200,
    ]
    minutes = evaluate_column(spark, schema, rows, clock.minutes_between("a", "b"))
    assert minutes == pytest.approx([120.015, -120.015])


def test_is_valid_hour_rejects_invalid_dates_and_hours(spark):
    valid = [(2020, 2, 29, 0), (1, 1, 1, 0), (9999, 12, 31, 23), (2019, 3, 10, 2)]
    invalid = [(2019, 2, 29, 0), (2019, 9, 31, 0), (2019, 13, 1, 0), (2019, 7, 0, 0)]
    invalid += [(2019, 7, 1, 24), (0, 1, 1, 0), (10000, 1, 1, 0), (2019, 7, None, 0)]
    is_valid = clock.is_valid_hour("y", "m", "d", "h")
    results = evaluate_column(
        spark, "y int, m int, d int, h int", valid + invalid, is_valid
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_daily_period_range_includes_hour_24_and_excludes_next_day():
    day_range = PeriodRange.of_day(date(2019, 7, 1))
    assert day_range == PeriodRange(2019070100, 2019070124)
    assert day_range.hours() == TimeWindow.of_days(date(2019, 7, 1), 1)


@given(st.datetimes(), st.integers(-(10**7), 10**7), st.integers(-(10**7), 10**7))
def test_time_window_contains_timestamp_iff_period_is_in_range(
    ts, lower_offset, upper_offset
):
    period = ts.year * 1_000_000 + int(ts.strftime("%m%d%H"))
    window = PeriodRange(period - lower_offset, period + upper_offset).hours()
    assert (window.start <= ts <= window.end) == (
        lower_offset >= 0 and upper_offset >= 0
    )


def test_shift_clamps_to_datetime_bounds():
    assert (
        clock.shift_clamped(datetime(9999, 12, 31), timedelta(days=2)) == datetime.max
    )
    assert clock.shift_clamped(datetime(1, 1, 2), timedelta(days=-2)) == datetime.min
