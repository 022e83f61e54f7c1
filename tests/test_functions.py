"""Tests for cell-level cleaning and parsing functions. The malformed values are synthetic."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.execution import create_summary_df
from dayledger.functions import numbers, text, times
from dayledger.operators.screening import with_split_timestamp
from dayledger.schemas import BRONZE
from tests.builders import make_df, bronze_row


def make_text_df(spark, values):
    return create_summary_df(spark, [(value,) for value in values], "text string")


def assert_parses(spark, parser: Callable[[Column], Column], expected: dict):
    parsed_df = make_text_df(spark, expected).select("text", parser(F.col("text")))
    assert dict(parsed_df.collect()) == expected


def test_clean_normalizes_missing_markers_and_trims_unicode_whitespace(spark):
    expected = dict.fromkeys([None, "", " \t\r\n", *text.MISSING_MARKERS], "")
    expected |= {"\u00a0\u3000a b\u2028\u0085": "a b", " NA": "NA", "na": "na"}
    expected |= {"\u200bx": "\u200bx"}
    assert_parses(spark, text.clean, expected)


def test_event_id_is_sha256_of_concatenated_cells(spark):
    event = bronze_row("sleep", "2026-01-01", field1="480", notes="normal night")
    assert make_df(spark, BRONZE, [event]).select(text.event_hash()).first()[0] == (
        "87c6f5e89301c2a9354bcfbdcdbaaeeff86c8e6ce1c0cc77cc9bf92f22c4601f"
    )


def test_parse_day(spark):
    expected = dict.fromkeys(["2031-3-4", "3/4/31", " 03/04/2031\t"], date(2031, 3, 4))
    expected |= {
        "3/4/68": date(2068, 3, 4),
        "3/4/69": date(1969, 3, 4),
        "0001-1-1": date(1, 1, 1),
    }
    expected |= {"2/29/00": date(2000, 2, 29), "1582-10-10": date(1582, 10, 10)}
    expected |= dict.fromkeys(
        ["2026-02-30", "2/29/1900", "31-3-4", "3/4/031", "0000-01-01"]
    )
    expected |= dict.fromkeys(
        ["2025-01-01 07:00", "2025", "2025-1-001", "٣/٤/٣١", "", None]
    )
    assert_parses(spark, times.parse_day, expected)


def test_parse_12_hour_clock(spark):
    expected = {"12:00 AM": 0, "12:00 PM": 720, "6:30 pm": 1110, " 06:5   Am ": 365}
    expected |= dict.fromkeys(
        ["18:30", "6:30PM", "0:30 AM", "13:00 PM", "6:60 AM", "6:30\u202fPM"]
    )
    assert_parses(spark, times.parse_12_hour_clock, expected)


def test_parse_either_clock_accepts_24_hour_times(spark):
    expected = {"0:00": 0, "07:05": 425, "23:59": 1439, "6:30 PM": 1110}
    expected |= dict.fromkeys(["24:00", "7:5", "18:30:00", "99999999999:00", ""])
    assert_parses(spark, times.parse_either_clock, expected)


def test_every_minute_of_day_round_trips(spark):
    minute = F.col("id")
    parsed_minute = times.parse_12_hour_clock(times.timestamp_at_minute(minute))
    assert spark.range(1440).where(parsed_minute == minute).count() == 1440


def test_time_in_dst_gap_is_not_shifted(spark):
    def parse_on_dst_start(time_col):
        return times.at_minute(
            F.lit(date(2024, 3, 10)), times.parse_12_hour_clock(time_col)
        )

    assert_parses(spark, parse_on_dst_start, {"2:30 AM": datetime(2024, 3, 10, 2, 30)})


def test_parse_number(spark):
    expected = {
        "95": 95.0,
        "-.5": -0.5,
        "+5.": 5.0,
        "2.4e2": 240.0,
        "\u00a07 ": 7.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        ["1,850", "120g", "5d", "0x10", "1_000", "NaN", "1e999", ".", "e5"]
    )
    assert_parses(spark, numbers.parse_number, expected)


def test_round_to_int_rounds_half_to_even_and_returns_null_on_overflow(spark):
    expected = {
        "420.5": 420,
        "421.5": 422,
        "420.7": 421,
        "-0.5": 0,
        "-2147483648.5": -(2**31),
    }
    expected |= {
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "1e12": None,
        "abc": None,
    }
    assert_parses(
        spark, lambda cell: numbers.round_to_int(numbers.parse_number(cell)), expected
    )


def test_timestamp_split(spark):
    expected = {
        "2026-01-01 18:30:45": ("2026-01-01", "06:30 PM"),
        "2024-03-10T02:30:00.123-07:00": ("2024-03-10", "02:30 AM"),
        "9/4/25 12:05:59 am": ("2025-09-04", "12:05 AM"),
        "2025-9-4T23:59Z": ("2025-09-04", "11:59 PM"),
        "9/4/1999": ("1999-09-04", "12:00 AM"),
    }
    unparseable = [
        "",
        "18:30",
        "2025-02-30 9:00",
        "2025-01-01 24:00",
        "2025-01-01 13:00 PM",
    ]
    expected |= dict.fromkeys([*unparseable, "1/1/1"], (None, None))
    split_df = with_split_timestamp(make_text_df(spark, expected), F.col("text"))
    assert {
        row.text: (row.split_date, row.split_time) for row in split_df.collect()
    } == expected


def test_distinct_words_tokenizes_unicode_letter_sequences(spark):
    expected = {"Très très, 2x müde😴眠い": ["très", "x", "müde", "眠い"], "12 - 3": []}
    assert_parses(spark, text.distinct_words, expected)
