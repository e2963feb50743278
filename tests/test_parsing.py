"""Lenient parsing of the feeds' text fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from urbanpulse.functions.parsing import coordinate, utc_timestamp, whole_number


def test_whole_numbers_from_text(spark):
    values = [" 1234", "1234.0", "", "NaN", None, "12.9", "-12.9", "abc", "1e3", "3.234344662E9",
              "9007199254740993"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(whole_number("t")).collect()]
    assert got == [1234, 1234, None, None, None, 12, -12, None, 1000, 3234344662, 9007199254740993]


def test_coordinates_from_padded_text(spark):
    df = spark.createDataFrame([(" -23.1717630 ",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(coordinate("t")).collect()] == [-23.171763, None, None]


def test_date_shapes_read_as_utc(spark):
    values = ["2024-03-15T19:57:03.000Z", "2024-03-21 17:05:18", "2024-03-21", " 2024-03-21 ",
              "2024-03-10T13:16:38+03:00", "not available", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(F.unix_micros(utc_timestamp("t"))).collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = [dt.datetime(2024, 3, 15, 19, 57, 3, tzinfo=dt.timezone.utc),
            dt.datetime(2024, 3, 21, 17, 5, 18, tzinfo=dt.timezone.utc),
            dt.datetime(2024, 3, 21, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 21, tzinfo=dt.timezone.utc),
            dt.datetime(2024, 3, 10, 10, 16, 38, tzinfo=dt.timezone.utc)]
    assert got == [int((w - epoch).total_seconds() * 1_000_000) for w in want] + [None, None]


def test_number_suffixes_and_hexadecimal_are_no_ticks(spark):
    df = spark.createDataFrame([(v,) for v in ["12d", "12F", "0x1p3", "0x10", "12"]], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [None, None, None, None, 12]
