"""Equal speeds are no anomaly, positions have no gaps, and JSON and number parsing keep values as they are."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from urbanpulse.functions.parsing import to_double
from urbanpulse.operators.relational import feature_payloads
from urbanpulse.operators.sequences import global_position
from urbanpulse.operators.stats import flag_against, mean_stddev


def test_equal_speeds_are_not_flagged(spark):
    rows = spark.createDataFrame([("a", 0.1)] * 3, "k string, v double")
    bands = mean_stddev(rows, ["k"], "v")
    flags = flag_against(rows, bands, ["k"], "v", ["lower_threshold", "upper_threshold"])
    assert {r.is_anomaly for r in flags.collect()} == {False}


def test_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(120_000, numPartitions=6).select(F.xxhash64("id").alias("h"), (F.col("id") % 7).alias("extra"))
        got = global_position(rows, [F.col("h").asc()], slices=8)
        assert tuple(got.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()) == (120_000, 120_000, 1, 120_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_payload_keeps_microseconds_and_nulls(spark):
    rows = spark.sql("select 'b' as b, timestamp'2024-03-04 00:00:00.123456' as t, cast(null as double) as x")
    entry = json.loads(feature_payloads(rows, ["t", "x"], "b").first().payload)["data"][0]
    assert ".123456" in entry["t"] and entry["x"] is None


def test_number_suffixes_are_not_numbers(spark):
    rows = spark.createDataFrame([("12d",), ("0x1p3",), (" 1.5 ",), ("3e2",), ("NaN",)], "s string")
    got = [r[0] for r in rows.select(to_double("s")).collect()]
    assert got[:4] == [None, None, 1.5, 300.0] and got[4] != got[4]
