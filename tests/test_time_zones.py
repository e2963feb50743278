"""Dates are read and bucketed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from urbanpulse.operators.readings import with_reading_date
from urbanpulse.plans import segments as S
from urbanpulse.plans import sensors


def _snapshot(spark, tables):
    readings = with_reading_date(S.segment_readings(spark, tables)).select(
        F.unix_micros("date").alias("u"), "day", F.col("reading_date").cast("string").alias("d"))
    records = S.segment_anomaly_records(spark, tables).select("date")
    days = sensors.channel_entries(sensors.sensor_documents(spark, tables)).select(F.col("day").cast("string"))
    return [sorted(map(tuple, df.collect()), key=str) for df in (readings, records, days)]


def test_same_results_in_any_session_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/Sao_Paulo", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_snapshot(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][0]
