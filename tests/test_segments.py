"""Segment detectors against their reference SQL, plus small hand cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from urbanpulse.operators.stats import mean_stddev, median_mad
from urbanpulse.plans import segments as S
from urbanpulse.plans import segments_sql as Q

CASES = [
    (S.mad_segment_flags, Q.MAD_SEGMENT_ANOMALIES_SQL),
    (S.sigma_segment_anomalies, Q.SIGMA_SEGMENT_ANOMALIES_SQL),
    (S.segment_hour_thresholds, Q.SEGMENT_HOUR_THRESHOLDS_SQL),
    (S.segment_sigma_thresholds, Q.SEGMENT_SIGMA_THRESHOLDS_SQL),
    (S.segment_flag_counts, Q.SEGMENT_FLAG_COUNTS_SQL),
    (S.segment_anomaly_records, Q.SEGMENT_ANOMALY_RECORDS_SQL),
    (S.segment_day_flag_counts, Q.SEGMENT_DAY_FLAG_COUNTS_SQL),
    (S.segment_incidents, Q.SEGMENT_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_store_segment_readings_round_trip(spark, sf001, scratch):
    stored = S.store_segment_readings(spark, sf001, output=f"{scratch}/readings")
    assert_same(stored, duck(sf001), Q.STORE_SEGMENT_READINGS_SQL)
    assert stored.schema["reading_date"].dataType.typeName() == "date"


def test_publish_sends_every_flagged_reading_in_batches_of_51(spark, sf001, scratch):
    import glob
    import json

    flagged = S.mad_segment_flags(spark, sf001)
    S.publish_anomalies(flagged, scratch)
    bodies = [json.loads(line) for p in glob.glob(f"{scratch}/part-*") for line in open(p)]
    assert all(b["collection"] == "anomaly" and 1 <= len(b["data"]) <= 51 for b in bodies)
    sent = sum(len(b["data"]) for b in bodies)
    assert sent == flagged.where("is_anomaly").count()


def _values(spark, xs):
    return spark.createDataFrame([("g", float(x)) for x in xs], "g string, v double")


def test_median_mad_hand_case(spark):
    row = median_mad(_values(spark, [10, 11, 12, 13, 100]), ["g"], "v").first()
    assert row.median == 12 and row.mad == pytest.approx(1.4826)
    assert row.lower_threshold == pytest.approx(7.5522)
    assert row.upper_threshold == pytest.approx(16.4478)


def test_even_count_averages_middle_values(spark):
    assert median_mad(_values(spark, [1, 2, 3, 4]), ["g"], "v").first().median == 2.5


def test_zero_mad_flags_every_value_off_the_median(spark):
    df = _values(spark, [5, 5, 5, 6]).withColumnRenamed("g", "origin_lat")
    df = (df.withColumn("origin_lon", F.lit(1.0)).withColumn("dest_lat", F.lit(1.0))
          .withColumn("dest_lon", F.lit(1.0)).withColumn("ref_hour", F.lit(1.0))
          .withColumnRenamed("v", "avg_speed").withColumn("uuid", F.lit("u"))
          .withColumn("date", F.lit(None).cast("timestamp")).withColumn("day", F.lit(None).cast("int")))
    flags = sorted((r.avg_speed, r.is_anomaly) for r in S.mad_anomalies(df).collect())
    assert flags == [(5.0, False), (5.0, False), (5.0, False), (6.0, True)]


def test_stddev_of_equal_values_is_zero(spark):
    row = mean_stddev(_values(spark, [0.1, 0.1, 0.1]), ["g"], "v").first()
    assert row.stddev == 0.0


def test_sigma_uses_mean_minus_k_sigma(spark):
    row = mean_stddev(_values(spark, [50] * 16 + [16]), ["g"], "v").first()
    got = (row.mean, row.stddev, row.lower_threshold, row.upper_threshold)
    assert got == pytest.approx((48, 8, 24, 72))


def test_row_level_bands_equal_window_statistics(spark):
    from pyspark.sql import Window

    from urbanpulse.operators.stats import window_mad, window_mean_stddev

    rows = [(g, float(v)) for g, vs in [("a", [1, 2, 3, 50]), ("b", [5, 5, 5, 6]), (None, [7, 9])]
            for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    w = Window.partitionBy("g")
    want = df.select("g", "v", F.avg("v").over(w).alias("mean"), F.stddev_pop("v").over(w).alias("sd"),
                     F.median("v").over(w).alias("med"))
    got_sigma = window_mean_stddev(df, ["g"], "v")
    got_mad = window_mad(df, ["g"], "v")

    a = sorted(((r.g, r.v, round(r.mean, 9), round(r.sd, 9), r.med) for r in want.collect()), key=str)
    b = sorted(((r.g, r.v, round(r.mean, 9), round(r.stddev, 9)) for r in got_sigma.collect()), key=str)
    c = sorted(((r.g, r.v, r.median) for r in got_mad.collect()), key=str)
    assert [x[:4] for x in a] == b
    assert [(x[0], x[1], x[4]) for x in a] == c
    assert got_mad.count() == df.count()


def test_detectors_take_resources_directly(spark, sf0001):
    from urbanpulse.sources.resources import SEGMENT_READING, read_capability

    resources = read_capability(spark, f"{sf0001}/segment_resources.parquet", "edge_monitoring", SEGMENT_READING)
    assert S.mad_anomalies(resources).count() == S.mad_segment_flags(spark, sf0001).count()
    first = S.sigma_anomalies(resources, first_only=True)
    assert first.count() == resources.where("capabilities.edge_monitoring is not null").count()


def test_first_reading_missing_and_empty_lists(spark):
    from urbanpulse.operators.readings import first_reading
    from urbanpulse.sources.resources import resource_schema

    schema = resource_schema("edge_monitoring")
    rows = [("none", None), ("no list", {"edge_monitoring": None}), ("empty", {"edge_monitoring": []}),
            ("two", {"edge_monitoring": [{"avg_speed": 5.0}, {"avg_speed": 6.0}]})]
    got = {r.uuid: r.avg_speed for r in first_reading(spark.createDataFrame(rows, schema), "edge_monitoring").collect()}
    assert got == {"empty": None, "two": 5.0}


def test_incidents_pass_midnight_and_end_at_a_quiet_hour(spark):
    import datetime as dt

    hours = [("2024-03-05 08:15:00", 22.0), ("2024-03-05 00:00:00", 23.9), ("2024-03-06 00:00:00", 0.0), ("2024-03-06 00:00:00", 0.0), ("2024-03-06 00:00:00", 2.0), (None, 3.0)]
    rows = [(1.0, None, 2.0, 2.0, d and dt.datetime.fromisoformat(d), h, 5.0 + i, True) for i, (d, h) in enumerate(hours)]
    columns = "origin_lat double, origin_lon double, dest_lat double, dest_lon double, date timestamp, ref_hour double, avg_speed double, is_anomaly boolean"
    found = S.incidents(spark.createDataFrame(rows, columns)).orderBy("first_hour").collect()
    assert [(r.first_hour.isoformat(" "), r.last_hour.isoformat(" "), r.hours, r.readings, r.min_speed, r.max_speed) for r in found] == \
        [("2024-03-05 22:00:00", "2024-03-06 00:00:00", 3, 4, 5.0, 8.0), ("2024-03-06 02:00:00", "2024-03-06 02:00:00", 1, 1, 9.0, 9.0)]
