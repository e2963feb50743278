"""Sensor collection jobs, configured pipelines and publishers."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from urbanpulse.operators.relational import get_array_item, select_query, where_query
from urbanpulse.plans import sensors
from urbanpulse.plans import sensors_sql as Q
from urbanpulse.plans.pipeline import run_pipeline
from urbanpulse.sinks.publish import publish_bulk, publish_channel, publish_entries

JOBS = ["drop_nulls", "get_array_item", "filtered_sensor_readings", "sensor_channel_feed",
        "export_sensor_documents", "curated_sensor_documents"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(sensors, name)(spark, tables), duck(tables), getattr(Q, f"{name.upper()}_SQL"))


def _frames(folder):
    return [[json.loads(x) for x in open(p)] for p in sorted(glob.glob(f"{folder}/part-*")) if os.path.getsize(p)]


def test_channel_frames_join_first_and_carry_every_kept_document(spark, sf001, scratch):
    docs = sensors.sensor_documents(spark, sf001)
    published = sensors.publish_sensor_feed(docs, scratch)
    files = _frames(scratch)
    assert files and all(f[0]["event"] == "phx_join" and f[0]["payload"] == {} for f in files)
    updates = [m for f in files for m in f if m["event"] != "phx_join"]
    assert all(m["topic"] == "analytics" and m["event"] == "update" and m["ref"] == "" for m in updates)
    sent = sum(len(json.loads(m["payload"])["data"]) for m in updates)
    kept = docs.na.drop(subset=["temperature", "created_at", "humidity"]).count()
    assert sent == kept and len(updates) == published.count()


def test_empty_input_sends_nothing(spark, scratch):
    empty = spark.createDataFrame([], "payload string")
    publish_channel(empty, scratch)
    assert _frames(scratch) == []


def test_bulk_batches_of_51_with_the_remainder(spark, scratch):
    records = spark.createDataFrame([(json.dumps({"i": i}),) for i in range(103)], "record string").coalesce(1)
    publish_bulk(records, scratch)
    sizes = sorted(len(json.loads(m)["data"]) for p in glob.glob(f"{scratch}/part-*") for m in open(p))
    assert sizes == [1, 51, 51]


def test_array_item_out_of_range_is_null(spark):
    df = spark.createDataFrame([([1],)], "a array<int>")
    assert get_array_item(df, "a", 3, "x").first().x is None
    assert get_array_item(df, "a", -1).first().a is None


def test_where_then_select_expressions(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0)], "a int, b double")
    out = select_query(where_query(df, "b > 1"), ["a", "a + 1 AS c"]).collect()
    assert [(r.a, r.c) for r in out] == [(1, 2), (3, 4)]


def test_pipeline_source_replaces_and_sink_passes_on(spark, sf001, scratch):
    out = run_pipeline(spark, [
        ("table", {"path": f"{sf001}/sensor_documents.parquet"}),
        ("write_documents", {"location": f"{scratch}/all"}),
        ("table", {"path": f"{sf001}/road_nodes.parquet"}),
        ("where_query", {"query": "x > 0"}),
        ("select_query", {"query": "node_id"}),
    ])
    assert out.columns == ["node_id"]
    assert spark.read.json(f"{scratch}/all").count() == spark.read.parquet(
        f"{sf001}/sensor_documents.parquet").count()
    with pytest.raises(KeyError):
        run_pipeline(spark, [("no_such_step", {})])


def test_features_keep_types_and_nulls_without_drop_nil(spark):
    from urbanpulse.operators.relational import select_features

    df = spark.createDataFrame([("a", None, 1), ("b", float("nan"), 2), ("c", -999.0, 3)],
                               "name string, t double, n int")
    kept = select_features(df, ["name", "t"], drop_nil=False)
    assert kept.schema.simpleString() == "struct<name:string,t:double>" and kept.count() == 3
    assert [r.name for r in select_features(df, ["name", "t"]).collect()] == ["c"]


def test_channel_sink_in_a_pipeline_joins_only_its_topic(spark, scratch):
    rows = [(1.0, 2.0, "2024-03-04 10:00:00"), (None, 3.0, "2024-03-04 11:00:00")]
    src = f"{scratch}/docs"
    spark.createDataFrame(rows, "temperature double, humidity double, created_at string") \
        .withColumn("created_at", F.to_timestamp("created_at")).write.parquet(src)
    run_pipeline(spark, [
        ("table", {"path": src}),
        ("publish_channel", {"send": f"{scratch}/frames", "topic": "city",
                             "features": ["temperature", "created_at", "humidity"]}),
    ])
    frames = [m for f in _frames(f"{scratch}/frames") for m in f]
    assert {m["topic"] for m in frames} == {"city"}
    assert [len(json.loads(m["payload"])["data"]) for m in frames if m["event"] == "update"] == [1]


def test_a_replayed_batch_replaces_its_messages_and_frames_are_bounded(spark, scratch):
    entries = spark.range(0, 2500, numPartitions=1).select(F.to_json(F.struct("id")).alias("entry"))
    for epoch in (1, 1, 2):
        publish_entries(entries, scratch, epoch=epoch)
    for epoch in (1, 2):
        (frames,) = _frames(f"{scratch}/epoch={epoch}")
        data = [json.loads(m["payload"])["data"] for m in frames if m["event"] == "update"]
        assert [len(d) for d in data] == [1000, 1000, 500]
        assert [e["id"] for d in data for e in d] == list(range(2500))


def test_configured_job_detects_counts_and_publishes_anomalies(spark, scratch):
    reading = lambda speed: ("monitor", 1, -23.5, -46.6, -23.6, -46.7, 8.0, "2024-03-04", speed)
    rows = [reading(30.0)] * 20 + [reading(95.0), reading(None)]
    spark.createDataFrame(rows, "uuid string, day int, origin_lat double, origin_lon double, dest_lat double, dest_lon double, "
                                "ref_hour double, date string, avg_speed double") \
        .withColumn("date", F.to_timestamp("date")).write.parquet(f"{scratch}/readings")
    out = run_pipeline(spark, [
        ("table", {"path": f"{scratch}/readings"}),
        ("sigma_anomalies", {}),
        ("store", {"path": f"{scratch}/scored"}),
        ("count_by_flag", {"path": f"{scratch}/flags"}),
        ("where_query", {"query": "is_anomaly"}),
        ("anomaly_records", {}),
        ("publish_bulk", {"send": f"{scratch}/bulk"}),
    ])
    assert {r.is_anomaly: r.rows for r in spark.read.parquet(f"{scratch}/flags").collect()} == {False: 20, True: 1, None: 1}
    assert [r.avg_speed for r in out.collect()] == [95.0]
    (request,) = [json.loads(r.value) for r in spark.read.text(f"{scratch}/bulk").collect()]
    assert request["collection"] == "anomaly" and [d["avg_speed"] for d in request["data"]] == [95.0]


def test_extract_documents_orders_nulls_last_and_caps(spark):
    from urbanpulse.operators.relational import extract_documents

    df = spark.createDataFrame([(1, "b", 2), (1, None, 1), (1, "a", 5), (2, "a", 0), (1, "a", 3)],
                               "prefix int, ts string, snap int")
    out = [(r.ts, r.snap) for r in extract_documents(df, {"prefix": 1}, ["ts", "snap"], 3).collect()]
    assert out == [("a", 3), ("a", 5), ("b", 2)]


def test_extract_json_fields_names_and_paths(spark):
    from urbanpulse.operators.relational import extract_json_fields

    # Made-up message values, one of them cut short.
    df = spark.createDataFrame([('{"uuid": "v", "tick": 5.0, "pos": {"lat": -23.1}}',), ('{"uuid": "w"',), (None,)],
                               "value string")
    out = extract_json_fields(df, ["uuid", "tick", "$.pos.lat"]).collect()
    assert [(r.uuid, r.tick, r.pos_lat) for r in out] == [("v", "5.0", "-23.1"), (None, None, None),
                                                          (None, None, None)]


def test_document_reader_applies_a_schema_to_other_formats(spark, sf001):
    from pyspark.sql import types as T

    from urbanpulse.sources.documents import read_documents

    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("humidity", T.DoubleType())])
    docs = read_documents(spark, f"{sf001}/sensor_documents.parquet", format="parquet", schema=schema)
    assert docs.columns == ["_id", "humidity"] and docs.count() > 0


def test_every_sensor_document_is_kept_or_quarantined(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    kept = {r._id for r in sensors.curated_sensor_documents(spark, tables, scratch).collect()}
    given = {r._id: r for r in sensors.sensor_documents(spark, tables).collect()}
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {r.reason for r in rejected} == {"empty", "duplicate"}
    assert kept | {r._id for r in rejected} == set(given) and not kept & {r._id for r in rejected}
    assert all(repr(tuple(r)[:-1]) == repr(tuple(given[r._id])) for r in rejected)
