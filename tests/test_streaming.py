"""Streaming jobs on small message files written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from urbanpulse.streaming import jobs
from urbanpulse.streaming.sources import LANDED_MESSAGE, read_message_stream

T0 = dt.datetime(2024, 3, 24, 0, 0, 0)


def _land(spark, folder, name, pings, offset0=0):
    # Made-up live pings in the topic's landed form.
    rows = []
    for i, p in enumerate(pings):
        value = p if isinstance(p, str) or p is None else json.dumps(p)
        rows.append((offset0 + i, 0, "data_stream", "k", value, T0))
    spark.createDataFrame(rows, LANDED_MESSAGE).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return read_message_stream(spark, format="parquet", path=f"{folder}/*",
                               options={"maxFilesPerTrigger": "1"})


def test_bounded_state_hops_drop_late_pings(spark, scratch):
    land = f"{scratch}/landing"
    for i, (tick, node) in enumerate([(0, 1), (10, 2), (5, 3)]):
        _land(spark, land, f"b{i}", [{"uuid": "v", "tick": tick, "nodeID": node}], i)
        jobs.await_all(spark, jobs.start_hops(_stream(spark, land), f"{scratch}/hops",
                                              f"{scratch}/ckpt", available_now=True))
    hops = [tuple(r) for r in spark.read.parquet(f"{scratch}/hops").collect()]
    assert hops == [("v", 0, 1, 10, 2)]


def test_repeated_pings_make_the_same_hops_wherever_batches_begin(spark, scratch):
    # Made-up pings; the second and third are repeats.
    pings = [{"uuid": "v", "tick": t, "nodeID": n} for t, n in [(0, 1), (10, 2), (10, 2), (10, 2), (20, 3)]]
    found = []
    for name, cuts in [("one", [0, 5]), ("many", [0, 2, 3, 5])]:
        for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
            _land(spark, f"{scratch}/{name}/landing", f"b{i}", pings[lo:hi], lo)
            jobs.await_all(spark, jobs.start_hops(_stream(spark, f"{scratch}/{name}/landing"), f"{scratch}/{name}/hops",
                                                  f"{scratch}/{name}/ckpt", available_now=True))
        found.append(sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/{name}/hops").collect()))
    assert found[0] == found[1] == [("v", 0, 1, 10, 2), ("v", 10, 2, 10, 2), ("v", 10, 2, 10, 2), ("v", 10, 2, 20, 3)]


def test_ingest_writes_every_row_once_across_a_restart(spark, scratch):
    land = f"{scratch}/landing"
    _land(spark, land, "a", [{"uuid": "v", "tick": "7.0", "nodeID": 3, "lat": -23.1, "lon": -45.9},
                             '{"uuid": "v", "tick', None, "{}"])
    run = lambda: jobs.await_all(spark, jobs.start_ping_ingest(
        _stream(spark, land), f"{scratch}/out", f"{scratch}/ckpt", available_now=True))
    run()
    _land(spark, land, "b", [{"uuid": "w", "tick": 9, "nodeID": "4"}], 10)
    run()
    run()
    rows = sorted((r.msg_offset, r.uuid, r.tick, r.node_id) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert rows == [(0, "v", 7, 3), (1, None, None, None), (2, None, None, None),
                    (3, None, None, None), (10, "w", 9, 4)]


def test_complete_mode_scoring_ignores_arrival_order(spark, scratch):
    links = spark.createDataFrame([(1, 1, 2, 100.0), (2, 2, 3, 50.0)],
                                  "link_id long, from_node long, to_node long, length double")
    bands = spark.createDataFrame([(1, 5.0, 15.0)], "link_id long, lower_threshold double, upper_threshold double")
    land = f"{scratch}/landing"
    _land(spark, land, "a", [{"uuid": "v", "tick": 20, "nodeID": 3}])
    _land(spark, land, "b", [{"uuid": "v", "tick": 0, "nodeID": 1}, {"uuid": "v", "tick": 10, "nodeID": 2}], 5)
    jobs.await_all(spark, jobs.start_link_anomalies(_stream(spark, land), links, bands, f"{scratch}/out",
                                                    f"{scratch}/ckpt", available_now=True))
    got = sorted((r.link_id, r.speed, r.is_anomaly) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, 10.0, False), (2, 5.0, None)]


def test_trajectories_on_a_processing_time_trigger(spark, scratch):
    land = f"{scratch}/landing"
    _land(spark, land, "a", [{"uuid": "v", "tick": 9, "nodeID": 2}, {"uuid": "v", "tick": 3, "nodeID": 1}])
    _land(spark, land, "b", [{"uuid": "v", "tick": 5, "nodeID": 7}, {"uuid": "w", "tick": 1, "nodeID": 4}], 2)
    query = jobs.start_trajectories(_stream(spark, land), f"{scratch}/out", f"{scratch}/ckpt", trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.uuid: [tuple(p) for p in r.trajectory] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"v": [(3, 1), (5, 7), (9, 2)], "w": [(1, 4)]}


def test_idle_expiry_is_refused_for_drain_runs(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        jobs.start_hops(_stream(spark, scratch), f"{scratch}/hops", f"{scratch}/ckpt",
                        available_now=True, idle_timeout_ms=1000)
