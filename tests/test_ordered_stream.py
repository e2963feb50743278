"""Hops of pings that arrive out of order, against a batch run over all of them."""

from __future__ import annotations

import random

import pytest

from urbanpulse.operators.links import consecutive_hops, unique_links
from urbanpulse.streaming import jobs, pings
from urbanpulse.streaming.ordered import late_pings, ordered_hops_handler, overwrite_version, read_hops, read_version

PING = "uuid string, tick long, node_id long"


def _batches():
    # Made-up pings of three vehicles, each up to 30 ticks late; one very late ping comes last.
    rnd = random.Random(2)
    pings = [(v, t, rnd.randint(1, 4)) for v in "abc" for t in rnd.sample(range(200), 25)]
    pings += rnd.sample(pings, 6)
    pings.sort(key=lambda p: p[1] + rnd.randint(0, 30))
    return [pings[:20], pings[20:21], [], pings[21:60], pings[60:], [("a", 7, 9), (None, 1, 1), ("b", None, 2)]]


@pytest.mark.parametrize("exact", [False, True])
def test_late_pings_take_their_place(spark, scratch, exact):
    handler, seen = ordered_hops_handler(scratch, 30, exact), []
    for epoch, rows in enumerate(_batches()):
        handler(spark.createDataFrame(rows, PING), epoch)
        if epoch == 3:  # a trigger that runs again, by a handler that knows nothing of the first run
            handler = ordered_hops_handler(scratch, 30, exact)
            handler(spark.createDataFrame(rows, PING), epoch)
        seen += rows
    late = [] if exact else [("a", 7, 9)]
    want = consecutive_hops(spark.createDataFrame([p for p in seen if None not in p and p not in late], PING))
    assert sorted(map(tuple, read_hops(spark, scratch).collect())) == sorted(map(tuple, want.collect()))
    assert [tuple(r)[:3] for r in late_pings(spark, scratch).collect()] == late
    final = read_hops(spark, scratch, final_only=True).collect()
    assert final and max(r.to_tick for r in final) < max(p[1] for p in seen if p[1]) - 30


def test_links_are_reduced_once_for_all_triggers(spark, scratch, monkeypatch):
    # Made-up pings and two parallel links, of which the later one counts; every message is a trigger.
    calls = []
    monkeypatch.setattr(jobs, "unique_links", lambda links: calls.append("start") or unique_links(links))
    monkeypatch.setattr(pings, "unique_links", lambda links: calls.append("trigger") or unique_links(links))
    links = spark.createDataFrame([(1, 1, 2, 50.0), (2, 1, 2, 100.0)], "link_id long, from_node long, to_node long, length double")
    bands = spark.createDataFrame([(2, 1.0, 5.0)], "link_id long, lower_threshold double, upper_threshold double")
    for tick, node in [(0, 1), (10, 2), (20, 1), (60, 2)]:
        spark.createDataFrame([("v", tick, node)], PING).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
    live = spark.readStream.schema(PING).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/landed")
    jobs.await_all(spark, jobs.start_ordered_link_anomalies(live, links, bands, f"{scratch}/scored", f"{scratch}/checkpoint",
                                                            delay=5, exact=True, available_now=True))
    found = read_hops(spark, f"{scratch}/scored").orderBy("from_tick").collect()
    assert [(r.from_tick, r.link_id, r.speed, r.is_anomaly) for r in found] == [(0, 2, 10.0, True), (20, 2, 2.5, False)]
    assert calls == ["start"]


def test_readers_keep_the_last_whole_table(spark, scratch):
    table = lambda *rows: spark.createDataFrame([(r,) for r in rows], "x int")
    handler = overwrite_version(scratch)
    for epoch, rows in enumerate([(1,), (1, 2), (1, 2, 3), (4,)]):
        handler(table(*rows), epoch)
        assert {r.x for r in read_version(spark, scratch).collect()} == set(rows)
    # A crash after the data but before the version leaves readers with the table before.
    table(9).write.parquet(f"{scratch}/table/epoch=4")
    assert [r.x for r in read_version(spark, scratch).collect()] == [4]
