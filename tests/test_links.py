"""Link jobs against their reference SQL, and hand cases for hops and speeds."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same, duck
from urbanpulse.operators.links import consecutive_hops, hop_speeds, match_links, trajectories
from urbanpulse.operators.sequences import consecutive_pairs, global_position
from urbanpulse.plans import links as L
from urbanpulse.plans import links_sql as Q

JOBS = ["unique_links", "store_vehicle_pings", "link_hop_speeds", "train_link_thresholds",
        "vehicle_trajectories", "hop_coordinates", "order_pings", "link_speed_samples",
        "link_sample_deviations", "holdout_link_anomalies", "rolling_threshold_backtest",
        "batch_link_anomalies", "link_hour_thresholds"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(L, name)(spark, tables), duck(tables), getattr(Q, f"{name.upper()}_SQL"))


def _pings(spark, rows):
    return spark.createDataFrame(rows, "uuid string, tick long, node_id long")


def test_six_pings_make_five_hops_and_one_ping_none(spark):
    rows = [("a", t, t % 3) for t in range(6)] + [("b", 7, 1)]
    assert consecutive_hops(_pings(spark, rows)).count() == 5


def test_speed_only_on_directed_links_with_positive_ticks(spark):
    links = spark.createDataFrame([(1, 1, 2, 100.0)], "link_id long, from_node long, to_node long, length double")
    pings = _pings(spark, [("v", 0, 1), ("v", 10, 2), ("v", 20, 1), ("w", 5, 1), ("w", 5, 2)])
    out = hop_speeds(match_links(consecutive_hops(pings), links)).collect()
    assert [(r.uuid, r.speed) for r in out] == [("v", 10.0)]


@pytest.mark.parametrize("width", [None, 1, 7, 1000])
def test_bucketed_pairs_equal_a_window_whatever_the_width(spark, width):
    # one vehicle with most of the pings, as with shared tracker ids
    rows = [("hot", t, (t * 7) % 11) for t in range(400)] + \
           [(f"v{i}", t, t) for i in range(20) for t in range(i % 4)] + [("hot", 5, 5), ("hot", 5, 5)]
    df = _pings(spark, rows)
    got = consecutive_pairs(df, "uuid", ["tick", "node_id"], ["tick", "node_id"], bucket_width=width)
    got = {(r.uuid, tuple(r.prev), tuple(r.next)) for r in got.collect()}
    w = Window.partitionBy("uuid").orderBy("tick", "node_id")
    want = (df.select("uuid", F.lag(F.struct("tick", "node_id")).over(w).alias("p"),
                      F.struct("tick", "node_id").alias("n")).where("p is not null"))
    assert got == {(r.uuid, tuple(r.p), tuple(r.n)) for r in want.collect()}
    assert consecutive_pairs(df, "uuid", ["tick", "node_id"], ["tick"], bucket_width=width).count() == len(rows) - len({r[0] for r in rows})


@pytest.mark.parametrize("slices", [1, 5])
def test_trajectories_and_positions_whatever_the_slicing(spark, slices):
    rows = [("hot", (t * 37) % 101, t % 4) for t in range(300)] + [("b", 2, 1), ("b", 1, 9)]
    df = _pings(spark, rows)
    traj = {r.uuid: [tuple(p) for p in r.trajectory] for r in trajectories(df).collect()}
    assert traj["b"] == [(1, 9), (2, 1)]
    assert traj["hot"] == sorted((t, n) for u, t, n in rows if u == "hot")
    pos = global_position(df, [F.col("tick"), F.col("uuid"), F.col("node_id")], slices=slices)
    got = sorted((r.position, r.tick) for r in pos.collect())
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
    assert [t for _, t in got] == sorted(t for _, t, _ in rows)


def test_many_copies_of_one_ping(spark):
    rows = [("v", 1, 1)] * 300 + [("v", 2, 2), ("v", 0, 9)] + [("w", 5, 5)] * 2
    df = _pings(spark, rows)
    pairs = consecutive_pairs(df, "uuid", ["tick", "node_id"], ["tick", "node_id"])
    got = sorted((r.uuid, tuple(r.prev), tuple(r.next)) for r in pairs.collect())
    want = sorted([("v", (0, 9), (1, 1))] + [("v", (1, 1), (1, 1))] * 299 + [("v", (1, 1), (2, 2))]
                  + [("w", (5, 5), (5, 5))])
    assert got == want
    traj = {r.uuid: [tuple(p) for p in r.trajectory] for r in trajectories(df).collect()}
    assert traj["v"] == [(0, 9)] + [(1, 1)] * 300 + [(2, 2)] and traj["w"] == [(5, 5)] * 2


def test_positions_spread_many_equal_rows(spark):
    df = _pings(spark, [("v", 7, 1)] * 400 + [("a", 1, 1), ("z", 9, 9)])
    ranked = global_position(df, [F.col("tick"), F.col("uuid"), F.col("node_id")], slices=4)
    rows = sorted((r.position, r.uuid, r.tick) for r in ranked.collect())
    assert [p for p, *_ in rows] == list(range(1, 403))
    assert rows[0][1:] == ("a", 1) and rows[-1][1:] == ("z", 9)
    sizes = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1


def test_sample_deviations_hand_case(spark):
    samples = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (2, [7.0])], "link_id long, samples array<double>")
    got = {r.link_id: (r.median, list(r.deviations)) for r in L.sample_deviations(samples).collect()}
    assert got == {1: (2.5, [1.5, 0.5, 0.5, 1.5]), 2: (7.0, [0.0])}


def test_hops_read_the_pings_once(spark, sf0001):
    # Without adaptive execution the plan shows which shuffled rows are read again instead of computed again.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = L.hop_coordinates(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("FileScan parquet") == 1 and plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("width", [None, 10])
def test_pairs_with_nulls_and_repeated_rows(spark, width):
    rows = [(None, 1, 5, None), (None, 1, 5, None), (None, 30, 2, 1.0), ("a", None, 1, 1.0), ("a", 4, None, 2.0), ("a", 4, 3, None),
            ("a", 25, 3, 0.5), ("a", 25, 3, 0.5), ("a", 25, 3, 0.5), ("a", 90, 1, None), ("lone", 3, 3, None), ("twin", 8, 8, None), ("twin", 8, 8, None)]
    order = ["tick", "node_id", "lat"]
    df = spark.createDataFrame(rows, "uuid string, tick long, node_id long, lat double")
    got = [(r.uuid, tuple(r.prev), tuple(r.next)) for r in consecutive_pairs(df, "uuid", order, order, width).collect()]
    want = []
    for key in {r[0] for r in rows}:
        seq = sorted((r[1:] for r in rows if r[0] == key), key=lambda r: [(v is None, v or 0) for v in r])
        want += [(key, a, b) for a, b in zip(seq, seq[1:])]
    assert sorted(got, key=repr) == sorted(want, key=repr)
