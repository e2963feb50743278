"""Bus snapping: projection values, nearest node against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from urbanpulse.functions.geo import utm_xy
from urbanpulse.operators import nearest
from urbanpulse.operators.nearest import nearest_node
from urbanpulse.operators.spatial import project_utm
from urbanpulse.plans import fleet
from urbanpulse.plans import fleet_sql as Q


@pytest.mark.parametrize("name", ["snap_fleet", "export_vehicle_documents", "fleet_link_speeds"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(fleet, name)(spark, tables), duck(tables),
                getattr(Q, f"{name.upper()}_SQL"), digits=4)


def test_utm_known_points(spark):
    df = spark.createDataFrame([(0.0, -45.0), (-23.55, -46.63), (None, 1.0)], "lat double, lon double")
    x, y = utm_xy("lat", "lon", 23, True)
    got = [(r.x, r.y) for r in df.select(x.alias("x"), y.alias("y")).collect()]
    assert got[0] == pytest.approx((500000.0, 10000000.0), abs=1e-3)
    assert got[1] == pytest.approx((333624.181, 7394647.522), abs=1e-3)
    assert got[2] == (None, None)


def test_utm_zone_of_each_point(spark):
    df = spark.createDataFrame([(1, -23.55, -46.63), (2, 0.0, 3.0), (3, 60.0, 4.0), (4, 78.0, 10.0), (5, 10.0, 180.0), (6, None, None)],
                               "k int, lat double, lon double")
    got = {r.k: r for r in project_utm(df, zone=None).collect()}
    assert [got[k].zone for k in range(1, 7)] == [23, 31, 32, 33, 1, None]
    assert [got[k].south for k in range(1, 7)] == [True, False, False, False, False, None]
    assert (got[1].x, got[1].y) == pytest.approx((333624.181, 7394647.522), abs=1e-3)
    assert (got[2].x, got[2].y) == pytest.approx((500000.0, 0.0), abs=1e-3)
    assert got[6].x is None and got[6].y is None


def test_export_fails_when_the_folder_reads_back_differently(spark, data_root, monkeypatch):
    monkeypatch.setattr(fleet, "read_json_documents", lambda spark, path, schema: spark.read.schema(schema).json(path).withColumn("lat", F.col("lat") + 1))
    with pytest.raises(RuntimeError, match="reads back"):
        fleet.export_vehicle_documents(spark, f"{data_root}/sf0.01")


def test_nearest_node_outside_the_block(spark):
    nodes = spark.createDataFrame([(1, -9.0, -9.0), (2, 21.0, 9.0)], "node_id long, x double, y double")
    pts = spark.createDataFrame([(1, 9.0, 9.0)], "k long, x double, y double")
    row = nearest_node(pts, nodes).first()
    assert (row.node_id, row.rounded_x, row.rounded_y) == (2, 21.0, 9.0)


def test_nearest_node_equals_brute_force_with_ties(spark):
    rnd = random.Random(7)
    nodes = [(i, float(rnd.randint(0, 50)), float(rnd.randint(0, 50))) for i in range(1, 120)]
    nodes += [(500, nodes[0][1], nodes[0][2])]  # same place under another id
    pts = [(k, rnd.uniform(-300, 350), rnd.uniform(-300, 350)) for k in range(300)]
    pts += [(900, nodes[0][1], nodes[0][2]), (901, None, 3.0), (902, 1e7, -1e7)]
    ndf = spark.createDataFrame(nodes, "node_id long, x double, y double")
    pdf = spark.createDataFrame(pts, "k long, x double, y double")
    got = {r.k: r.node_id for r in nearest_node(pdf, ndf).collect()}
    for k, x, y in pts:
        if x is None:
            assert got[k] is None
            continue
        want = min(nodes, key=lambda n: ((n[1] - x) ** 2 + (n[2] - y) ** 2, n[0]))[0]
        assert got[k] == want, k


@pytest.mark.parametrize("broadcast_cells", [1 << 16, 0])
def test_nearest_node_on_a_clustered_map(spark, monkeypatch, broadcast_cells):
    """A dense town in an empty country, searched from inside and from far away, with and without broadcasts."""
    monkeypatch.setattr(nearest, "BROADCAST_CELLS", broadcast_cells)
    rnd = random.Random(3)
    nodes = [(i, rnd.gauss(500, 3), rnd.gauss(-200, 3)) for i in range(400)]
    nodes += [(i, rnd.uniform(-1e5, 1e5), rnd.uniform(-1e5, 1e5)) for i in range(400, 450)]
    pts = [(k, rnd.gauss(500, 20), rnd.gauss(-200, 20)) for k in range(60)] + [(60, 3e6, 1e7), (61, float("nan"), 1.0)]
    got = nearest_node(spark.createDataFrame(pts, "k long, x double, y double"),
                       spark.createDataFrame(nodes + [(999, None, 1.0)], "node_id long, x double, y double"))
    assert got.columns == ["k", "x", "y", "node_id", "rounded_x", "rounded_y"]
    found = {r.k: r.node_id for r in got.collect()}
    assert found.pop(61) is None
    assert found == {k: min(nodes, key=lambda n: ((n[1] - x) ** 2 + (n[2] - y) ** 2, n[0]))[0] for k, x, y in pts[:-1]}


def test_nearest_node_of_an_empty_map(spark):
    nodes = spark.createDataFrame([], "node_id long, x double, y double")
    assert nearest_node(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), nodes).first().node_id is None
