"""Trips, travel demand and drifting speeds against reference SQL and small cases."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from urbanpulse.operators.trips import split_trips
from urbanpulse.plans import traffic, traffic_sql
from urbanpulse.streaming.ordered import append_version, read_appended


@pytest.mark.parametrize("name", ["trip_demand", "link_speed_drift"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(traffic, name)(spark, tables), duck(tables), getattr(traffic_sql, f"{name.upper()}_SQL"))


def test_trips_end_at_pauses(spark):
    pings = [("a", 0, 1), ("a", 600, 2), ("a", 600, 2), ("a", 1201, 3), ("a", 9000, 4), ("a", 9000, 5), ("a", 20000, 6), ("a", 20300, 7), ("b", 5, 1)]
    trips = split_trips(spark.createDataFrame(pings, "uuid string, tick long, node_id long")).collect()
    assert sorted(map(tuple, trips)) == [("a", 0, 1, 600, 2), ("a", 20000, 6, 20300, 7)]
    assert split_trips(spark.createDataFrame([], "uuid string, tick long, node_id long")).count() == 0


def test_drift_is_symmetric_and_free_of_scale(spark):
    def speeds(rows, factor=1.0):
        return spark.createDataFrame([(k, v * factor) for k, v in rows], "link_id long, speed double")

    old = [(1, 10.0 + i % 5) for i in range(50)] + [(2, 5.0), (3, float("nan"))]
    new = [(1, 12.0 + i % 5) for i in range(40)] + [(4, 7.0)]
    found = {r.link_id: r for r in traffic.compare_distributions(speeds(old), speeds(new)).collect()}
    assert set(found) == {1, 2, 4} and found[1].drifted and abs(found[1].distance - 0.4) < 1e-12
    assert found[2].distance is None and found[2].drifted is None and found[4].history_median is None
    for other in (traffic.compare_distributions(speeds(new), speeds(old)), traffic.compare_distributions(speeds(old, 8.0), speeds(new, 8.0))):
        assert {r.link_id: (r.distance, r.drifted) for r in other.collect()} == {k: (r.distance, r.drifted) for k, r in found.items()}


@pytest.mark.parametrize("folder, runs", [("sf0.001", 3), ("odd", 1)])
def test_folded_pings_match_reference_sql(spark, data_root, folder, runs):
    tables = f"{data_root}/{folder}"
    assert_same(traffic.fold_live_pings(spark, tables, runs=runs).drop("lat", "lon"), duck(tables), traffic_sql.FOLDED_PINGS_SQL)


def test_unfinished_and_repeated_runs_leave_the_table_whole(spark, scratch):
    add = append_version(scratch)
    for run in (0, 1, 1):
        add(spark.range(run * 10, run * 10 + 10).coalesce(1), run)
    spark.range(99).write.parquet(f"{scratch}/table/epoch=2")  # a run that ended before its version was written
    assert sorted(r.id for r in read_appended(spark, scratch).collect()) == list(range(20))
