"""Both speed feeds side by side, and UTM positions at known places."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from urbanpulse.plans.comparison import compare_speed_feeds
from urbanpulse.plans.comparison_sql import COMPARE_SPEED_FEEDS_SQL
from urbanpulse.plans.fleet import utm_positions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feeds_match_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(compare_speed_feeds(spark, tables), duck(tables), COMPARE_SPEED_FEEDS_SQL)


def test_zones_bands_and_edges(spark):
    places = {  # (lat, lon): zone and band
        (0.0, 0.0): (31, "N"), (-0.1, 0.0): (31, "M"), (-80.0, -180.0): (1, "C"), (84.0, 180.0): (1, "X"), (60.0, 5.0): (32, "V"), (56.0, 2.9): (31, "V"),
        (72.0, 8.9): (31, "X"), (78.0, 9.0): (33, "X"), (78.0, 33.0): (37, "X"), (-23.2, -45.9): (23, "K"),
        (84.1, 0.0): (None, None), (-80.1, 0.0): (None, None), (0.0, 180.5): (None, None), (float("nan"), 0.0): (None, None), (None, 1.0): (None, None), (1.0, float("nan")): (None, None)}
    frame = spark.createDataFrame([(i, i, *p) for i, p in enumerate(places)], "snapshot_id long, prefix long, lat double, lon double")
    found = utm_positions(frame).orderBy("prefix").collect()
    assert [(r.zone, r.band) for r in found] == list(places.values())
    assert all((r.x is None) == (r.y is None) == (r.zone is None) for r in found)
    # The equator at 0 E, 3 degrees west of its zone's meridian.
    assert abs(found[0].x - 166021.443) < 0.001 and abs(found[0].y) < 0.001
