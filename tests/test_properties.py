"""Randomised checks against plain-Python brute force."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from urbanpulse.operators.sequences import consecutive_pairs
from urbanpulse.operators.stats import median_mad

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

pings = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 40), st.integers(0, 3)),
                 min_size=1, max_size=80)


@SETTINGS
@given(rows=pings, width=st.sampled_from([None, 1, 3, 10, 1000]))
def test_pairs_equal_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "uuid string, tick long, node_id long")
    got = sorted((r.uuid, tuple(r.prev), tuple(r.next)) for r in
                 consecutive_pairs(df, "uuid", ["tick", "node_id"], ["tick", "node_id"], width).collect())
    want = []
    for u in {r[0] for r in rows}:
        seq = sorted((t, n) for v, t, n in rows if v == u)
        want += [(u, a, b) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)


groups = st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                            st.one_of(st.none(), st.integers(0, 20).map(float))), min_size=1, max_size=60)


@SETTINGS
@given(rows=groups)
def test_median_mad_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in median_mad(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        row = got[g]
        assert row.readings == len(values)
        if not values:
            assert row.median is None and row.mad is None
            continue
        m = statistics.median(values)
        mad = 1.4826 * statistics.median([abs(v - m) for v in values])
        assert abs(row.median - m) < 1e-9 and abs(row.mad - mad) < 1e-9
        assert abs(row.lower_threshold - (m - 3 * mad)) < 1e-9
