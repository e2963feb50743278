"""Approximate bands keep the promised rank error against exact samples."""

from __future__ import annotations

import math

import pytest

from urbanpulse.plans import links as L
from urbanpulse.plans import segments as S


def _within_ranks(values, got, n):
    r, e = math.ceil(n / 2), math.ceil(n / 100)
    lo, hi = values[max(1, r - e) - 1], values[min(n, r + e) - 1]
    return lo - 1e-9 <= got <= hi + 1e-9


def _check(samples, row):
    n = len(samples)
    assert row.hop_count_or_readings == n
    assert _within_ranks(samples, row.median, n)
    devs = sorted(abs(s - row.median) for s in samples)
    assert _within_ranks(devs, row.mad / 1.4826, n)
    assert row.lower_threshold == pytest.approx(row.median - 3 * row.mad)
    assert row.upper_threshold == pytest.approx(row.median + 3 * row.mad)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_bands_rank_window(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {r.link_id: r.samples for r in L.link_speed_samples(spark, tables).collect()}
    approx = L.approx_link_thresholds(spark, tables).withColumnRenamed("hop_count", "hop_count_or_readings")
    rows = approx.collect()
    assert len(rows) == len(exact)
    for row in rows:
        _check(exact[row.link_id], row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_bands_rank_window(spark, data_root, folder):
    from pyspark.sql import functions as F
    tables = f"{data_root}/{folder}"
    keys = S.SEGMENT_KEYS
    readings = S.segment_readings(spark, tables)
    exact = {tuple(r[k] for k in keys): sorted(r.v) for r in
             readings.groupBy(*keys).agg(F.collect_list("avg_speed").alias("v")).collect()}
    rows = S.approx_segment_thresholds(spark, tables).withColumnRenamed(
        "readings", "hop_count_or_readings").collect()
    assert len(rows) == len(exact)
    for row in rows:
        samples = exact[tuple(row[k] for k in keys)]
        if not samples:
            assert row.hop_count_or_readings == 0 and row.median is None
        else:
            _check(samples, row)
