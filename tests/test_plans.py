"""Plan shape: the core jobs stay JVM-side, never build Cartesian products or
single-partition windows, and push filters and column pruning to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from urbanpulse.plans import links as L
from urbanpulse.plans import segments as S
from urbanpulse.plans import sensors


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


CORE = [S.mad_segment_flags, S.sigma_segment_anomalies, S.segment_hour_thresholds,
        L.link_thresholds, L.link_hop_speeds, L.batch_link_anomalies,
        L.holdout_link_anomalies, L.rolling_threshold_backtest, L.vehicle_trajectories]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_core_jobs_stay_native_and_distributed(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "SinglePartition"]:
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(sensors.filtered_sensor_readings(spark, sf0001))
    assert "PushedFilters: [IsNotNull(humidity), IsNotNull(capability), GreaterThanOrEqual(humidity,90.0)" in plan \
        or ("GreaterThanOrEqual(humidity,90.0)" in plan and "EqualTo(capability,environment_monitoring)" in plan)
    assert "ReadSchema: struct<uuid:string,capability:string,temperature:double,humidity:double," \
           "created_at:timestamp>" in plan


def test_segment_scan_reads_only_the_capability(spark, sf0001):
    plan = _plan(S.segment_hour_thresholds(spark, sf0001))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("edge_monitoring" in s for s in scan)
