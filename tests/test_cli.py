"""The command-line runner stores a job's result."""

from __future__ import annotations

from urbanpulse.__main__ import JOBS, main


def test_runs_a_job_and_stores_its_result(spark, sf0001, scratch):
    main(["segment_flag_counts", sf0001, f"{scratch}/out"])
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.columns == ["is_anomaly", "rows"] and stored.count() >= 1
    assert "mad_segment_anomalies" in JOBS
