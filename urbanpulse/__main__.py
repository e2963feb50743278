"""Run one batch job over a folder of tables and store its result.

    python -m urbanpulse JOB TABLES_DIR OUTPUT [--format parquet] [--mode overwrite]

The Spark session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name shared storage
for jobs that also publish or store intermediate tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import fleet, links, placemarks, segments, sensors

JOBS = {
    "mad_segment_anomalies": segments.mad_segment_anomalies,
    "sigma_segment_anomalies": segments.sigma_segment_anomalies,
    "segment_hour_thresholds": segments.segment_hour_thresholds,
    "segment_sigma_thresholds": segments.segment_sigma_thresholds,
    "approx_segment_thresholds": segments.approx_segment_thresholds,
    "segment_flag_counts": segments.segment_flag_counts,
    "segment_anomaly_records": segments.segment_anomaly_records,
    "segment_day_flag_counts": segments.segment_day_flag_counts,
    "store_segment_readings": segments.store_segment_readings,
    "unique_links": links.unique_links,
    "store_vehicle_pings": links.store_vehicle_pings,
    "order_pings": links.order_pings,
    "vehicle_trajectories": links.vehicle_trajectories,
    "hop_coordinates": links.hop_coordinates,
    "link_hop_speeds": links.link_hop_speeds,
    "train_link_thresholds": links.train_link_thresholds,
    "link_hour_thresholds": links.link_hour_thresholds,
    "approx_link_thresholds": links.approx_link_thresholds,
    "link_speed_samples": links.link_speed_samples,
    "link_sample_deviations": links.link_sample_deviations,
    "holdout_link_anomalies": links.holdout_link_anomalies,
    "rolling_threshold_backtest": links.rolling_threshold_backtest,
    "batch_link_anomalies": links.batch_link_anomalies,
    "snap_fleet": fleet.snap_fleet,
    "export_vehicle_documents": fleet.export_vehicle_documents,
    "fleet_link_speeds": fleet.fleet_link_speeds,
    "drop_nulls": sensors.drop_nulls,
    "get_array_item": sensors.get_array_item,
    "filtered_sensor_readings": sensors.filtered_sensor_readings,
    "sensor_channel_feed": sensors.sensor_channel_feed,
    "export_sensor_documents": sensors.export_sensor_documents,
    "configured_job": sensors.configured_job,
    "read_placemarks": placemarks.read_placemarks,
    "placemark_csv": placemarks.placemark_csv,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="urbanpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="overwrite")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"urbanpulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    result.write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
