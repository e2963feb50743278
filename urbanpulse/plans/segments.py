"""Speed anomalies per road segment and hour.

A monitor reports the average speed on a road segment (origin and
destination coordinates) for an hour of a day.  A reading is abnormal when
it lies outside the band of its segment and hour: median -/+ 3 scaled MAD
(robust detector) or mean -/+ 3 population standard deviations (sigma
detector).  Bands are grouped aggregates joined back to the readings, so a
segment that carries a large share of all readings is pre-aggregated in
every map task rather than gathered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import utc_date, utc_date_text
from ..operators.readings import (SEGMENT_COLUMNS, explode_capability, first_reading,
                                  normalize_segments, with_reading_date)
from ..operators.stats import count_by_flag, flag_against, mean_stddev, median_mad
from ..runtime import run_folder
from ..sinks.publish import Target, json_payload, publish_bulk
from ..sources.resources import SEGMENT_READING, read_capability, read_resources

SEGMENT_KEYS = ["origin_lat", "origin_lon", "dest_lat", "dest_lon", "ref_hour"]
MAD_BAND = ["median", "mad", "lower_threshold", "upper_threshold"]
SIGMA_BAND = ["mean", "stddev", "lower_threshold", "upper_threshold"]


def segment_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``edge_monitoring`` reading, flattened and typed."""
    resources = read_capability(spark, f"{tables_dir}/segment_resources.parquet",
                                "edge_monitoring", SEGMENT_READING)
    return normalize_segments(explode_capability(resources, "edge_monitoring"))


# ---------------------------------------------------------------- detectors

def _typed(readings: DataFrame, first_only: bool = False) -> DataFrame:
    # Accept collector resources as well as typed readings.
    if "capabilities" not in readings.columns:
        return readings
    pick = first_reading if first_only else explode_capability
    return normalize_segments(pick(readings, "edge_monitoring"))


def mad_anomalies(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Flag readings outside median -/+ k * MAD of their segment and hour.

    Takes typed readings or ``edge_monitoring`` resources.  A MAD of 0 flags
    every speed off the median; bounds may be negative.
    """
    readings = _typed(readings)
    bands = median_mad(readings, SEGMENT_KEYS, "avg_speed", k=k)
    flagged = flag_against(readings, bands, SEGMENT_KEYS, "avg_speed", MAD_BAND)
    return flagged.select(*SEGMENT_COLUMNS, *MAD_BAND, "is_anomaly")


def sigma_anomalies(readings: DataFrame, k: float = 3.0, first_only: bool = False) -> DataFrame:
    """Flag readings outside mean -/+ k population standard deviations of
    their segment and hour (the reading itself counts in its band).

    Takes typed readings or ``edge_monitoring`` resources; with resources
    and ``first_only`` only each resource's first reading is scored.
    """
    readings = _typed(readings, first_only)
    bands = mean_stddev(readings, SEGMENT_KEYS, "avg_speed", k=k)
    flagged = flag_against(readings, bands, SEGMENT_KEYS, "avg_speed", SIGMA_BAND)
    return flagged.select(*SEGMENT_COLUMNS, *SIGMA_BAND, "is_anomaly")


def anomaly_records(flagged: DataFrame) -> DataFrame:
    """Flagged readings shaped as published anomaly records:
    ``locations`` (origin then destination as ``{lat, lng}``), ``hour``,
    ``date`` as ``yyyy-MM-dd`` (UTC) and ``avg_speed``."""
    point = lambda lat, lon: F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lng"))
    return (flagged.where(F.col("is_anomaly"))
            .select(F.array(point("origin_lat", "origin_lon"),
                            point("dest_lat", "dest_lon")).alias("locations"),
                    F.col("ref_hour").alias("hour"),
                    utc_date_text(F.col("date")).alias("date"),
                    F.col("avg_speed")))


def publish_anomalies(flagged: DataFrame, send: Target, collection: str = "anomaly",
                      batch_size: int = 51) -> None:
    """Publish every flagged reading once, in bulk requests of at most
    ``batch_size`` records, the last partial request included."""
    records = anomaly_records(flagged)
    publish_bulk(records.select(json_payload(*records.columns, name="record")),
                 send, collection=collection, batch_size=batch_size)


# ------------------------------------------------------------------ queries

def mad_segment_anomalies(spark: SparkSession, tables_dir: str,
                          send: Target | None = None) -> DataFrame:
    """Robust detector over every reading.

    The scored readings are computed once and stored under the shared
    folder; the per-flag counts and the publication of flagged readings to
    collection ``anomaly`` (bulk requests of 51; by default written to a
    folder beside the table) then read the stored table.  Returns it.
    """
    out = run_folder(spark, "mad_segment_anomalies")
    mad_anomalies(segment_readings(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/scored")
    flagged = spark.read.parquet(f"{out}/scored")
    count_by_flag(flagged).write.mode("overwrite").parquet(f"{out}/flag_counts")
    publish_anomalies(flagged, send or f"{out}/published")
    return flagged


def mad_segment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The robust detector's flags without publishing anything."""
    return mad_anomalies(segment_readings(spark, tables_dir))


def sigma_segment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigma detector over every reading; stores the scored readings and the counts per flag."""
    return _stored_with_counts(spark, sigma_anomalies(segment_readings(spark, tables_dir)), "sigma_segment_anomalies")


def _stored_with_counts(spark: SparkSession, scored: DataFrame, name: str) -> DataFrame:
    out = run_folder(spark, name)
    scored.write.parquet(f"{out}/scored")
    flagged = spark.read.parquet(f"{out}/scored")
    count_by_flag(flagged).write.parquet(f"{out}/flag_counts")
    return flagged


def score_first_readings(resources: DataFrame, k: float = 3.0) -> DataFrame:
    """The ingest-then-process job: only each resource's first reading is
    typed and scored by the sigma detector, bands taken over those readings."""
    return sigma_anomalies(resources, k, first_only=True)


def sigma_first_reading_anomalies_from(spark: SparkSession, envelopes: str) -> DataFrame:
    """Score first readings of landed collector envelopes (schema inferred)."""
    return _stored_with_counts(spark, score_first_readings(read_resources(spark, envelopes)), "sigma_first_reading_anomalies")


def segment_hour_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One robust band per segment and hour."""
    return median_mad(segment_readings(spark, tables_dir), SEGMENT_KEYS, "avg_speed")


def segment_sigma_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sigma band per segment and hour."""
    return mean_stddev(segment_readings(spark, tables_dir), SEGMENT_KEYS, "avg_speed")


def approx_segment_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust bands from bounded-memory sketches (rank error at most n/1000)."""
    from ..operators.stats import approx_median_mad
    return approx_median_mad(segment_readings(spark, tables_dir), SEGMENT_KEYS, "avg_speed")


def segment_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per flag value of the robust detector, null included."""
    return count_by_flag(mad_segment_flags(spark, tables_dir))


def daily_flag_counts(flagged: DataFrame) -> DataFrame:
    """Per UTC reading date and segment (origin and destination): readings,
    readings with a speed, and flagged readings of the robust detector."""
    keys = ["reading_date", "origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    return (with_reading_date(flagged).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("avg_speed").alias("with_speed"),
                 F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("flagged")))


def segment_day_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings and flags per segment, to follow anomalies over time."""
    return daily_flag_counts(mad_segment_flags(spark, tables_dir))


def segment_anomaly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the robust detector publishes."""
    return anomaly_records(mad_segment_flags(spark, tables_dir))


def store_segment_readings(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Write typed readings as Parquet partitioned by UTC reading date (null
    dates in their own partition) and return the stored table.

    Later jobs filtering on dates then read only the partitions they need.
    """
    output = output or f"{run_folder(spark, 'segment_readings')}/readings"
    readings = with_reading_date(segment_readings(spark, tables_dir))
    # Rebalance lets adaptive execution split a busy date over several
    # writers and merge quiet ones, instead of one writer per date.
    (readings.hint("rebalance", "reading_date")
     .write.mode("overwrite").partitionBy("reading_date").parquet(output))
    stored = spark.read.schema(readings.schema).parquet(output)
    return stored.select("uuid", "date", "reading_date", "day", "ref_hour", "avg_speed",
                         "origin_lat", "origin_lon", "dest_lat", "dest_lon")


def incidents(flagged: DataFrame) -> DataFrame:
    """Runs of consecutive hours in which a segment has flagged readings.

    An hour is the UTC day of ``date`` plus ``ref_hour``, fractions cut off; readings
    without either are left out.  Readings are first reduced to one row per segment
    and hour, so the rows of a segment follow the length of its history, however
    many readings it has.
    """
    segment = SEGMENT_KEYS[:4]
    hour = F.datediff(utc_date(F.col("date")), F.lit("1970-01-01").cast("date")) * 24 + F.col("ref_hour").try_cast("long")
    hours = flagged.where("is_anomaly").withColumn("hour", hour).where("hour is not null and not isnan(ref_hour)").groupBy(*segment, "hour").agg(
        F.count("*").alias("readings"), F.min("avg_speed").alias("min_speed"), F.max("avg_speed").alias("max_speed"))
    # In a run, hour and row number grow alike.
    run = F.col("hour") - F.row_number().over(Window.partitionBy(*segment).orderBy("hour"))
    start = lambda end: F.timestamp_seconds(end("hour") * 3600)
    return hours.withColumn("run", run).groupBy(*segment, "run").agg(
        start(F.min).alias("first_hour"), start(F.max).alias("last_hour"), F.count("*").alias("hours"), F.sum("readings").alias("readings"),
        F.min("min_speed").alias("min_speed"), F.max("max_speed").alias("max_speed")).drop("run")


def segment_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged readings of the robust detector joined into incidents."""
    return incidents(mad_segment_flags(spark, tables_dir))
