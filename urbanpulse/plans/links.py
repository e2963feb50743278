"""Road-link speed bands learned from vehicle position history, and the
scoring of hops against them.

History arrives as ``current_location`` resources: each vehicle's pings at
road nodes with a logical ``tick`` in seconds.  Consecutive pings form
hops; a hop along a directed road link has speed length / ticks.  A link's
band is median -/+ 3 scaled MAD of its speeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.links import (HOP_COLUMNS, hop_coordinates as _hop_coordinates,
                               link_speeds, score_speeds, speed_samples, trajectories,
                               unique_links as _unique_links)
from ..functions.outliers import absolute_deviations, flag_outliers, sorted_array_median
from ..operators.readings import (PING_COLUMNS, complete_pings, explode_capability,
                                  normalize_pings, parse_ping_messages)
from ..operators.sequences import global_position
from ..operators.stats import approx_median_mad, median_mad
from ..runtime import run_folder, table
from ..sources.resources import PING_READING, read_capability

THRESHOLD_COLUMNS = ["link_id", "hop_count", "median", "mean", "mad",
                     "lower_threshold", "upper_threshold"]
# Hops whose arrival tick is below this (20 days of seconds) train the
# hold-out bands; later hops are scored.
HOLDOUT_CUTOFF = 1_728_000
SECONDS_PER_DAY = 86_400


def history_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``current_location`` reading, typed (nulls kept)."""
    resources = read_capability(spark, f"{tables_dir}/ping_resources.parquet",
                                "current_location", PING_READING)
    return normalize_pings(explode_capability(resources, "current_location"))


def live_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings parsed from the landed message topic (every row, repeats too)."""
    return parse_ping_messages(table(spark, tables_dir, "ping_messages"))


def road_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "road_links")


def learn_link_thresholds(resources: DataFrame, links: DataFrame, k: float = 3.0) -> DataFrame:
    """``current_location`` resources and road links -> each link's band
    (median -/+ k scaled MAD of its hop speeds) with hop count and mean."""
    pings = complete_pings(normalize_pings(explode_capability(resources, "current_location")))
    return median_mad(link_speeds(pings, links), ["link_id"], "speed", k=k,
                      count_name="hop_count", with_mean=True).select(*THRESHOLD_COLUMNS)


def learn_bands(speeds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact robust band per link (or per ``keys``) with hop count and mean."""
    keys = keys or ["link_id"]
    return median_mad(speeds, keys, "speed", count_name="hop_count", with_mean=True)


# ------------------------------------------------------------------ queries

def unique_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The road links reduced to one per directed node pair."""
    return _unique_links(road_links(spark, tables_dir))


def store_vehicle_pings(spark: SparkSession, tables_dir: str,
                        output: str | None = None) -> DataFrame:
    """Write the typed ping history as a flat Parquet table and return it."""
    output = output or f"{run_folder(spark, 'vehicle_pings')}/pings"
    history_pings(spark, tables_dir).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select(*PING_COLUMNS)


def order_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All historical pings with their 1-based position in tick order (then
    uuid, node_id, lat, lon; nulls last), for output and replay."""
    order = [F.col(c).asc_nulls_last() for c in ["tick", "uuid", "node_id", "lat", "lon"]]
    ranked = global_position(history_pings(spark, tables_dir), order)
    return ranked.select("position", "uuid", "tick", "node_id", "lat", "lon")


def vehicle_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trajectory per vehicle: (tick, node_id) pairs in order."""
    return trajectories(complete_pings(history_pings(spark, tables_dir)))


def hop_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every historical hop with the positions of both endpoints."""
    return _hop_coordinates(complete_pings(history_pings(spark, tables_dir)))


def link_hop_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every historical hop matched to a road link, with its speed."""
    return link_speeds(complete_pings(history_pings(spark, tables_dir)),
                       road_links(spark, tables_dir))


def hop_speeds_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historical hops, derived once and stored for jobs that read them several times."""
    folder = run_folder(spark, "hop_speeds")
    link_hop_speeds(spark, tables_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def link_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link's band learned from all historical hops (not stored)."""
    resources = read_capability(spark, f"{tables_dir}/ping_resources.parquet",
                                "current_location", PING_READING)
    return learn_link_thresholds(resources, road_links(spark, tables_dir))


def train_link_thresholds(spark: SparkSession, tables_dir: str,
                          output: str | None = None) -> DataFrame:
    """Learn every link's band and store it as the Parquet table that the
    stream scorer reads; returns the stored table."""
    output = output or f"{run_folder(spark, 'link_thresholds')}/thresholds"
    link_thresholds(spark, tables_dir).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select(*THRESHOLD_COLUMNS)


SECONDS_PER_HOUR = 3_600


def link_hour_bands(speeds: DataFrame) -> DataFrame:
    """Robust band per link and hour of day (of the hop's arrival tick), as
    speeds on a link differ between rush hour and night."""
    hour = F.floor(F.pmod(F.col("to_tick"), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
    return learn_bands(speeds.withColumn("hour", hour), ["link_id", "hour"]).select(
        "link_id", "hour", "hop_count", "median", "mean", "mad", "lower_threshold", "upper_threshold")


def link_hour_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link's band per hour of day, from all historical hops."""
    return link_hour_bands(link_hop_speeds(spark, tables_dir))


def approx_link_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link bands from bounded-memory quantile sketches."""
    return approx_median_mad(hop_speeds_stored(spark, tables_dir), ["link_id"], "speed",
                             count_name="hop_count")


def link_speed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link: hop count, exact median and mean, and all speeds sorted."""
    return speed_samples(link_hop_speeds(spark, tables_dir))


def sample_deviations(samples: DataFrame, column: str = "samples") -> DataFrame:
    """For each sorted sample array: its median and every element's
    absolute deviation from it, in the same order."""
    med = sorted_array_median(column)
    return samples.select("link_id", med.alias("median"),
                          absolute_deviations(column, med).alias("deviations"))


def link_sample_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_deviations(link_speed_samples(spark, tables_dir))


def score_holdout(speeds: DataFrame, cutoff: int = HOLDOUT_CUTOFF) -> DataFrame:
    """Learn bands from hops arriving before ``cutoff`` and score the rest."""
    train = speeds.where(F.col("to_tick") < cutoff)
    test = speeds.where(F.col("to_tick") >= cutoff)
    scored = score_speeds(test, learn_bands(train))
    return scored.select(*HOP_COLUMNS, "link_id", "speed", "lower_threshold",
                         "upper_threshold", "is_anomaly")


def holdout_link_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bands from the first 20 days of history, scored on the later hops."""
    return score_holdout(hop_speeds_stored(spark, tables_dir))


def rolling_backtest(speeds: DataFrame) -> DataFrame:
    """Day by day, score each day's hops against bands learned from all
    earlier days.

    Each link's speeds are first reduced to a histogram per (day, speed).
    Running sums over the days then tell how often a speed was seen before each
    scored day, which gives exact weighted medians.  A link has few distinct
    speeds, because hops take whole seconds, so the work grows with the days.
    """
    day = F.floor(F.col("to_tick") / SECONDS_PER_DAY).cast("long")
    hops = speeds.withColumn("day", day)
    hist = hops.groupBy("link_id", F.col("day").alias("seen_day"), "speed").agg(
        F.count(F.lit(1)).alias("copies"))
    scored_days = hops.where(F.col("day") >= 1).select("link_id", "day").distinct()
    asked = (hist.groupBy("link_id", "speed").agg(F.min("seen_day").alias("first_day"))
             .join(scored_days, "link_id").where(F.col("day") > F.col("first_day"))
             .select("link_id", "speed", "day", F.lit(0).cast("long").alias("seen"), F.lit(True).alias("asked")))
    before = Window.partitionBy("link_id", "speed").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    earlier = (hist.select("link_id", "speed", F.col("seen_day").alias("day"), F.col("copies").alias("seen"), F.lit(False).alias("asked"))
               .unionByName(asked).withColumn("copies", F.sum("seen").over(before))
               .where("asked").select("link_id", "day", "speed", "copies"))
    bands = median_mad(earlier, ["link_id", "day"], "speed", count_name="hop_count",
                       weight="copies")
    scored = (hops.where(F.col("day") >= 1)
              .join(bands.select("link_id", "day", "lower_threshold", "upper_threshold"),
                    ["link_id", "day"], "left")
              .withColumn("is_anomaly", flag_outliers("speed", "lower_threshold",
                                                      "upper_threshold")))
    return scored.select("day", *HOP_COLUMNS, "link_id", "speed", "lower_threshold",
                         "upper_threshold", "is_anomaly")


def rolling_threshold_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's hops scored against the bands of all earlier days."""
    return rolling_backtest(hop_speeds_stored(spark, tables_dir))


def batch_link_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed live pings scored at once against the bands learned from
    history: the batch re-run of the stream scorer."""
    speeds = link_speeds(complete_pings(live_pings(spark, tables_dir)),
                         road_links(spark, tables_dir))
    return score_speeds(speeds, link_thresholds(spark, tables_dir)).select(
        "uuid", "from_tick", "from_node", "to_tick", "to_node", "link_id", "length",
        "tick_diff", "speed", "lower_threshold", "upper_threshold", "is_anomaly")
