"""What the vehicles' pings tell about traffic: travel demand, and links whose speeds have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.links import link_speeds
from ..operators.readings import complete_pings, parse_ping_messages
from ..operators.stats import value_histogram
from ..operators.trips import split_trips
from ..runtime import run_folder, table
from ..streaming.ordered import append_version, read_appended
from .fleet import road_nodes
from .links import SECONDS_PER_DAY, history_pings, link_hop_speeds, live_pings, road_links

SQUARE_METRES = 2000
PING_KEYS = ["uuid", "tick", "node_id"]
#: Critical value of the two-sample Kolmogorov-Smirnov test at the 5% level.
DRIFT_LIMIT = 1.36


def count_trips(trips: DataFrame, nodes: DataFrame) -> DataFrame:
    """Trips by origin square, destination square and hour of day, with the median travel time in seconds."""
    for end in ("from", "to"):
        squares = nodes.select(F.col("node_id").alias(f"{end}_node"), *[
            F.floor(F.col(c) / SQUARE_METRES).alias(f"{end}_square_{c}") for c in ("x", "y")])
        trips = trips.join(squares, f"{end}_node")
    keys = ["from_square_x", "from_square_y", "to_square_x", "to_square_y", "hour"]
    timed = trips.withColumn("hour", F.floor(F.pmod("from_tick", F.lit(SECONDS_PER_DAY)) / 3600).cast("int")) \
        .withColumn("seconds", F.col("to_tick") - F.col("from_tick"))
    return value_histogram(timed, keys, "seconds").groupBy(*keys).agg(
        F.sum("__w").alias("trips"), F.percentile("seconds", 0.5, F.col("__w")).alias("median_seconds"))


def trip_demand(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Travel demand of the city: trips between squares of 2 km by hour.  The trips are stored, one row each."""
    output = output or f"{run_folder(spark, 'trips')}/trips"
    nodes = road_nodes(spark, tables_dir)
    known = complete_pings(history_pings(spark, tables_dir)).join(nodes.select("node_id"), "node_id", "left_semi")
    split_trips(known).write.mode("overwrite").parquet(output)
    return count_trips(spark.read.parquet(output), nodes)


def compare_distributions(history: DataFrame, live: DataFrame) -> DataFrame:
    """Per link: counts and medians of both sets of speeds, and the greatest distance of their distributions.

    Speeds are counted before they are gathered.  A link's speeds are its length
    over whole seconds, so the window holds a row per travel time, not per hop.
    """
    both = history.select("link_id", "speed", F.lit(1).alias("old"), F.lit(0).alias("new")) \
        .unionByName(live.select("link_id", "speed", F.lit(0).alias("old"), F.lit(1).alias("new"))) \
        .where(F.col("speed").isNotNull() & ~F.isnan("speed")) \
        .groupBy("link_id", "speed").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    link = Window.partitionBy("link_id")
    upto = link.orderBy("speed").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(F.try_divide(F.sum("old").over(upto), F.sum("old").over(link)) - F.try_divide(F.sum("new").over(upto), F.sum("new").over(link)))
    n, m = F.col("history_hops").cast("double"), F.col("live_hops").cast("double")
    return both.withColumn("gap", gap).groupBy("link_id").agg(
        F.sum("old").alias("history_hops"), F.sum("new").alias("live_hops"),
        F.percentile("speed", 0.5, F.col("old")).alias("history_median"), F.percentile("speed", 0.5, F.col("new")).alias("live_median"),
        F.max("gap").alias("distance")) \
        .withColumn("drifted", F.col("distance") > DRIFT_LIMIT * F.sqrt(F.try_divide(n + m, n * m)))


def link_speed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose live speeds no longer follow their history, so that their bands must be learned anew."""
    live = link_speeds(complete_pings(live_pings(spark, tables_dir)), road_links(spark, tables_dir))
    return compare_distributions(link_hop_speeds(spark, tables_dir), live)


def merge_pings(pings: DataFrame) -> DataFrame:
    """One row per ping, whatever the number and order of its occurrences: where it was (lat and lon of one of them), and in which feeds."""
    return pings.groupBy(*PING_KEYS).agg(F.min(F.struct("lat", "lon")).alias("place"), F.max("in_history").alias("in_history"), F.max("in_live").alias("in_live")) \
        .select(*PING_KEYS, "place.lat", "place.lon", "in_history", "in_live")


def _from_feed(pings: DataFrame, live: bool) -> DataFrame:
    return merge_pings(complete_pings(pings).select(*PING_KEYS, "lat", "lon", F.lit(not live).alias("in_history"), F.lit(live).alias("in_live")))


def fold_live_pings(spark: SparkSession, tables_dir: str, output: str | None = None, runs: int = 2) -> DataFrame:
    """The stored position history with the live pings folded in, each ping once.

    The history is stored first; then each run adds the pings of the next range of
    message offsets, so its work follows the new messages, not the history.  A run
    counts once it has finished: one that fails leaves the table as it was, and
    running it again changes nothing.  Readers merge the occurrences of a ping.
    """
    output = output or run_folder(spark, "position_history")
    add = append_version(output)
    add(_from_feed(history_pings(spark, tables_dir), live=False), 0)
    messages = table(spark, tables_dir, "ping_messages")
    first, last = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    if first is not None:
        width = (last - first) // runs + 1
        for run in range(runs):
            landed = messages.where(F.col("msg_offset").between(first + run * width, first + (run + 1) * width - 1))
            add(_from_feed(parse_ping_messages(landed), live=True), run + 1)
    return merge_pings(read_appended(spark, output))
