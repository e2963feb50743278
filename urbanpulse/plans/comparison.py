"""The monitors' speeds on each road segment beside the vehicles' speeds on the same road link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.links import score_speeds, unique_links
from ..operators.nearest import build_node_tree, nearest_node
from ..operators.spatial import project_utm
from ..operators.stats import value_histogram
from .fleet import MAP_ZONE, road_nodes
from .links import hop_speeds_stored, learn_bands, road_links
from .segments import SEGMENT_KEYS, mad_segment_flags

SEGMENT = SEGMENT_KEYS[:4]
KMH = 3.6


def speed_summary(flagged: DataFrame, keys: list[str], speed: str, names: tuple[str, str, str]) -> DataFrame:
    """Per group: the count and exact median of its speeds, and how many rows are flagged.

    Counts per distinct speed come first, so a busy group is combined before it is gathered.
    """
    rows, median, anomalies = names
    counted = value_histogram(flagged, [*keys, "is_anomaly"], speed)
    known = F.when(F.col(speed).isNotNull(), F.col("__w")).otherwise(0)
    return counted.groupBy(*keys).agg(F.sum(known).alias(rows), F.percentile(speed, 0.5, F.col("__w")).alias(median),
                                      F.sum(F.when(F.col("is_anomaly"), F.col("__w")).otherwise(0)).alias(anomalies))


def segment_links(segments: DataFrame, nodes: DataFrame, links: DataFrame, zone: int = MAP_ZONE) -> DataFrame:
    """Add ``from_node, to_node, link_id``: the nodes closest to both ends of a segment and the link between them."""
    tree = build_node_tree(nodes)
    for end, node in (("origin", "from_node"), ("dest", "to_node")):
        placed = nearest_node(project_utm(segments, f"{end}_lat", f"{end}_lon", zone), tree)
        segments = placed.withColumnRenamed("node_id", node).drop("x", "y", "rounded_x", "rounded_y")
    return segments.join(unique_links(links).select("from_node", "to_node", "link_id"), ["from_node", "to_node"], "left")


def compare_speed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per monitored segment: speeds (km/h) and anomalies of its monitors and of the vehicles on its link."""
    located = mad_segment_flags(spark, tables_dir).na.drop(subset=SEGMENT)
    monitors = speed_summary(located, SEGMENT, "avg_speed", ("readings", "monitor_median", "monitor_anomalies"))
    links = road_links(spark, tables_dir)
    hops = hop_speeds_stored(spark, tables_dir)
    scored = score_speeds(hops, learn_bands(hops)).withColumn("speed", F.col("speed") * KMH)
    vehicles = speed_summary(scored, ["link_id"], "speed", ("hops", "vehicle_median", "vehicle_anomalies"))
    return segment_links(monitors, road_nodes(spark, tables_dir), links).join(vehicles, "link_id", "left") \
        .na.fill({"hops": 0, "vehicle_anomalies": 0}) \
        .select(*SEGMENT, "from_node", "to_node", "link_id", "readings", "monitor_median", "monitor_anomalies", "hops", "vehicle_median", "vehicle_anomalies")
