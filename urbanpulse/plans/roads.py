"""Jobs on the road network: the part where routes always exist, and bus speeds over shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import utc_timestamp
from ..operators.graph import shortest_paths, strong_components
from ..operators.links import unique_links
from ..operators.sequences import consecutive_pairs
from ..runtime import run_folder, table
from ..sources.fleet import read_fleet_snapshots
from .fleet import road_nodes, snap_snapshots

MICROSECONDS_PER_DAY = 86_400_000_000


def clean_road_network(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every road node with its component and whether it is in the largest one.

    Between any two kept nodes there is a route both ways.  Kept nodes and the
    links between them are stored as ``nodes`` and ``links`` below ``output``, with
    the columns of the tables they come from.
    """
    output = output or run_folder(spark, "clean_roads")
    nodes, links = road_nodes(spark, tables_dir), table(spark, tables_dir, "road_links")
    parts = strong_components(nodes, links)
    sizes = parts.groupBy("component").agg(F.count("*").alias("component_size"))
    largest = sizes.orderBy(F.col("component_size").desc(), "component").limit(1).select("component", F.lit(True).alias("largest"))
    parts.join(sizes, "component").join(largest, "component", "left") \
        .select("node_id", "component", "component_size", F.col("largest").isNotNull().alias("kept")) \
        .write.parquet(f"{output}/components")
    parts = spark.read.parquet(f"{output}/components")
    kept = parts.where("kept").select("node_id")
    nodes.join(kept, "node_id", "left_semi").select(*nodes.columns).write.parquet(f"{output}/nodes")
    ends = lambda df, end: df.join(kept.withColumnRenamed("node_id", end), end, "left_semi")
    ends(ends(links, "from_node"), "to_node").select(*links.columns).write.parquet(f"{output}/links")
    return parts


def path_speeds(documents: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Speed of each bus between consecutive sightings, over the shortest path between their nodes.

    Sightings of a bus (``prefix``) are ordered by time and node; pairs without
    any time between them are left out.  Without a path, length and speed are null.
    """
    sightings = documents.select("prefix", F.unix_micros(utc_timestamp(F.col("timestamp"))).alias("time"), "node_id") \
        .where("prefix is not null and time is not null and node_id is not null")
    pairs = consecutive_pairs(sightings, "prefix", ["time", "node_id"], ["time", "node_id"], MICROSECONDS_PER_DAY)
    moves = pairs.where("next.time > prev.time").select("prefix", F.timestamp_micros("prev.time").alias("from_time"), F.col("prev.node_id").alias("from_node"),
                                                        F.timestamp_micros("next.time").alias("to_time"), F.col("next.node_id").alias("to_node"),
                                                        ((F.col("next.time") - F.col("prev.time")) / 1e6).alias("seconds"))
    folder = run_folder(documents.sparkSession, "bus-moves")
    moves.write.parquet(folder)
    moves = documents.sparkSession.read.parquet(folder)
    paths = shortest_paths(moves.select("from_node", "to_node"), nodes, unique_links(links))
    return moves.join(paths, ["from_node", "to_node"], "left").select(
        "prefix", "from_time", "from_node", "to_time", "to_node", "seconds", "path_length", (F.col("path_length") / F.col("seconds")).alias("speed"))


def fleet_path_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus speeds over the road, also where buses pass many links between two sightings."""
    nodes = road_nodes(spark, tables_dir)
    documents = snap_snapshots(read_fleet_snapshots(spark, f"{tables_dir}/fleet_snapshots.parquet"), nodes)
    return path_speeds(documents, nodes, table(spark, tables_dir, "road_links"))
