"""Bus positions snapped to the road map.

The bus feed lists, per snapshot, every line with its vehicles.  Each
sighting becomes one document with its line's fields, its position
projected to the map's UTM zone, and the nearest road node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import in_utm_range, utm_band
from ..operators.nearest import NodeTree, nearest_node
from ..operators.relational import extract_documents
from ..operators.spatial import FLEET_COLUMNS, flatten_fleet, project_utm
from ..runtime import run_folder, table
from ..sinks.files import read_json_documents, write_documents
from ..sources.fleet import FLEET_SNAPSHOT, read_fleet_snapshots

# UTM zone of the road map (zone 23 south).
MAP_ZONE = 23
EXPORT_CAP = 100_000

SNAP_COLUMNS = FLEET_COLUMNS + ["x", "y", "node_id", "rounded_x", "rounded_y"]
DOCUMENT_COLUMNS = FLEET_COLUMNS + ["rounded_x", "rounded_y"]

VEHICLE_DOCUMENT = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("snapshot_id", T.LongType()), ("prefix", T.LongType()), ("lat", T.DoubleType()),
        ("lon", T.DoubleType()), ("timestamp", T.StringType()), ("display", T.StringType()),
        ("line_identifier", T.LongType()), ("direction", T.IntegerType()),
        ("display_origin", T.StringType()), ("display_destination", T.StringType()),
        ("vehicles_count", T.IntegerType()), ("x", T.DoubleType()), ("y", T.DoubleType()),
        ("node_id", T.LongType()), ("rounded_x", T.DoubleType()), ("rounded_y", T.DoubleType())]])


def road_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "road_nodes")


def snap_sightings(sightings: DataFrame, nodes: DataFrame | NodeTree, zone: int = MAP_ZONE) -> DataFrame:
    """Project flattened sightings into the map's zone and snap them."""
    return nearest_node(project_utm(sightings, "lat", "lon", zone), nodes).select(*SNAP_COLUMNS)


def snap_snapshots(snapshots: DataFrame, nodes: DataFrame | NodeTree, zone: int = MAP_ZONE) -> DataFrame:
    """Snapshots -> one snapped document per vehicle sighting."""
    return snap_sightings(flatten_fleet(snapshots), nodes, zone)


def snap_fleet(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Snap every sighting and append the documents to the vehicle position
    collection (JSON Lines under the shared folder); returns the stored
    documents."""
    output = output or f"{run_folder(spark, 'vehicle_positions')}/positions"
    snapshots = read_fleet_snapshots(spark, f"{tables_dir}/fleet_snapshots.parquet")
    docs = snap_snapshots(snapshots, road_nodes(spark, tables_dir))
    write_documents(docs, output)
    return read_json_documents(spark, output, VEHICLE_DOCUMENT).select(*SNAP_COLUMNS)


def utm_positions(sightings: DataFrame) -> DataFrame:
    """Sightings with the UTM ``zone``, ``band``, ``x`` and ``y`` of the place where they are;
    null where a coordinate is missing or UTM does not reach."""
    covered = in_utm_range("lat", "lon")
    degrees = sightings.select("snapshot_id", "prefix", "lat", "lon", F.when(covered, F.col("lat")).alias("at_lat"), F.when(covered, F.col("lon")).alias("at_lon"))
    placed = project_utm(degrees, "at_lat", "at_lon", None)
    zone = F.when(F.col("at_lat").isNotNull(), F.col("zone")).alias("zone")
    return placed.select("snapshot_id", "prefix", "lat", "lon", zone, utm_band("at_lat").alias("band"), "x", "y")


def fleet_utm_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus sighting in the UTM zone where it lies."""
    return utm_positions(flatten_fleet(read_fleet_snapshots(spark, f"{tables_dir}/fleet_snapshots.parquet")))


def bus_link_speeds(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Speeds of buses between consecutive sightings whose snapped nodes are
    the two ends of a directed road link: per bus (prefix), sightings in
    time order (``timestamp`` as a UTC instant, then node); metres per
    second over the seconds between the two position times."""
    from ..functions.parsing import utc_timestamp
    from ..operators.links import link_speeds

    sightings = docs.select(
        F.col("prefix").cast("string").alias("uuid"),
        F.unix_seconds(utc_timestamp(F.col("timestamp"))).alias("tick"),
        F.col("node_id"))
    sightings = sightings.where(F.col("uuid").isNotNull() & F.col("tick").isNotNull()
                                & F.col("node_id").isNotNull())
    speeds = link_speeds(sightings, links)
    return speeds.select(F.col("uuid").cast("long").alias("prefix"),
                         F.col("from_tick").alias("from_time"), "from_node",
                         F.col("to_tick").alias("to_time"), "to_node", "link_id", "length",
                         F.col("tick_diff").alias("seconds"), "speed")


def fleet_link_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus speeds on road links from the snapped feed, to compare the bus
    feed with the speeds learned from vehicle pings."""
    snapshots = read_fleet_snapshots(spark, f"{tables_dir}/fleet_snapshots.parquet")
    docs = snap_snapshots(snapshots, road_nodes(spark, tables_dir))
    return bus_link_speeds(docs, table(spark, tables_dir, "road_links"))


def vehicle_documents(snapshots: DataFrame, nodes: DataFrame, prefix: int | None = None,
                      cap: int | None = EXPORT_CAP) -> DataFrame:
    """The snapped documents of one bus (by default the smallest prefix),
    ordered by timestamp text then snapshot, first ``cap`` of them (all with None).

    Filtering and the cap run before snapping, so only that bus's
    positions are projected and matched.
    """
    sightings = flatten_fleet(snapshots)
    if prefix is None:
        # The smallest prefix, resolved inside the plan: a one-row aggregate
        # joined by broadcast, so the filter still runs before snapping.
        smallest = sightings.agg(F.min("prefix").alias("__prefix"))
        mine = sightings.join(F.broadcast(smallest), F.col("prefix") == F.col("__prefix")).drop("__prefix")
        chosen = extract_documents(mine, {}, ["timestamp", "snapshot_id"], cap)
    else:
        chosen = extract_documents(sightings, {"prefix": prefix}, ["timestamp", "snapshot_id"], cap)
    return snap_sightings(chosen, nodes)


def export_vehicle_documents(spark: SparkSession, tables_dir: str, output: str | None = None,
                             prefix: int | None = None, cap: int | None = EXPORT_CAP) -> DataFrame:
    """Export one bus's documents, at most ``cap``, as JSON Lines and return them as read back.

    Fails if the folder does not read back as the documents that were written:
    their number and the sum of their hashes, taken while writing, must agree.
    """
    output = output or f"{run_folder(spark, 'vehicle_export')}/documents"
    snapshots = read_fleet_snapshots(spark, f"{tables_dir}/fleet_snapshots.parquet")
    docs = vehicle_documents(snapshots, road_nodes(spark, tables_dir), prefix, cap).select(*DOCUMENT_COLUMNS)
    digest = [F.count(F.lit(1)).alias("documents"),
              F.sum(F.xxhash64(*DOCUMENT_COLUMNS).cast("decimal(38,0)")).alias("hashes")]
    written = Observation("exported documents")
    docs.observe(written, *digest).write.mode("overwrite").json(output)
    schema = T.StructType([f for f in VEHICLE_DOCUMENT.fields if f.name in DOCUMENT_COLUMNS])
    exported = read_json_documents(spark, output, schema).select(*DOCUMENT_COLUMNS)
    found = exported.agg(*digest).first().asDict()
    if found != written.get:
        raise RuntimeError(f"{output} reads back as {found}, but {written.get} was written")
    return exported
