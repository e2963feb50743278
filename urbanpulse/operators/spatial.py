"""Positions of the bus feed: flattening and projection to the road map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import utm_xy, utm_zone

FLEET_COLUMNS = ["snapshot_id", "prefix", "lat", "lon", "timestamp", "display",
                 "line_identifier", "direction", "display_origin", "display_destination",
                 "vehicles_count"]


def flatten_fleet(snapshots: DataFrame) -> DataFrame:
    """One row per vehicle of each line of each snapshot, fields renamed:
    p -> prefix, py -> lat, px -> lon, ta -> timestamp; c -> display,
    cl -> line_identifier, sl -> direction, lt0/lt1 -> display_origin/
    display_destination, qv -> vehicles_count.  Repeated elements stay."""
    lines = snapshots.select("snapshot_id", F.explode("l").alias("line"))
    vehicles = lines.select("snapshot_id", "line", F.explode("line.vs").alias("v"))
    return vehicles.select(
        "snapshot_id",
        F.col("v.p").alias("prefix"), F.col("v.py").alias("lat"), F.col("v.px").alias("lon"),
        F.col("v.ta").alias("timestamp"), F.col("line.c").alias("display"),
        F.col("line.cl").alias("line_identifier"), F.col("line.sl").alias("direction"),
        F.col("line.lt0").alias("display_origin"), F.col("line.lt1").alias("display_destination"),
        F.col("line.qv").alias("vehicles_count"))


def project_utm(df: DataFrame, lat: str = "lat", lon: str = "lon", zone: int | None = 23,
                south: bool = True) -> DataFrame:
    """Add UTM ``x, y`` in metres for the given zone.

    With ``zone=None`` every point is projected into the zone and hemisphere
    it lies in, and these are added too, as ``zone`` and ``south``.
    """
    if zone is None:
        df = df.withColumn("zone", utm_zone(lat, lon)).withColumn("south", F.col(lat) < 0)
        x, y = utm_xy(lat, lon, F.col("zone"), F.col("south"))
    else:
        x, y = utm_xy(lat, lon, zone, south)
    return df.withColumn("x", x).withColumn("y", y)
