"""Flatten and type capability readings.

Resources carry their readings as arrays; these operators turn them into
one typed row per reading with native generators and casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import (coordinate, double_to_whole, nan_to_null, to_double,
                                 utc_day_of_month, utc_date, utc_timestamp, whole_number)


def explode_capability(resources: DataFrame, capability: str) -> DataFrame:
    """One row per reading with its resource's ``uuid``.

    Resources with a null or empty list give no row; repeated resource rows
    repeat their readings.
    """
    return (resources
            .select("uuid", F.explode(F.col("capabilities").getField(capability)).alias("r"))
            .select("uuid", "r.*"))


def first_reading(resources: DataFrame, capability: str) -> DataFrame:
    """Only each resource's reading at position 0.

    Resources whose list is null give no row; an empty list gives one row
    of nulls.
    """
    arr = F.col("capabilities").getField(capability)
    return (resources
            .where(arr.isNotNull())
            .select("uuid", F.get(arr, 0).alias("r"))
            .select("uuid", "r.*"))


SEGMENT_COLUMNS = ["uuid", "date", "day", "ref_hour", "avg_speed",
                   "origin_lat", "origin_lon", "dest_lat", "dest_lon"]


def normalize_segments(readings: DataFrame) -> DataFrame:
    """Type segment readings.

    Coordinates are text (padded, trailing zeros) and become doubles;
    ``date`` becomes a UTC instant and ``day`` its day of month; NaN speeds
    become null so that they neither count nor get flagged.
    """
    ts = utc_timestamp(F.col("date"))
    # Feeds with typed numbers need no way through text.
    number = lambda c: F.col(c) if isinstance(readings.schema[c].dataType, T.DoubleType) else to_double(c)
    return readings.select(
        F.col("uuid"),
        ts.alias("date"),
        utc_day_of_month(ts).alias("day"),
        number("ref_hour").alias("ref_hour"),
        nan_to_null(number("avg_speed")).alias("avg_speed"),
        coordinate(F.col("origin.lat")).alias("origin_lat"),
        coordinate(F.col("origin.lon")).alias("origin_lon"),
        coordinate(F.col("destination.lat")).alias("dest_lat"),
        coordinate(F.col("destination.lon")).alias("dest_lon"),
    )


def with_reading_date(segments: DataFrame) -> DataFrame:
    """Add ``reading_date``, the UTC calendar date of ``date``."""
    return segments.withColumn("reading_date", utc_date(F.col("date")))


PING_COLUMNS = ["uuid", "tick", "node_id", "date", "lat", "lon"]


def normalize_pings(readings: DataFrame) -> DataFrame:
    """Type ping readings: ``tick`` text and ``nodeID`` as whole numbers
    (fractions truncated, junk null), ``date`` as a UTC instant."""
    return readings.select(
        F.col("uuid"),
        whole_number("tick").alias("tick"),
        double_to_whole("nodeID").alias("node_id"),
        utc_timestamp(F.col("date")).alias("date"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    )


# Fields of a live ping message value, read as text and typed after.
MESSAGE_FIELDS = ["uuid", "tick", "nodeID", "lat", "lon"]


def parse_ping_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Parse each message value's JSON once into typed ping fields.

    Adds ``uuid, tick, node_id, lat, lon``.  Numbers may arrive as JSON
    numbers, quoted text or with a ``.0``; malformed, empty or null values
    give nulls in every field.  ``json_tuple`` is a generator, so later
    filters on these fields stay above it and every value is parsed once.
    """
    from .relational import extract_json_fields
    raw = [f"__j_{f}" for f in MESSAGE_FIELDS]
    parsed = extract_json_fields(messages, MESSAGE_FIELDS, value, raw)
    return (parsed
            .withColumn("uuid", F.col("__j_uuid"))
            .withColumn("tick", whole_number(F.col("__j_tick")))
            .withColumn("node_id", whole_number(F.col("__j_nodeID")))
            .withColumn("lat", to_double(F.col("__j_lat")))
            .withColumn("lon", to_double(F.col("__j_lon")))
            .drop(*raw))


def complete_pings(pings: DataFrame) -> DataFrame:
    """Pings usable for trajectories: uuid, tick and node_id all present."""
    return pings.where(F.col("uuid").isNotNull() & F.col("tick").isNotNull()
                       & F.col("node_id").isNotNull())
