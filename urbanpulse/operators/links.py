"""From pings to scored road-link speeds.

Pings -> hops (consecutive pings of one vehicle) -> the directed road link
each hop travelled -> speed -> band of that link -> flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.outliers import flag_outliers
from .sequences import consecutive_pairs, sorted_lists

HOP_COLUMNS = ["uuid", "from_tick", "from_node", "to_tick", "to_node"]
SPEED_COLUMNS = HOP_COLUMNS + ["link_id", "length", "tick_diff", "speed"]


def keep_last(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order``.

    A grouped ``max_by`` rather than a ranking window, so it aggregates
    partially on the map side whatever the size of a key.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, "__best.*").select(*df.columns)


def unique_links(links: DataFrame) -> DataFrame:
    """One link per directed (from_node, to_node), the greatest ``link_id``
    winning among parallel links; loops are ordinary pairs."""
    return keep_last(links, ["from_node", "to_node"], "link_id")


def consecutive_hops(pings: DataFrame) -> DataFrame:
    """Hops ``uuid, from_tick, from_node, to_tick, to_node``: each ping and
    the next one of the same vehicle in (tick, node_id) order."""
    pairs = consecutive_pairs(pings, "uuid", ["tick", "node_id"], ["tick", "node_id"])
    return pairs.select("uuid",
                        F.col("prev.tick").alias("from_tick"), F.col("prev.node_id").alias("from_node"),
                        F.col("next.tick").alias("to_tick"), F.col("next.node_id").alias("to_node"))


def hop_coordinates(pings: DataFrame) -> DataFrame:
    """Every hop, matched or not, with both endpoints' positions; pings are
    ordered by (tick, node_id, lat, lon)."""
    order = ["tick", "node_id", "lat", "lon"]
    pairs = consecutive_pairs(pings, "uuid", order, order)
    return pairs.select(
        "uuid",
        *[F.col(f"prev.{c}").alias(f"from_{n}") for c, n in
          [("tick", "tick"), ("node_id", "node"), ("lat", "lat"), ("lon", "lon")]],
        *[F.col(f"next.{c}").alias(f"to_{n}") for c, n in
          [("tick", "tick"), ("node_id", "node"), ("lat", "lat"), ("lon", "lon")]])


def trajectories(pings: DataFrame) -> DataFrame:
    """One row per vehicle: its (tick, node_id) pairs in order, repeats kept."""
    return sorted_lists(pings, "uuid", ["tick", "node_id"], ["tick", "node_id"], "trajectory")


def match_links(hops: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``link_id, length`` of the directed link each hop travelled;
    hops without such a link are dropped.  ``links`` must already be unique
    per (from_node, to_node).

    No hint and no action: Spark broadcasts the link table when its size
    (estimated at planning, measured again by adaptive execution) is under
    the broadcast threshold, and falls back to a shuffle join, with skewed
    links split, when it is not.
    """
    road = links.select(F.col("from_node"), F.col("to_node"), "link_id", "length")
    return hops.join(road, ["from_node", "to_node"], "inner")


def hop_speeds(matched: DataFrame, unit_factor: float = 1.0) -> DataFrame:
    """``tick_diff`` = to_tick - from_tick, only positive ones kept, and
    ``speed`` = length / tick_diff (times ``unit_factor``; 3.6 turns metres
    per second into km/h)."""
    diff = F.col("to_tick") - F.col("from_tick")
    out = (matched.withColumn("tick_diff", diff).where(F.col("tick_diff") > 0)
           .withColumn("speed", F.col("length") / F.col("tick_diff") * F.lit(unit_factor)))
    return out.select(*SPEED_COLUMNS)


def link_speeds(pings: DataFrame, links: DataFrame) -> DataFrame:
    """Pings -> hops -> unique links -> speeds."""
    return hop_speeds(match_links(consecutive_hops(pings), unique_links(links)))


def score_speeds(speeds: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach each hop's link band and flag ``speed`` outside it.  Hops on
    links without a band keep null bounds and a null flag."""
    bands = thresholds.select("link_id", "lower_threshold", "upper_threshold")
    return (speeds.join(bands, "link_id", "left")
            .withColumn("is_anomaly", flag_outliers("speed", "lower_threshold", "upper_threshold")))


def speed_stats(speeds: DataFrame, keys: list[str] | None = None, value: str = "speed") -> DataFrame:
    """Per link (or ``keys``): count, exact median and mean, and every value
    sorted ascending with repeats kept."""
    keys = keys or ["link_id"]
    return speeds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hop_count"),
        F.median(value).alias("median"),
        F.avg(value).alias("mean"),
        F.array_sort(F.collect_list(value)).alias("samples"))


def speed_samples(speeds: DataFrame) -> DataFrame:
    """Per link: hop count, exact median and mean, and every speed sorted."""
    return speed_stats(speeds)
