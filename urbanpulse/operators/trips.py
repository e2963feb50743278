"""Trips: stretches of a vehicle's pings without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import consecutive_hops
from .sequences import consecutive_pairs

MARK = ["tick", "node_id", "is_end"]


def split_trips(pings: DataFrame, pause: int = 600) -> DataFrame:
    """One row per trip: ``uuid, from_tick, from_node, to_tick, to_node``.

    A ping more than ``pause`` ticks after the vehicle's previous one starts a
    trip.  Trips that take no time are left out, and repeated pings count once.
    Only the pings at both sides of a pause are kept and paired again, in time
    buckets, so a vehicle id that many vehicles share is never one task.
    """
    pings = pings.select("uuid", "tick", "node_id").distinct()

    def mark(tick: str, node: str, is_end: int):
        return F.struct(F.col(tick).alias("tick"), F.col(node).alias("node_id"), F.lit(is_end).alias("is_end"))

    pauses = consecutive_hops(pings).where(F.col("to_tick") - F.col("from_tick") > pause)
    at_pauses = pauses.select("uuid", F.inline(F.array(mark("from_tick", "from_node", 1), mark("to_tick", "to_node", 0))))
    place = F.struct("tick", "node_id")
    outer = pings.groupBy("uuid").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .select("uuid", F.inline(F.array(mark("first.tick", "first.node_id", 0), mark("last.tick", "last.node_id", 1))))
    return consecutive_pairs(at_pauses.unionByName(outer), "uuid", MARK, MARK) \
        .where("prev.is_end = 0 AND next.is_end = 1 AND next.tick > prev.tick") \
        .select("uuid", F.col("prev.tick").alias("from_tick"), F.col("prev.node_id").alias("from_node"),
                F.col("next.tick").alias("to_tick"), F.col("next.node_id").alias("to_node"))
