"""Connected components of large graphs by rewriting edges towards smaller nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.runtime import run_folder, store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (u, v); a component is named by its least node.

    Each round links the neighbours of every node to the least of them, first
    the larger ones, then the smaller ones; a few rounds suffice even for long
    chains.  Edges are written to the shared folder between rounds, so a lost
    executor costs one round.
    """
    folder = run_folder(edges.sparkSession, "components")
    now, state, round_ = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), None, 0
    while True:
        now = store(now, f"{folder}/{round_}")
        new = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if new == state or not new[0]:
            break
        state, round_ = new, round_ + 1
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        now = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")) \
            .select("e.*").where("u <> v").distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
