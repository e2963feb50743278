"""Reachability and shortest paths on road networks of any size.

The map is cut into square cells with a bounded number of links each.  A task follows
roads inside its cell as far as they go, so the number of steps over all tasks depends on
how many cells a road crosses, not on how many links it has.  A small map is one cell.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import run_folder

CELL_LINKS = 1 << 18


def _cells(nodes: DataFrame, links: DataFrame, cell_links: int) -> tuple[DataFrame, int]:
    """``node_id, cx, cy`` on a grid of 2**depth cells a side, and depth; a node without a place lies in cell (0, 0)."""
    x0, x1, y0, y1 = nodes.where(~F.isnan("x") & ~F.isnan("y")).agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    depth = max(0, math.ceil(math.log(max(1, links.count() / cell_links), 4)))
    side = max((x1 or 0) - (x0 or 0), (y1 or 0) - (y0 or 0), 1.0) * 1.000001
    placed = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    at = lambda c, least, name: F.when(placed, F.floor((F.col(c) - F.lit(least or 0.0)) / side * 2 ** depth).cast("int")).otherwise(0).alias(name)
    return nodes.select("node_id", at("x", x0, "cx"), at("y", y0, "cy")), depth


def _components(edges: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The lowest node of each node's strongly connected component, by one search forward and one backward."""
    after: dict[int, list[int]] = {}
    before: dict[int, list[int]] = {}
    for a, b in edges:
        after.setdefault(a, []).append(b)
        before.setdefault(b, []).append(a)
    seen, done = set(), []
    for start in after:
        if start in seen:
            continue
        seen.add(start)
        path = [(start, iter(after[start]))]
        while path:
            node, rest = path[-1]
            for b in rest:
                if b not in seen:
                    seen.add(b)
                    path.append((b, iter(after.get(b, ()))))
                    break
            else:
                path.pop()
                done.append(node)
    part: dict[int, int] = {}
    for start in reversed(done):
        if start in part:
            continue
        members, waiting = [], [start]
        part[start] = start
        while waiting:
            node = waiting.pop()
            members.append(node)
            for b in before.get(node, ()):
                if b not in part:
                    part[b] = start
                    waiting.append(b)
        lowest = min(members)
        for node in members:
            part[node] = lowest
    return part


def strong_components(nodes: DataFrame, links: DataFrame, cell_links: int = CELL_LINKS) -> DataFrame:
    """``node_id, component``: nodes that can reach each other share the lowest of their ids.

    ``nodes`` has ``node_id, x, y`` and ``links`` has ``from_node, to_node``; links with an
    end that is not in ``nodes`` are ignored.  Components inside a cell shrink to one node
    each; then four cells become one, until the map is one cell.  Most roads lead both
    ways, so what is left for larger cells is little.
    """
    spark, folder = nodes.sparkSession, run_folder(nodes.sparkSession, "components")
    places, depth = _cells(nodes.where("node_id is not null").dropDuplicates(["node_id"]), links, cell_links)
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    end = lambda name, c: places.select(F.col("node_id").alias(name), F.col("cx").alias(f"{c}x"), F.col("cy").alias(f"{c}y"))
    edges = links.select("from_node", "to_node").where("from_node != to_node").distinct().join(end("from_node", "f"), "from_node").join(end("to_node", "t"), "to_node")
    found = places.select("node_id", F.col("node_id").alias("component"))

    def shrink(table: pa.Table) -> pa.Table:
        part = _components(zip(table["from_node"].to_pylist(), table["to_node"].to_pylist()))
        moved = [(a, b) for a, b in part.items() if a != b]
        return pa.table({"old": pa.array([a for a, _ in moved], pa.int64()), "new": pa.array([b for _, b in moved], pa.int64())})

    for level in range(depth, -1, -1):
        up = depth - level
        inside = lambda c: F.shiftright(f"f{c}", up) == F.shiftright(f"t{c}", up)
        edges.where(inside("x") & inside("y")).groupBy(F.shiftright("fx", up), F.shiftright("fy", up)) \
            .applyInArrow(shrink, "old long, new long").write.parquet(f"{folder}/moved-{level}")
        moved = spark.read.parquet(f"{folder}/moved-{level}")
        renamed = lambda df, c: df.join(moved.withColumnRenamed("old", c), c, "left").withColumn(c, F.coalesce("new", c)).drop("new")
        renamed(found, "component").write.parquet(f"{folder}/found-{level}")
        found = spark.read.parquet(f"{folder}/found-{level}")
        if level:
            # A component lies in one cell, so any of its places will do for larger cells.
            renamed(renamed(edges, "from_node"), "to_node").where("from_node != to_node") \
                .groupBy("from_node", "to_node").agg(*[F.min(c).alias(c) for c in ("fx", "fy", "tx", "ty")]).write.parquet(f"{folder}/edges-{level}")
            edges = spark.read.parquet(f"{folder}/edges-{level}")
    return found.select("node_id", "component")


def _search(roads: dict[int, list[tuple[int, float, bool]]], entries: list[tuple[int, float]], targets: set[int]) -> Iterator[tuple[int, float, bool]]:
    """(node, length, is a target) for targets reached inside a cell and for nodes where the cell is left."""
    heap, known, missing = [(d, n, True) for n, d in entries], set(), set(targets)
    heapq.heapify(heap)
    while heap and missing:
        length, node, inside = heapq.heappop(heap)
        if node in known:
            continue
        known.add(node)
        if node in targets:
            missing.discard(node)
            yield node, length, True
        if not inside:
            yield node, length, False
            continue
        for b, d, within in roads.get(node, ()):
            if b not in known:
                heapq.heappush(heap, (length + d, b, within))


def shortest_paths(pairs: DataFrame, nodes: DataFrame, links: DataFrame, cell_links: int = CELL_LINKS) -> DataFrame:
    """``from_node, to_node, path_length`` of each distinct pair with a path along directed links.

    ``links`` has ``from_node, to_node, length``; those of null, NaN or negative length
    are not used.  All pairs with the same start share one search, which ends once their
    ends are found.  A search that leaves a cell goes on in the next one with the
    following step, unless a shorter way to that place is known already.
    """
    spark, folder = pairs.sparkSession, run_folder(pairs.sparkSession, "paths")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = links.where("length >= 0 and not isnan(length) and from_node is not null and to_node is not null")
    places, _ = _cells(nodes.where("node_id is not null").dropDuplicates(["node_id"]), usable, cell_links)
    places = stored(places.select("node_id", (F.col("cx").cast("long") * (1 << 31) + F.col("cy")).alias("cell")), "places")
    cell_of = lambda df, node, name: df.join(places.select(F.col("node_id").alias(node), F.col("cell").alias(name)), node, "left").na.fill({name: 0})
    roads = cell_of(cell_of(usable.select("from_node", "to_node", "length"), "from_node", "cell"), "to_node", "to_cell")
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("start"), F.lit(shares)).cast("int").alias("share")
    roads = stored(roads.select("cell", "from_node", "to_node", "length", (F.col("cell") == F.col("to_cell")).alias("within"),
                                F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")), "roads")
    wanted = stored(pairs.where("from_node is not null and to_node is not null").groupBy(F.col("from_node").alias("start"))
                    .agg(F.collect_set("to_node").alias("targets")), "wanted")

    def follow(entries: pa.Table, links: pa.Table) -> pa.Table:
        out, after, starts = [], {}, {}
        if len(entries):
            for a, b, d, within in zip(*[links[c].to_pylist() for c in ("from_node", "to_node", "length", "within")]):
                after.setdefault(a, []).append((b, d, within))
            for start, node, length, targets in zip(*[entries[c].to_pylist() for c in ("start", "node", "length", "targets")]):
                starts.setdefault(start, ([], set(targets)))[0].append((node, length))
            out = [(start, *hit) for start, (places, targets) in starts.items() for hit in _search(after, places, targets)]
        kinds = (("start", pa.int64()), ("node", pa.int64()), ("length", pa.float64()), ("is_target", pa.bool_()))
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(kinds)})

    least = F.min("length").alias("length")
    entries, seen, hits, step = wanted.select("start", F.col("start").alias("node"), F.lit(0.0).alias("length")), None, None, 0
    while True:
        sent = cell_of(entries, "node", "cell").join(wanted, "start").select("cell", share, "start", "node", "length", "targets")
        found = stored(sent.groupBy("cell", "share").cogroup(roads.groupBy("cell", "share"))
                       .applyInArrow(follow, "start long, node long, length double, is_target boolean"), f"found-{step}")
        new = found.where("is_target").select("start", "node", "length")
        hits = new if hits is None else hits.unionByName(new)
        seen = entries if seen is None else seen.unionByName(entries)
        shorter = found.where("not is_target").groupBy("start", "node").agg(least) \
            .join(seen.groupBy("start", "node").agg(F.min("length").alias("known")), ["start", "node"], "left").where("known is null or length < known").drop("known")
        # A start whose ends are all found needs only ways shorter than the longest of them.
        limits = hits.groupBy("start", "node").agg(least).groupBy("start").agg(F.count("*").alias("n"), F.max("length").alias("longest")) \
            .join(wanted, "start").where("n = size(targets)").select("start", "longest")
        entries = stored(shorter.join(limits, "start", "left").where("longest is null or length < longest").drop("longest"), f"entries-{step}")
        step += 1
        if entries.isEmpty():
            return hits.groupBy(F.col("start").alias("from_node"), F.col("node").alias("to_node")).agg(F.min("length").alias("path_length"))
