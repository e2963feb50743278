"""Exact nearest road node of every point, for maps and point tables of any size.

The map is cut into square cells, each cell into sixteen smaller ones, and so on.
Every cell that holds nodes is stored with the tight box around them, in the row
of the cell that it is part of.  A point first walks down this tree, always to
the closest box, which gives it a node that is near.  It then walks down again
into every box that is at least as close as that node.  So it meets few cells,
wherever it lies, and is never compared with all nodes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import run_folder

# Tables of at most this many cells (up to 1 KB each) or nodes are broadcast; larger ones are joined by shuffle.
BROADCAST_CELLS = 1 << 16


@dataclass(frozen=True)
class NodeTree:
    """A stored cell tree: the ``parts`` of each cell by level, ``nodes`` with their deepest cell, and row counts."""

    cells: DataFrame
    nodes: DataFrame
    level_rows: dict[int, int]
    node_rows: int


def _known(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))


def build_node_tree(nodes: DataFrame) -> NodeTree:
    """Store the cell tree of ``nodes`` (node_id, x, y) below the shared folder.

    Nodes without an id or a coordinate are left out; of nodes at the same
    place only the lowest id is kept, because it always wins.
    """
    spark, folder = nodes.sparkSession, run_folder(nodes.sparkSession, "node-tree")
    places = _known(nodes, "x", "y").where("node_id is not null").groupBy("x", "y").agg(F.min("node_id").alias("node_id"))
    n, x0, y0, x1, y1 = places.agg(F.count("*"), F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    # One level more than evenly spread nodes need, for towns denser than the rest of the map.
    depth = max(1, math.ceil(math.log(max(n, 1) / 4, 16)) + 1)
    side = 2.0 ** math.ceil(math.log2(max(x1 - x0, y1 - y0) + 1)) if n else 1.0
    cell = lambda c, least: F.floor((F.col(c) - F.lit(least or 0.0)) / F.lit(side) * F.lit(float(4 ** depth)))
    places.select("node_id", "x", "y", cell("x", x0).alias("cx"), cell("y", y0).alias("cy")).write.parquet(f"{folder}/nodes")
    stored = spark.read.parquet(f"{folder}/nodes")
    inside = lambda c, up: F.expr(f"shiftright({c}, 2 * ({depth} - level + {up}))")
    box = F.struct("cx", "cy", "x0", "x1", "y0", "y1")
    stored.select("x", "y", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("level"), "cx", "cy") \
        .groupBy("level", inside("cx", 1).alias("ux"), inside("cy", 1).alias("uy"), inside("cx", 0).alias("cx"), inside("cy", 0).alias("cy")) \
        .agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")) \
        .groupBy("level", "ux", "uy").agg(F.collect_list(box).alias("parts")) \
        .write.partitionBy("level").parquet(f"{folder}/cells")
    cells = spark.read.schema("ux long, uy long, parts array<struct<cx long, cy long, x0 double, x1 double, y0 double, y1 double>>, level int") \
        .parquet(f"{folder}/cells")
    return NodeTree(cells, stored, {r.level: r["count"] for r in cells.groupBy("level").count().collect()}, n)


def _sized(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_CELLS else df


def _open_cells(found: DataFrame, tree: NodeTree, level: int) -> DataFrame:
    """Join each row's cell (ux, uy) to its ``parts`` on ``level``; a small tree is broadcast once for all levels."""
    whole = sum(tree.level_rows.values())
    cells = tree.cells if whole <= BROADCAST_CELLS else tree.cells.where(F.col("level") == level)
    rows = whole if whole <= BROADCAST_CELLS else tree.level_rows[level]
    return found.withColumn("level", F.lit(level)).join(_sized(cells, rows), ["level", "ux", "uy"])


def _squares(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _near(box: Column) -> Column:
    """Squared distance from (px, py) to the box: no node in it is closer."""
    gap = lambda p, lo, hi: F.greatest(box[lo] - F.col(p), F.col(p) - box[hi], F.lit(0.0))
    return _squares(gap("px", "x0", "x1"), gap("py", "y0", "y1"))


def _far(box: Column) -> Column:
    """Squared distance from (px, py) to the box's farthest corner: no node in it is farther."""
    gap = lambda p, lo, hi: F.greatest(F.abs(F.col(p) - box[lo]), F.abs(F.col(p) - box[hi]))
    return _squares(gap("px", "x0", "x1"), gap("py", "y0", "y1"))


def nearest_places(places: DataFrame, tree: NodeTree) -> DataFrame:
    """``px, py, node_id, rounded_x, rounded_y`` for distinct positions (px, py).

    Both walks are stored below the shared folder: adaptive execution plans the
    rest again after every join, which takes long on one chain of all joins.
    """
    spark, folder = places.sparkSession, run_folder(places.sparkSession, "nearest")
    root = [F.lit(0).cast("long").alias("ux"), F.lit(0).cast("long").alias("uy")]
    levels = sorted(tree.level_rows)
    found = places.select("px", "py", *root, F.lit(float("inf")).alias("reach"))
    for level in levels:
        # One row per position and part; positions stay where they are, so grouping them moves nothing.
        box = F.col("c")
        closest = F.min(F.struct(_near(box).alias("near"), _far(box).alias("far"), "c.cx", "c.cy"))
        found = _open_cells(found, tree, level).select("px", "py", "reach", F.explode("parts").alias("c")) \
            .groupBy("px", "py").agg(F.min("reach").alias("reach"), closest.alias("c")) \
            .select("px", "py", F.col("c.cx").alias("ux"), F.col("c.cy").alias("uy"), F.least("reach", "c.far").alias("reach"))
    found.select("px", "py", "reach").write.parquet(f"{folder}/reach")
    # Missing coordinates drop out only here: a filter on computed ones would compute them over and over.
    found = _known(spark.read.parquet(f"{folder}/reach"), "px", "py").select("px", "py", "reach", *root)
    for level in levels:
        found = _open_cells(found, tree, level).select("px", "py", "reach", F.explode("parts").alias("c")) \
            .where(_near(F.col("c")) <= F.col("reach")).select("px", "py", "reach", F.col("c.cx").alias("ux"), F.col("c.cy").alias("uy"))
    nodes = tree.nodes.select(F.col("cx").alias("ux"), F.col("cy").alias("uy"), "node_id", "x", "y")
    best = F.min(F.struct(_squares(F.col("x") - F.col("px"), F.col("y") - F.col("py")).alias("d"), "node_id", "x", "y"))
    found.join(_sized(nodes, tree.node_rows), ["ux", "uy"]).groupBy("px", "py").agg(best.alias("n")) \
        .select("px", "py", "n.node_id", F.col("n.x").alias("rounded_x"), F.col("n.y").alias("rounded_y")) \
        .write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def nearest_node(points: DataFrame, nodes: DataFrame | NodeTree, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``node_id, rounded_x, rounded_y`` of the node closest to (x, y).

    Distances are Euclidean and unlimited; of equally near nodes the lowest
    ``node_id`` is taken.  Points with a null or NaN coordinate, and all points
    if there are no nodes, get nulls.  ``nodes`` is a table of ``node_id, x, y``
    or, to reuse its tree, the result of :func:`build_node_tree`.  Each distinct
    position is searched once, however many points share it.
    """
    tree = nodes if isinstance(nodes, NodeTree) else build_node_tree(nodes)
    places = points.select(F.col(x).alias("px"), F.col(y).alias("py")).distinct()
    # Positions are small but take some searching: spread them over all tasks.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = nearest_places(places.repartition(tasks, "px", "py"), tree)
    return points.join(found, (points[x] == found.px) & (points[y] == found.py), "left").drop("px", "py")
