"""Exact top-k search by inner product with M-trees.

Vectors of whole numbers get one more coordinate, sqrt(M - |v|^2) with M the
largest |v|^2, and queries get 0 there.  A larger inner product is then exactly a
smaller Euclidean distance, so metric trees apply.  Vectors are dealt to shards by
the closest of a few pivots.  Each shard is an M-tree of pages: a routing vector,
the radius that covers everything below it, and its distance to the routing vector
of the page above.  A search opens the most promising page first, and the stored
distances rule out most pages and vectors before theirs are computed.

Every query first searches the shard where it would lie itself.  The score it finds
there decides which other shards can still hold something better.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.runtime import run_folder

SHARD_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 15
#: Pivots have at most this many coordinates together; all tasks get them.
PIVOT_VALUES = 1 << 20
PAGE_VECTORS = 256
FAN_OUT = 16
#: Queries that walk through a tree together.
BATCH = 128
#: Rounding of distances, as a part of the largest one possible.
SLACK = 4e-6
EXACT = float(1 << 53)

ROUTED = "vec_id long, vector binary, region int, away double"
PAGES = "page int, parent int, to_parent double, radius double, pivot binary, ids binary, vectors binary, to_pivot binary"
FOUND = "query_id long, vec_id long, score long"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, as narrow as the largest one allows."""
    top = int(max(values.max(), -int(values.min()))) if values.size else 0
    return values.astype(next(t for t in ("<i1", "<i2", "<i4", "<i8") if top < 1 << (8 * int(t[2]) - 1) or t == "<i8")).tobytes()


def unpacked(data: bytes, rows: int, dims: int) -> np.ndarray:
    width = len(data) // max(1, rows * dims) or 1
    return np.frombuffer(data, f"<i{width}").astype(np.int64).reshape(rows, dims)


def padded(column: pa.Array, dims: int) -> np.ndarray:
    """A list column as a matrix; missing trailing components are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy()).astype(np.int64)
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def lifted(vectors: np.ndarray, top: float) -> np.ndarray:
    """Coordinates in which the closest vector has the largest inner product."""
    plain = vectors.astype(np.float64)
    rest = np.sqrt(np.maximum(top - (plain * plain).sum(axis=1), 0.0))
    return np.hstack([plain, rest[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0.0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; fails if one may not fit 64 bits."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if most >= 2.0 ** 63:
        raise OverflowError("inner products of these vectors do not fit 64 bits")
    return a @ b.T


def build_pages(ids: np.ndarray, vectors: np.ndarray, top: float, page_size: int = PAGE_VECTORS) -> Iterator[dict]:
    """An M-tree as one dictionary per page; page 0 is the root and parents come first."""
    spots, random, number = lifted(vectors, top), np.random.default_rng(len(ids)), 0
    waiting = [(np.arange(len(ids)), -1, None)]
    while waiting:
        members, parent, above = waiting.pop()
        inside = spots[members]
        pivot = inside[[np.argmin(distances(inside.mean(axis=0)[None], inside)[0])]]
        away = distances(pivot, inside)[0]
        leaf = len(members) <= page_size
        held = members if leaf else members[:0]
        yield {"page": number, "parent": parent, "to_parent": 0.0 if above is None else float(distances(pivot, above)[0, 0]), "radius": float(away.max()),
               "pivot": pivot.tobytes(), "ids": ids[held].astype("<i8").tobytes(), "vectors": packed(vectors[held]),
               "to_pivot": away.tobytes() if leaf else b""}
        if not leaf:
            seeds = inside[random.choice(len(members), min(FAN_OUT, len(members)), replace=False)]
            part = np.argmin(distances(inside, seeds), axis=1)
            if (part == part[0]).all():  # equal seeds: cut by distance instead
                part = np.argsort(np.argsort(away, kind="stable")) * FAN_OUT // len(members)
            waiting += [(members[part == p], number, pivot) for p in np.unique(part)]
        number += 1


class Tree:
    """The pages of one shard, ready to be searched."""

    def __init__(self, pages: list[dict], dims: int, top: float):
        self.pages, self.top, self.below = sorted(pages, key=lambda p: p["page"]), top, {}
        for page in self.pages:
            self.below.setdefault(page["parent"], []).append(page["page"])
            page["pivot"] = np.frombuffer(page["pivot"]).reshape(1, dims + 1)
            page["ids"] = np.frombuffer(page["ids"], "<i8")
            page["vectors"] = unpacked(page["vectors"], len(page["ids"]), dims)
            page["to_pivot"] = np.frombuffer(page["to_pivot"])
        self.branches = {}
        for parent, below in self.below.items():
            held = [self.pages[b] for b in below]
            self.branches[parent] = (np.array(below), np.vstack([p["pivot"] for p in held]), np.array([p["to_parent"] for p in held]), np.array([p["radius"] for p in held]))

    def search(self, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vec_id, score) of the k best vectors of each query that score ``least`` or more.

        A page is skipped if its bound is below a query's k-th score so far;
        equal scores are still looked at, because a smaller id wins.
        """
        spots = lifted(queries, 0.0)
        size = (spots * spots).sum(axis=1) + self.top
        slack = SLACK * np.sqrt(size)
        bound = lambda rows, near: (size[rows] - np.square(np.maximum(near - slack[rows], 0.0))) / 2 + 1e-9 * size[rows]
        rows, found, least = np.zeros(0, np.int64), (np.zeros(0, np.int64), np.zeros(0, np.int64)), least.astype(np.float64)
        everyone = np.arange(len(queries))
        away = distances(spots, self.pages[0]["pivot"])[:, 0]
        best = bound(everyone, away - self.pages[0]["radius"])
        heap = [(-float(best.max()), 0, everyone, away, best)]
        while heap:
            _, number, who, away, best = heapq.heappop(heap)
            still = best >= least[who]
            who, away = who[still], away[still]
            if not len(who):
                continue
            if number in self.below:
                children, pivots, to_parent, radius = self.branches[number]
                # The distances stored in the tree rule out children before any is computed.
                hopeful = bound(who[:, None], np.abs(away[:, None] - to_parent) - radius) >= least[who][:, None]
                for c in np.flatnonzero(hopeful.any(axis=0)):
                    near = who[hopeful[:, c]]
                    d = distances(spots[near], pivots[[c]])[:, 0]
                    b = bound(near, d - radius[c])
                    heapq.heappush(heap, (-float(b.max()), int(children[c]), near, d, b))
                continue
            page = self.pages[number]
            hopeful = bound(who[:, None], np.abs(away[:, None] - page["to_pivot"])) >= least[who][:, None]
            wanted = np.flatnonzero(hopeful.any(axis=0))
            scores = products(queries[who], page["vectors"][wanted])
            q, v = np.nonzero(scores >= least[who][:, None])
            if len(q):
                rows = np.concatenate([rows, who[q]])
                found = np.concatenate([found[0], page["ids"][wanted[v]]]), np.concatenate([found[1], scores[q, v]])
                order = np.lexsort((found[0], -found[1], rows))
                rows, found = rows[order], (found[0][order], found[1][order])
                rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
                last = rank == k - 1
                least[rows[last]] = np.maximum(least[rows[last]], found[1][last])
                rows, found = rows[rank < k], (found[0][rank < k], found[1][rank < k])
        return rows, *found


def _router(pivots: np.ndarray, dims: int, top: float, query: bool) -> Callable:
    """Adds the closest pivot and packs the vectors."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = padded(batch["vector"], dims)
            away = distances(lifted(vectors, 0.0 if query else top), pivots)
            region = np.argmin(away, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([packed(v) for v in vectors], pa.binary()), pa.array(region.astype(np.int32)), pa.array(away[np.arange(len(region)), region])],
                ["vec_id", "vector", "region", "away"])
    return route


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return np.vstack([unpacked(v, 1, dims) for v in column.to_pylist()])


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, shard_vectors: int = SHARD_VECTORS, page_vectors: int = PAGE_VECTORS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other
    columns are ignored.  Equal scores go to the smaller vec_id.  Rows without an id
    or vector, or with a null component, take no part.  Of rows with the same id the
    least vector counts; shorter vectors count as ending in zeros.  Of equal vectors
    only the k + 1 with the smallest ids can be in any result, so no more enter the
    trees, however many there are.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "metric-search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    points = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
                    .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), is_query.alias("is_query"))
                    .groupBy("vec_id", "is_query").agg(F.min("vector").alias("vector")), "points")
    alike = Window.partitionBy("vector").orderBy("vec_id")
    entries = stored(points.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).select("vec_id", "vector"), "entries")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, top, dims = entries.agg(F.count("*"), F.max(squares), F.max(F.size("vector"))).first()
    queries = points.where("is_query")
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims = max(dims, 1)
    wanted = max(1, min(math.ceil(n / shard_vectors), PIVOT_VALUES // dims))
    chosen = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("vector").toArrow()
    pivots = lifted(padded(chosen["vector"], dims), top)

    routed = stored(entries.mapInArrow(_router(pivots, dims, top, False), ROUTED), "routed")
    regions = {r.region: (r.n, r.away) for r in routed.groupBy("region").agg(F.count("*").alias("n"), F.max("away").alias("away")).collect()}
    parts = np.array([math.ceil(regions[r][0] / shard_vectors) if r in regions else 0 for r in range(len(pivots))])
    radius = np.array([regions[r][1] if r in regions else 0.0 for r in range(len(pivots))])
    first = np.cumsum(parts) - parts
    per_region = lambda values: F.get(F.array(*[F.lit(int(v)) for v in values]), "region")
    place = per_region(first) + F.pmod(F.xxhash64("vec_id"), per_region(np.maximum(parts, 1)))
    shard = F.least(place, F.lit(int(parts.sum()) - 1)).cast("int").alias("shard")

    def plant(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        pages = list(build_pages(ids, _matrix(table["vector"], dims), top, page_vectors))
        out = pa.Table.from_pylist(pages, schema=pa.schema(
            [("page", pa.int32()), ("parent", pa.int32()), ("to_parent", pa.float64()), ("radius", pa.float64())]
            + [(c, pa.binary()) for c in ("pivot", "ids", "vectors", "to_pivot")]))
        return out.add_column(0, "shard", pa.repeat(table["shard"][0], len(out)))

    trees = stored(routed.select("vec_id", "vector", shard).groupBy("shard").applyInArrow(plant, f"shard int, {PAGES}"), "trees")
    asked = stored(queries.select("vec_id", "vector").mapInArrow(_router(pivots, dims, top, True), ROUTED), "queries")
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")

    def search(pages: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(pages) and len(queries):
            tree, ids, least = Tree(pages.to_pylist(), dims, top), queries["vec_id"].to_numpy(), queries["least"].to_numpy()
            matrix = _matrix(queries["vector"], dims)
            # Queries that lie together open the same pages.
            routes = tree.branches.get(0, tree.branches[-1])[1]
            order = np.argsort(np.argmin(distances(lifted(matrix, 0.0), routes), axis=1), kind="stable")
            for at in range(0, len(order), BATCH):
                some = order[at:at + BATCH]
                rows, found, scores = tree.search(matrix[some], k + 1, least[some])
                out.append((ids[some[rows]], found, scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def searched(sent: DataFrame, name: str) -> DataFrame:
        spread = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return stored(spread.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInArrow(search, FOUND), name)

    home = searched(asked.select("vec_id", "vector", shard, block, F.lit(-math.inf).alias("least")), "home")
    # The k-th score at home is a floor for all other shards; with fewer results there is none.
    floors = home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")) \
        .select(F.col("query_id").alias("vec_id"), F.when(F.col("n") > k, F.col("least").cast("double")).otherwise(-math.inf).alias("least"))

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, len(b), BATCH)):
            spots = lifted(_matrix(batch["vector"], dims), 0.0)
            size = (spots * spots).sum(axis=1)[:, None] + top
            near = np.maximum(distances(spots, pivots) - radius - SLACK * np.sqrt(size), 0.0)
            hopeful = (size - near * near) / 2 + 1e-9 * size >= batch["least"].to_numpy(zero_copy_only=False)[:, None]
            q, region = np.nonzero(hopeful & (parts > 0))
            q, numbers = np.repeat(q, parts[region]), np.concatenate([np.arange(first[r], first[r] + parts[r]) for r in region] or [np.zeros(0, np.int64)])
            other = numbers != batch["home"].to_numpy()[q]
            rows = pa.table({c: batch[c] for c in ("vec_id", "vector", "block", "least")}).take(pa.array(q[other]))
            for part in rows.append_column("shard", pa.array(numbers[other].astype(np.int32))).to_batches(max_chunksize=10000):
                yield part

    rest = asked.select("vec_id", "vector", block, shard.alias("home")).join(floors, "vec_id", "left").na.fill({"least": -math.inf}) \
        .mapInArrow(elsewhere, "vec_id long, vector binary, block int, least double, shard int")
    found = home if int(parts.sum()) == 1 else home.unionByName(searched(rest, "rest"))
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.where("query_id != vec_id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
