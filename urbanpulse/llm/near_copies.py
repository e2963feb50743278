"""Link documents whose sets of word shingles are nearly equal, without losing a link.

Sets with a Jaccard similarity of at least 3/4 share most of their shingles, so
under *any* order of all shingles they share one near the front of both.  The
orders used here put rare shingles first.  Steps:

1. Equal sets become one.
2. Every shingle is looked up in the corpus.  A set with over a quarter of
   shingles of its own begins with those in every order, and links to nothing.
   That leaves the few sets that may have a partner.
3. Sets that share a front shingle under the first order and also under the
   others are candidates.  They are compared first with the most typical set
   of each front shingle; what that joins into one component needs no more
   comparing.  Only then are the remaining pairs across components compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm import fingerprints as fp
from urbanpulse.llm.components import connected_components
from urbanpulse.llm.repeats import keyed
from urbanpulse.runtime import run_folder, store

SHINGLE_WORDS = 5
BUCKET_BYTES = 24 << 20
FLUSH_SHINGLES = 1 << 21
TOKEN_BYTES = 4  # of a shingle's place within its bucket, which has about 3 million
ORDERS = 3
BROADCAST_KEYS = 1 << 20  # 16 MB of key pairs


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents' distinct shingles end to end, sorted in each, and the first of each document (and the end)."""
    data = fp.LOWER[data]
    starts, ends, first = fp.word_bounds(data, offsets, fp.NOT_SPACE)
    size = np.diff(first)
    count = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    at = fp.ragged_ranges(first[:-1], count)
    row = np.repeat(np.arange(len(size)), count)
    values = fp.span_hashes(fp.prefix_sums(fp.word_hashes(data, starts, ends)), at, np.minimum(at + width, first[1:][row]))
    order = np.argsort(values)
    order = order[np.argsort(row[order], kind="stable")]
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    return values, np.searchsorted(row, np.arange(len(size) + 1))


def set_names(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint per set, never zero for one with members."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(fp.mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return fp.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)) | np.uint64(1)


def describe_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in fp.slices(batch.column("text")):
                values, first = shingle_sets(data, offsets, width)
                size = np.diff(first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(lo, hi - lo), "key": batch.column("key").slice(lo, hi - lo),
                    "n_shingles": pa.array(size, pa.int64()),
                    "name": pa.array(set_names(values, first).view(np.int64), pa.int64(), mask=size == 0)})
    return run


def send_shingles(width: int, buckets: int):
    """Every shingle once per task, with its set, or with 0 if the task has seen it in two sets.

    The sets of the latter get their count at once, so a shingle in a third of all documents is no burden.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def flush():
            values, names = np.concatenate([v for v, _ in held]), np.concatenate([n for _, n in held])
            held.clear()
            order = np.argsort(values)
            values, names = values[order], names[order]
            head = np.ones(len(values), bool)
            head[1:] = values[1:] != values[:-1]
            size = np.diff(np.append(np.flatnonzero(head), len(values)))
            shared = np.repeat(size > 1, size)
            sets, counts = np.unique(names[shared], return_counts=True)
            values, names = values[head], np.where(size > 1, np.uint64(0), names[head])
            where = ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(where, np.arange(buckets + 1))
            inside = values * np.uint64(buckets)
            rows = [{"bucket": int(sets[0] % np.uint64(buckets)), "shingles": b"", "rows": counts.astype(np.uint32).tobytes(), "names": sets.tobytes()}] if len(sets) else []
            for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
                if hi > lo:
                    used, local = np.unique(names[lo:hi], return_inverse=True)
                    planes = inside[lo:hi].view(np.uint8).reshape(-1, 8)[:, 8 - TOKEN_BYTES:].T
                    rows.append({"bucket": b, "shingles": planes.tobytes(), "names": used.tobytes(),
                                 "rows": local.astype(np.uint16 if len(used) < 1 << 16 else np.uint32).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("shingles", pa.binary()), ("rows", pa.binary()), ("names", pa.binary())]))

        for batch in batches:
            for _, _, data, offsets in fp.slices(batch.column("text")):
                values, first = shingle_sets(data, offsets, width)
                size = np.diff(first)
                names, chosen = np.unique(set_names(values, first), return_index=True)
                chosen = chosen[size[chosen] > 0]
                held.append((values[fp.ragged_ranges(first[chosen], size[chosen])], np.repeat(set_names(values, first)[chosen], size[chosen])))
                count += len(held[-1][0])
                if count >= FLUSH_SHINGLES:
                    yield from flush()
                    count = 0
        if count:
            yield from flush()
    return run


def count_shared(buckets: int):
    """How many shingles of each set also occur in another (sets held by many tasks may count some twice).

    A bucket's counts leave as one row per bucket of set names, not as a row per set.
    """
    def run(table: pa.Table) -> pa.Table:
        sets, counts = _count_shared(table)
        target = (sets % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(target[order], prepend=-1)), len(order))
        parts = [order[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:])]
        return pa.table({"target": pa.array([int(target[p[0]]) for p in parts], pa.int32()),
                         "names": pa.array([sets[p].tobytes() for p in parts], pa.binary()),
                         "counts": pa.array([counts[p].astype(np.uint32).tobytes() for p in parts], pa.binary())})
    return run


def add_counts(table: pa.Table) -> pa.Table:
    """The sum of all counts of each set."""
    names = np.concatenate([np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()])
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    names, row = np.unique(names, return_inverse=True)
    return pa.table({"name": pa.array(names.view(np.int64), pa.int64()), "shared": pa.array(np.bincount(row, counts).astype(np.int64), pa.int64())})


def _count_shared(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sets, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    value = np.empty(pc.sum(pc.binary_length(table["shingles"])).as_py() // TOKEN_BYTES, np.uint32)
    owner, planes, at = np.empty(len(value), np.uint64), value.view(np.uint8).reshape(-1, TOKEN_BYTES), 0
    for shingles, rows, names in zip(*(table[c] for c in ("shingles", "rows", "names"))):
        shingles, rows, names = shingles.as_buffer(), rows.as_buffer(), np.frombuffer(names.as_buffer(), np.uint64)
        if not shingles.size:
            sets.append(names)
            counts.append(np.frombuffer(rows, np.uint32).astype(np.int64))
            continue
        n = shingles.size // TOKEN_BYTES
        planes[at:at + n] = np.frombuffer(shingles, np.uint8).reshape(TOKEN_BYTES, n).T
        owner[at:at + n] = names[np.frombuffer(rows, np.uint16 if rows.size == 2 * n else np.uint32)]
        at += n
    if at:
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        head = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        del order, value, planes
        size = np.diff(np.append(head, len(owner)))
        shared = np.repeat(np.minimum.reduceat(owner, head) != np.maximum.reduceat(owner, head), size) | (owner == 0)
        found, times = np.unique(owner[shared & (owner != 0)], return_counts=True)
        sets.append(found)
        counts.append(times)
    return np.concatenate(sets), np.concatenate(counts)


def list_shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in fp.slices(batch.column("text")):
                values, first = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_pydict({
                    "name": batch.column("name").slice(lo, hi - lo),
                    "shingles": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64), pa.int64()))})
    return run


def _fronts(sets: DataFrame) -> DataFrame:
    """name, n, own (shingles of no other set) and the front shingles f0, f1, ... under each order."""
    single = sets.select("name", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    common = single.groupBy("s").agg(F.count("*").alias("df")).where("df > 1")
    ranked = single.join(common, "s").groupBy("name", "n").agg(F.collect_list(F.struct("df", "s")).alias("c"))

    def front(order: int) -> Column:
        by = F.transform("c", lambda x: F.struct(x["df"], (x["s"] if order == 0 else F.xxhash64(F.lit(order), x["s"])).alias("o"), x["s"]))
        return F.transform(F.slice(F.sort_array(by), 1, F.greatest(F.col("room"), F.lit(0))), lambda x: x["s"]).alias(f"f{order}")

    # A set of n shingles needs ceil(3n/4) in common, so one of the first n - ceil(3n/4) + 1.
    return ranked.withColumn("own", F.col("n") - F.size("c")).withColumn("room", (F.col("n") - F.ceil(F.col("n") * 3 / 4) + 1 - F.col("own")).cast("int")) \
        .where("room > 0").select("name", "n", "own", *[front(i) for i in range(ORDERS)])


def _linked(pairs: DataFrame, fronts: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that share front shingles under all orders and are similar enough."""
    for side in "ab":
        pairs = pairs.join(fronts.select(F.col("name").alias(side), *[F.col(f"f{i}").alias(f"{side}{i}") for i in range(1, ORDERS)]), side)
    for i in range(1, ORDERS):
        pairs = pairs.where(F.arrays_overlap(f"a{i}", f"b{i}"))
    for side in "ab":
        pairs = pairs.select("a", "b", *[c for c in pairs.columns if c == "x_a"]).join(sets.select(F.col("name").alias(side), F.col("shingles").alias(f"x_{side}")), side)
    both = F.size(F.array_intersect("x_a", "x_b"))
    return pairs.where(100 * both >= 75 * (F.size("x_a") + F.size("x_b") - both)).select(F.col("a").alias("u"), F.col("b").alias("v"))


def _links(sets: DataFrame) -> DataFrame:
    """Enough links between sets to connect whatever is connected."""
    folder = run_folder(sets.sparkSession, "links")
    fronts = store(_fronts(sets), f"{folder}/fronts")
    # If s is the first shingle in common, all common ones stand from there on, which
    # bounds the partner's size: n + partner <= 7/3 of what is left of the set.
    rows = fronts.select("name", "n", "own", F.posexplode("f0").alias("i", "s")) \
        .withColumn("most", F.floor((F.col("n") - F.col("own") - F.col("i")) * 7 / 3) - F.col("n")).where("4 * most >= 3 * n")
    typical = rows.groupBy("s").agg(F.min(F.struct("own", "n", "name")).alias("t"))
    first = rows.join(typical, "s").where("name <> t.name and t.n <= most").select(F.least("name", "t.name").alias("a"), F.greatest("name", "t.name").alias("b")).distinct()
    links = store(_linked(first, fronts, sets), f"{folder}/first")
    labels = connected_components(links)
    rows = rows.join(labels.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    for _ in range(2):  # leave out rows that no other row of the shingle can match in size, then look again
        about = rows.groupBy("s").agg(F.min("n").alias("least"), F.max("most").alias("reach"), F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 <> c1")
        rows = rows.join(about, "s").where("most >= least and reach >= n").select("s", "name", "n", "most", "component")
    left, right = (rows.select("s", *[F.col(c).alias(f"{c}_{x}") for c in ("name", "n", "most", "component")]) for x in "ab")
    rest = left.join(right, "s").where("name_a < name_b and component_a <> component_b and n_b <= most_a and n_a <= most_b") \
        .select(F.col("name_a").alias("a"), F.col("name_b").alias("b")).distinct()
    return links.unionByName(store(_linked(rest, fronts, sets), f"{folder}/rest"))


def link_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's doc_id, key, n_shingles, ``group`` and component_id, the smallest doc_id that links reach.

    Words are split at ASCII white space after lower-casing A-Z.  A document
    of fewer than ``width`` words has one shingle; one without words, or with
    null text, has none and links to nothing.  Rows equal in doc_id and text
    have equal keys.  A group in which no row has a doc_id has no component_id.
    """
    folder = run_folder(docs.sparkSession, "near-copies")
    rows = keyed(docs)
    described = store(rows.mapInArrow(describe_sets(width), "doc_id long, key long, n_shingles long, name long"), f"{folder}/described")
    buckets = 1 + (described.agg(F.sum("n_shingles")).first()[0] or 0) * 8 // BUCKET_BYTES
    shared = rows.mapInArrow(send_shingles(width, buckets), "bucket int, shingles binary, rows binary, names binary") \
        .groupBy("bucket").applyInArrow(count_shared(buckets), "target int, names binary, counts binary") \
        .groupBy("target").applyInArrow(add_counts, "name long, shared long")
    chosen = described.where("n_shingles > 0").groupBy("name").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"))
    few = store(chosen.join(shared, "name").where("4 * shared >= 3 * n").select("name", "key"), f"{folder}/chosen")
    if few.count() <= BROADCAST_KEYS:  # else the texts are shuffled to their keys
        few = F.broadcast(few)
    sets = store(rows.join(few, "key").dropDuplicates(["key"]).select("name", "text")
                 .mapInArrow(list_shingles(width), "name long, shingles array<long>"), f"{folder}/sets")
    labels = connected_components(_links(sets))
    grouped = described.join(labels.withColumnRenamed("node", "name"), "name", "left") \
        .select("doc_id", "key", "n_shingles", F.coalesce("component", "name", "key").alias("group"), F.col("name").isNull().alias("empty"))
    least = grouped.groupBy("group", "empty").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, ["group", "empty"]).select("doc_id", "key", "n_shingles", "group", "component_id")
