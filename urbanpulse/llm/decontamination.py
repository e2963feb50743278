"""Find passages of benchmark items in documents with suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm import fingerprints as fp

BLOCK_BYTES = 16 << 20
ADDED = ("n_words", "leaks", "leaked_items")


class Items:
    """The benchmark side: a code per distinct word and every test window as codes."""

    def __init__(self, rows: list[tuple[str, str]], window: int):
        self.ids = [i for i, _ in rows]
        words = [np.zeros(0, np.uint64)] * len(rows)
        row = 0
        for _, _, data, offsets in fp.slices(pa.array([t for _, t in rows], pa.string())):
            data = fp.LOWER[data]
            starts, ends, first = fp.word_bounds(data, offsets, fp.ALPHANUMERIC)
            hashes = fp.word_hashes(data, starts, ends)
            for lo, hi in zip(first[:-1], first[1:]):
                words[row] = hashes[lo:hi]
                row += 1
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True
        codes, lengths, owners = [], [], []
        for owner, w in enumerate(words):
            size = min(window, len(w))
            if size:
                code = np.searchsorted(self.vocabulary, w) + 1
                code = np.lib.stride_tricks.sliding_window_view(code, size)
                codes.append(np.pad(code, ((0, 0), (0, window - size))))
                lengths += [size] * len(code)
                owners += [owner] * len(code)
        self.codes = np.concatenate(codes) if codes else np.zeros((0, window), np.int64)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)
        self.shortest = int(self.lengths.min()) if len(lengths) else 0


def _keys(codes: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings in the same order."""
    wide = np.ascontiguousarray(codes.astype(">u4"))
    return wide.view(f"S{4 * codes.shape[1]}")[:, 0]


def find_windows(items: Items, hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and test window of every occurrence among the words of some documents.

    Only runs of benchmark words can match, so the suffix array is built over
    those.  Each test suffix is looked up in it by binary search; the suffixes
    that begin with its window lie next to each other.
    """
    none = np.zeros(0, np.int64)
    if not items.shortest or not len(hashes):
        return none, none, none
    code = np.zeros(len(hashes) + window, np.int64)
    near = np.flatnonzero(items.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
    at = np.minimum(np.searchsorted(items.vocabulary, hashes[near]), len(items.vocabulary) - 1)
    hit = items.vocabulary[at] == hashes[near]
    code[near[hit]] = at[hit] + 1
    known = code > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    begins[first[:-1]] = known[first[:-1]]
    begin = np.flatnonzero(begins)
    last = known & ~np.append(known[1:], False)
    last[first[1:-1][first[1:-1] > 0] - 1] = known[first[1:-1][first[1:-1] > 0] - 1]
    end = np.flatnonzero(last) + 1
    long_ = end - begin >= items.shortest
    begin, end = begin[long_], end[long_]
    if not len(begin):
        return none, none, none
    starts = fp.ragged_ranges(begin, end - begin)
    left = np.repeat(end, end - begin) - starts
    steps = np.arange(window)
    suffixes = np.where(steps < left[:, None], code[starts[:, None] + steps], 0)
    keys = _keys(suffixes)
    order = np.argsort(keys)
    keys, starts = keys[order], starts[order]
    low = np.searchsorted(keys, _keys(items.codes), "left")
    beyond = np.where(steps < items.lengths[:, None], items.codes, 0xFFFFFFFF)
    high = np.searchsorted(keys, _keys(beyond), "right")
    found = fp.ragged_ranges(low, high - low)
    which = np.repeat(np.arange(len(low)), high - low)
    return starts[found], starts[found] + items.lengths[which], which


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents with n_words, ``leaks`` (word spans found in the benchmark) and ``leaked_items``.

    Words are runs of ASCII letters (in lower case), digits and other
    non-ASCII characters.  An item leaks where ``window`` of its words in a row,
    or all of them if it has fewer, stand in a document.  Items without words
    never do.  The benchmark goes to the executors in blocks of bounded size;
    the documents pass through one after another.  Null text has no words; an
    item without an id is listed as "null"; columns of the input with the
    names of added ones are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), F.col("text").cast("string").alias("text")) \
        .where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    out = docs.drop(*ADDED)
    text = next(c for c in out.columns if c.lower() == "text")
    out = out.withColumn("n_words", F.lit(0).cast("long")) \
        .withColumn("leaks", F.expr("cast(array() as array<struct<start:int,end:int>>)")) \
        .withColumn("leaked_items", F.expr("cast(array() as array<string>)"))
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(Items([tuple(r) for r in part.collect()], window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tests = shared.value
            for batch in batches:
                for lo, hi, data, offsets in fp.slices(batch.column(text)):
                    data = fp.LOWER[data]
                    begins, ends, first = fp.word_bounds(data, offsets, fp.ALPHANUMERIC)
                    start, end, which = find_windows(tests, fp.word_hashes(data, begins, ends), first, window)
                    rows = batch.slice(lo, hi - lo)
                    leaks, named = rows.column("leaks").to_pylist(), rows.column("leaked_items").to_pylist()
                    doc = np.searchsorted(first, start, "right") - 1
                    order = np.argsort(doc, kind="stable")
                    for own in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
                        d = int(doc[own[0]])
                        spans = np.unique(np.stack([start[own], end[own]], 1) - first[d], axis=0).tolist()
                        both = merged([(x["start"], x["end"]) for x in leaks[d]] + [tuple(x) for x in spans])
                        leaks[d] = [{"start": s, "end": e} for s, e in both]
                        named[d] = sorted({*named[d], *(tests.ids[i] for i in np.unique(tests.owners[which[own]]))})
                    columns = dict(zip(rows.schema.names, rows.columns))
                    columns |= {"n_words": pa.array(np.diff(first), pa.int64()), "leaks": pa.array(leaks, spans_type),
                                "leaked_items": pa.array(named, pa.list_(pa.string()))}
                    yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        out = out.mapInArrow(run, out.schema)
    return out
