"""Find every fixed-length window of a corpus that also occurs in an earlier place.

Comparing all windows with each other would shuffle many times the corpus.
Instead, each window is filed under its *anchor*: the short gram inside it
with the least fingerprint.  Equal windows have equal anchors, and
neighbouring windows mostly share one, so they form *intervals* of about
``window / 3`` starts.  Two shuffles follow:

1. Intervals, ordered by anchor and then by the fingerprint of all the text
   they need.  An interval that an earlier one equals is repeated as a whole.
   An anchor seen once is done with.
2. Only for anchors that stand in different surroundings, the single windows.

Intervals are dealt out by anchor and single windows by their own fingerprint,
in buckets whose number follows the input.  A task sends an interval or window
that it has seen before only as a finding, and of an anchor in more than two
surroundings only two to the anchor's bucket, which tell it that they differ.
So text that fills a third of the corpus reaches a bucket a few times per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm import fingerprints as fp
from urbanpulse.runtime import run_folder

BUCKET_BYTES = 32 << 20
FLUSH_INTERVALS = 1 << 19
FLUSH_WINDOWS = 1 << 21
#: Text looked at in one go: there are a dozen arrays of eight bytes for each of its bytes.
SLICE_BYTES = 1 << 19
#: Intervals or windows in one row, and the bytes of a batch of rows, that a task sends.
PIECE = 1 << 13
SENT_BYTES = 1 << 22
POSITION_BITS = 28
PIECES = "bucket int, anchors binary, contents binary, starts binary, lengths binary, rows binary, ids binary, keys binary"
MARKS = "key long, start long, length int, anchor long"


@dataclass(frozen=True)
class Units:
    """What windows are made of: 'words' or 'bytes', so many to a window.

    With ``within`` an earlier start in the same document counts as earlier,
    otherwise only a smaller document id does.
    """

    kind: str
    window: int
    gram: int
    within: bool

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A value per unit, and the first unit of each document (and the end)."""
        if self.kind == "bytes":
            return fp.BYTE_VALUES[data], offsets
        starts, ends, first = fp.word_bounds(data, offsets, fp.NOT_SPACE)
        return fp.word_hashes(data, starts, ends), first


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a row key; equal rows have equal keys and equal results."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .withColumn("key", F.xxhash64("doc_id", "text"))


def bucket_count(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + size // BUCKET_BYTES


def _intervals(units: Units, data: np.ndarray, offsets: np.ndarray):
    """Anchor, content fingerprint, document row, start and length of each interval of windows."""
    values, first = units.read(data, offsets)
    if len(values) >= 1 << POSITION_BITS:
        raise ValueError(f"a document has over 2**{POSITION_BITS} {units.kind}")
    lows, highs = first[:-1], first[1:] - units.window + 1
    has = highs > lows
    if not has.any():
        return None
    sums = fp.prefix_sums(values)
    grams = fp.window_hashes(sums, units.gram)
    grams = np.append(grams, fp.span_hashes(sums, np.array([len(values) - units.gram]), np.array([len(values)])))
    mask = np.uint64((1 << POSITION_BITS) - 1)
    least = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    count, span = units.window - units.gram + 1, 1
    while span * 2 <= count:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < count:
        least = np.minimum(least[:span - count], least[count - span:])
    starts = fp.ragged_ranges(lows[has], (highs - lows)[has])
    at = (least[starts] & mask).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(new)
    lengths = np.diff(np.append(begin, len(starts)))
    starts, at = starts[begin], at[begin]
    contents = fp.span_hashes(sums, starts, starts + lengths - 1 + units.window)
    rows = np.searchsorted(first, starts, "right") - 1
    return fp.mix(grams[at]), contents, rows, starts - first[rows], lengths


def _earlier(units: Units, groups: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For rows sorted by group and then by place: does the group begin in an earlier place?"""
    head = np.ones(len(groups), bool)
    head[1:] = groups[1:] != groups[:-1]
    first = np.maximum.accumulate(np.where(head, np.arange(len(groups)), 0))
    later = ids > ids[first]
    if units.within:
        later |= (ids == ids[first]) & ((keys > keys[first]) | ((keys == keys[first]) & (starts > starts[first])))
    return later


def _repeated(units: Units, groups: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which rows, in any order, have an equal group in an earlier place."""
    order = np.argsort(groups)
    same = groups[order][1:] == groups[order][:-1]
    tied = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    order = tied[np.lexsort((starts[tied], keys[tied], ids[tied], groups[tied]))]
    return order[_earlier(units, groups[order], ids[order], keys[order], starts[order])] if len(order) else order


def _between(anchors: np.ndarray, contents: np.ndarray) -> np.ndarray:
    """Which rows have neither the least nor the greatest content of their anchor."""
    order = np.argsort(anchors)
    same = anchors[order][1:] == anchors[order][:-1]
    tied = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    if not len(tied):
        return tied
    tied = tied[np.lexsort((contents[tied], anchors[tied]))]
    heads = np.flatnonzero(np.append(True, anchors[tied][1:] != anchors[tied][:-1]))
    sizes = np.diff(np.append(heads, len(tied)))
    own = contents[tied]
    return tied[(own != np.repeat(own[heads], sizes)) & (own != np.repeat(own[heads + sizes - 1], sizes))]


def _pieces(anchors, contents, starts, lengths, rows, ids, keys, buckets, width=8) -> Iterator[dict]:
    """Rows for the buckets.  A bucket's intervals stay in the order of ``rows``, so that few of its rows name a document twice."""
    where = ((anchors >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.int64)
    order = np.argsort(where, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(where[order].astype(np.int64), prepend=-1)), len(order))
    for begin, end in zip(cuts[:-1], cuts[1:]):
        for lo in range(begin, end, PIECE):
            part = order[lo:min(end, lo + PIECE)]
            new = np.diff(rows[part], prepend=-1) != 0
            used = rows[part][new]
            yield {"bucket": int(where[part[0]]), "anchors": anchors[part].tobytes(),
                   "contents": contents[part].view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                   "starts": starts[part].astype(np.uint32).tobytes(), "lengths": lengths[part].astype(np.uint32).tobytes(),
                   "rows": (np.cumsum(new) - 1).astype(np.uint32).tobytes(), "ids": ids[used].tobytes(), "keys": keys[used].tobytes()}


COLUMNS = ("anchors", "contents", "starts", "lengths", "rows", "ids", "keys")


def _batches(pieces: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Batches of a few megabytes, so that neither side holds all that a task sends."""
    schema = pa.schema([("bucket", pa.int32())] + [(k, pa.binary()) for k in COLUMNS])
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += sum(len(piece[k]) for k in COLUMNS)
        if size >= SENT_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _joined(held: list) -> list[np.ndarray]:
    """The columns of the held parts end to end.  Empties ``held``, and frees each column's parts once they are joined."""
    columns = list(zip(*held))
    held.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _identity(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Document ids (null: after all others) and row keys."""
    ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max)
    return ids.to_numpy(zero_copy_only=False), batch.column("key").to_numpy(zero_copy_only=False)


def send_intervals(units: Units, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, base = [], 0, 0

        def flush():
            anchors, contents, rows, starts, lengths, ids, keys = _joined(held)
            # Drop what this task has seen in the same surroundings in an earlier place: a
            # zero anchor marks it as a finding, dealt out by its own fingerprint.
            classes = fp.mix(anchors + contents)
            order = np.lexsort((starts, keys[rows], ids[rows], classes))
            late = np.sort(order[_earlier(units, classes[order], ids[rows[order]], keys[rows[order]], starts[order])])
            open_ = np.ones(len(anchors), bool)
            open_[late] = False
            # Intervals known to stand in different surroundings are dealt out in the same way.
            first = np.flatnonzero(open_)
            varied = np.sort(first[_between(anchors[first], contents[first])])
            open_[varied] = False
            yield from _batches(_pieces(anchors[open_], contents[open_], starts[open_], lengths[open_], rows[open_], ids, keys, buckets))
            found = _pieces(fp.mix(keys[rows[late]].view(np.uint64)), contents[late], starts[late], lengths[late], rows[late], ids, keys, buckets)
            yield from _batches(f | {"anchors": b""} for f in found)
            found = _pieces(fp.mix(keys[rows[varied]].view(np.uint64)), anchors[varied], starts[varied], lengths[varied], rows[varied], ids, keys, buckets)
            yield from _batches(f | {"anchors": f["contents"], "contents": b""} for f in found)

        for batch in batches:
            all_ids, all_keys = _identity(batch)
            for lo, hi, data, offsets in fp.slices(batch.column("text"), SLICE_BYTES):
                if (found := _intervals(units, data, offsets)) is None:
                    continue
                anchors, contents, rows, starts, lengths = found
                held.append((anchors, contents, rows + base, starts, lengths, all_ids[lo:hi], all_keys[lo:hi]))
                count, base = count + len(anchors), base + hi - lo
                if count >= FLUSH_INTERVALS:
                    yield from flush()
                    count, base = 0, 0
        if held:
            yield from flush()
    return run


def _split(table: pa.Table, *names: str) -> list[list[dict]]:
    """The pieces with nothing in the first named column, in the second and so on, and the others."""
    out: list[list[dict]] = [[] for _ in range(len(names) + 1)]
    for batch in table.to_batches():
        for values in zip(*(batch.column(k) for k in COLUMNS)):
            piece = {k: value.as_buffer() for k, value in zip(COLUMNS, values)}
            out[next((i for i, k in enumerate(names) if not piece[k].size), len(names))].append(piece)
    return out


def _arrays(pieces: list[dict], width: int = 8) -> list[np.ndarray]:
    """Anchors, contents, starts, lengths, ids and keys of all these pieces of a bucket."""
    held = []
    for r in pieces:
        rows = np.frombuffer(r["rows"], np.uint32)
        contents = np.zeros((r["contents"].size // width, 8), np.uint8)
        contents[:, :width] = np.frombuffer(r["contents"], np.uint8).reshape(-1, width)
        held.append((np.frombuffer(r["anchors"], np.uint64), contents.view(np.uint64)[:, 0],
                     np.frombuffer(r["starts"], np.uint32), np.frombuffer(r["lengths"], np.uint32),
                     np.frombuffer(r["ids"], np.int64)[rows], np.frombuffer(r["keys"], np.int64)[rows]))
    kinds = (np.uint64, np.uint64, np.uint32, np.uint32, np.int64, np.int64)
    return _joined(held) if held else [np.zeros(0, kind) for kind in kinds]


def _marks(keys, starts, lengths, anchors) -> pa.Table:
    return pa.table({"key": pa.array(keys, pa.int64()), "start": pa.array(starts, pa.int64()),
                     "length": pa.array(lengths, pa.int32()), "anchor": pa.array(anchors.view(np.int64), pa.int64())})


def settle_intervals(units: Units) -> Callable:
    """Repeated intervals (anchor 0), and those whose windows must be looked at one by one."""
    def run(table: pa.Table) -> pa.Table:
        known, single, table = _split(table, "anchors", "contents")
        _, _, s0, n0, _, k0 = _arrays(known)
        a1, _, s1, n1, _, k1 = _arrays(single)
        anchors, contents, starts, lengths, ids, keys = _arrays(table)
        # Multikey order: later keys are compared only among equal anchors.
        order = np.argsort(anchors)
        same = anchors[order][1:] == anchors[order][:-1]
        tied = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
        order = tied[np.lexsort((starts[tied], keys[tied], ids[tied], contents[tied], anchors[tied]))]
        anchors, contents, starts, lengths, ids, keys = (x[order] for x in (anchors, contents, starts, lengths, ids, keys))
        late = _earlier(units, fp.mix(anchors + contents), ids, keys, starts) if len(order) else np.zeros(0, bool)
        head = np.ones(len(order), bool)
        head[1:] = anchors[1:] != anchors[:-1]
        group = np.cumsum(head) - 1
        varied = np.zeros(group[-1] + 1 if len(group) else 0, bool)
        varied[group[1:][(contents[1:] != contents[:-1]) & ~head[1:]]] = True
        look = ~late & varied[group]
        zero = np.zeros(len(s0) + int(late.sum()), np.uint64)
        return pa.concat_tables([
            _marks(np.concatenate([k0, keys[late]]), np.concatenate([s0, starts[late]]), np.concatenate([n0, lengths[late]]), zero),
            _marks(k1, s1, n1, a1), _marks(keys[look], starts[look], lengths[look], anchors[look])])
    return run


def send_windows(units: Units, buckets: int) -> Callable:
    """Fingerprints of the single windows of the listed intervals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, base = [], 0, 0

        def flush():
            groups, hashes, starts, rows, ids, keys = _joined(held)
            late = np.sort(_repeated(units, groups, ids[rows], keys[rows], starts))
            open_ = np.ones(len(groups), bool)
            open_[late] = False
            one = np.ones(len(groups), np.uint8)
            found = _pieces(fp.mix(keys[rows[late]].view(np.uint64)), hashes[late], starts[late], one[late], rows[late], ids, keys, buckets, width=6)
            yield from _batches(f | {"anchors": b""} for f in found)
            groups, hashes, starts, rows = (x[open_] for x in (groups, hashes, starts, rows))
            yield from _batches(_pieces(groups, hashes, starts, one, rows, ids, keys, buckets, width=6))

        for batch in batches:
            all_ids, all_keys = _identity(batch)
            spans = batch.column("spans")
            at = spans.offsets.to_numpy()
            inner = spans.values
            s, n, a = (inner.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for lo, hi, data, offsets in fp.slices(batch.column("text"), SLICE_BYTES):
                values, first = units.read(data, offsets)
                own = slice(at[lo], at[hi])
                rows = np.repeat(np.arange(hi - lo), np.diff(at[lo:hi + 1]))
                lengths = n[own].astype(np.int64)
                places = fp.ragged_ranges(s[own] + first[rows], lengths)
                hashes = fp.span_hashes(fp.prefix_sums(values), places, places + units.window)
                rows = np.repeat(rows, lengths)
                held.append((fp.mix(hashes + np.repeat(a[own].view(np.uint64), lengths)), hashes, (places - first[rows]).astype(np.int32), (rows + base).astype(np.int32), all_ids[lo:hi], all_keys[lo:hi]))
                count, base = count + len(hashes), base + hi - lo
                if count >= FLUSH_WINDOWS:
                    yield from flush()
                    count, base = 0, 0
        if held:
            yield from flush()
    return run


def settle_windows(units: Units) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        known, table = _split(table, "anchors")
        _, _, s0, _, _, k0 = _arrays(known, width=6)
        groups, contents, starts, _, ids, keys = _arrays(table, width=6)
        groups = fp.mix(contents + groups)
        del contents
        late = _repeated(units, groups, ids, keys, starts)
        starts, keys = np.concatenate([s0, starts[late]]), np.concatenate([k0, keys[late]])
        late = np.lexsort((starts, keys))
        starts, keys = starts[late], keys[late]
        new = np.ones(len(late), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)
        begin = np.flatnonzero(new)
        return _marks(keys[begin], starts[begin], np.diff(np.append(begin, len(late))), np.zeros(len(begin), np.uint64))
    return run


def with_repeats(docs: DataFrame, units: Units) -> DataFrame:
    """doc_id, text, key and ``spans``: (start, length) runs of the windows that start in an earlier place too.

    Null text has no windows; a null doc_id counts as after all others; rows
    equal in doc_id and text count as one document.
    """
    spark = docs.sparkSession
    rows = keyed(docs)
    buckets = bucket_count(docs)
    stored = run_folder(spark, "repeats")
    rows.mapInArrow(send_intervals(units, buckets), PIECES) \
        .groupBy("bucket").applyInArrow(settle_intervals(units), MARKS).write.parquet(stored)
    marks = spark.read.parquet(stored)
    open_ = marks.where("anchor <> 0").distinct().groupBy("key").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("spans"))
    single = rows.join(open_, "key").select("doc_id", "text", "key", "spans").mapInArrow(send_windows(units, buckets), PIECES) \
        .groupBy("bucket").applyInArrow(settle_windows(units), MARKS)
    found = marks.where("anchor = 0").unionByName(single).groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return rows.join(found, "key", "left").select("doc_id", "text", "key", "spans")


def cleaned(units: Units) -> Callable:
    """Cut the covered units out of each document: doc_id, size, removed, spans and the kept text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            spans = spans.fill_null([]) if spans.null_count else spans
            at, inner = spans.offsets.to_numpy(), spans.values
            s, n = (inner.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
            for lo, hi, data, offsets in fp.slices(batch.column("text"), SLICE_BYTES):
                if units.kind == "bytes":
                    starts, ends, first = None, None, offsets
                else:
                    starts, ends, first = fp.word_bounds(data, offsets, fp.NOT_SPACE)
                own = slice(at[lo], at[hi])
                begin = s[own] + np.repeat(first[:-1], np.diff(at[lo:hi + 1]))
                gone = fp.covered(begin, begin + n[own] - 1 + units.window, first[-1])
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                inner_first = first[1:-1][first[1:-1] < len(gone)]
                heads[inner_first] = gone[inner_first]
                total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
                if units.kind == "bytes":
                    keep = ~gone
                else:  # the kept words with one space after each but the last
                    steps = np.zeros(len(data) + 1, np.int8)
                    steps[starts[~gone]] += 1
                    steps[ends[~gone]] -= 1
                    keep = np.cumsum(steps[:-1], dtype=np.int8) > 0
                kept = []
                if units.kind == "bytes":
                    ends_kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
                    flat = data[keep].tobytes()
                    kept = [flat[a:b] for a, b in zip(ends_kept[:-1], ends_kept[1:])]
                else:
                    removed = total(gone)
                    flat = data.tobytes()
                    blank = np.where(keep, data, np.uint8(32)).tobytes() if removed.any() else flat
                    kept = [b" ".join((blank if r else flat)[a:b].split()) for a, b, r in zip(offsets[:-1], offsets[1:], removed)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(lo, hi - lo), "n_units": pa.array(np.diff(first), pa.int64()),
                    "n_removed": pa.array(total(gone), pa.int64()), "n_spans": pa.array(total(heads), pa.int64()),
                    "kept": pa.array(kept, pa.binary())})
    return run


CLEANED = "doc_id long, n_units long, n_removed long, n_spans long, kept binary"


def without_repeats(docs: DataFrame, units: Units) -> DataFrame:
    """Each document with every repeated window cut out."""
    return with_repeats(docs, units).mapInArrow(cleaned(units), CLEANED)
