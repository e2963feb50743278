"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 50_000
PACKED = "doc_id long, piece int, start long, length int, sequence long, position int, capacity int"


def cost(length: int, overhead: int = 64, attention: int = 32768) -> float:
    """Work for one sequence: a fixed part, a linear one, and attention with the square of the length."""
    return overhead + length + length * length / attention


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Bin and position of every length, and the capacity of every bin.

    Takes the longest first and puts each into the bin that it fills best.  If
    none has room, tries every size: how far would the remaining lengths fill
    it, longest first?  The size with the least cost per token then is opened.
    At the end every bin shrinks to the least permitted capacity that holds its
    contents.
    """
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    falling = [-lengths[i] for i in order]
    upto = [0, *accumulate(lengths[i] for i in order)]

    def contents(at: int, size: int) -> int:
        """Tokens in a new bin that takes the length at ``at`` and then, again and again, the longest that fits."""
        room = size + falling[at]
        at += 1
        while room and (at := bisect_left(falling, -room, at)) < len(falling):
            end = bisect_right(upto, upto[at] + room, at) - 1
            room -= upto[end] - upto[at]
            at = end
        return size - room

    bins, positions, filled = [0] * len(lengths), [0] * len(lengths), []
    rooms: dict[int, list[int]] = {}
    free = 0  # bit r: some bin has room for exactly r
    for at, i in enumerate(order):
        n = lengths[i]
        if fitting := free >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room = min((s for s in sizes if s >= n), key=lambda s: (cost(s) / max(contents(at, s), 1), s))
            b = len(filled)
            filled.append(0)
        bins[i], positions[i] = b, filled[b]
        filled[b] += n
        if room > n:
            rooms.setdefault(room - n, []).append(b)
            free |= 1 << (room - n)
    return bins, positions, [next(s for s in sizes if s >= f) for f in filled]


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = (2048, 4096, 8192, 16384)) -> DataFrame:
    """Place every document, given as (doc_id, length), in sequences.

    A document longer than the largest capacity is cut; its full pieces are
    sequences of their own.  Rows are dealt out by a hash into shards of about
    ``SHARD_ROWS`` that are packed by themselves, so no task grows with the
    input.  Returns a row per piece: doc_id, piece, start in the document,
    length, sequence, position in it, and the sequence's capacity.  Documents of
    null or no length take no room and are left out; repeated rows are packed each.
    """
    largest = max(capacities)
    rows = lengths.where("length > 0").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("length").cast("long").alias("length"))
    shards = 1 + rows.count() // SHARD_ROWS

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        table = table.sort_by([("doc_id", "ascending"), ("length", "ascending")])
        ids, sizes = table["doc_id"].to_pandas().to_numpy(), table["length"].to_numpy()
        pieces = -(-sizes // largest)
        row = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(sizes[row] - piece * largest, largest)
        bins, positions, final = best_fit(length.tolist(), capacities)
        bins = np.array(bins, np.int64)
        return pa.table({
            "doc_id": table["doc_id"].combine_chunks().take(pa.array(row)) if len(row) else pa.array([], pa.int64()),
            "piece": pa.array(piece, pa.int32()), "start": pa.array(piece * largest, pa.int64()), "length": pa.array(length, pa.int32()),
            "sequence": pa.array(bins + (shard << 32), pa.int64()), "position": pa.array(positions, pa.int32()),
            "capacity": pa.array(np.array(final, np.int64)[bins], pa.int32())})

    # Rows without a doc_id, or repeating one, spread by their length as well.
    return rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "length"), F.lit(shards)).cast("long")) \
        .groupBy("shard").applyInArrow(run, PACKED)
