"""Cheapest repairs of damaged conversation logs.

A log is read as one letter per row: the role's initial and the row's first fault.
What a run of rows does to a log is a small matrix: for each way the repaired log
may stand before the run, and each way it may stand after it, the least cost and
the edits.  Matrices of adjacent runs multiply.  Logs repeat the same runs again
and again, so Re-Pair gives frequent pairs of letters a name of their own; the
matrix of each name is computed once, from those of its two halves, and serves all logs.

Repaired logs have the roles (s?(ua)+)?.  Keeping a row costs 0, giving it the role
user or assistant 3, deleting it 4 and inserting an empty row 3; a truncated row that
stays costs 3 more, and blank and repeated rows must go.  Of equally cheap repairs
the one with the least edit letters (D, I, K, R) counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.runtime import join_on_keys, run_folder

#: Rows as letters: 4 kinds of initial (s, u, a, other) times 4 faults.
INITIALS, FAULTS = "sua", ["", "blank", "duplicate", "truncated"]
LETTERS = "ABCDEFGHIJKLMNOP"
#: How a log may stand: nothing yet, after the system row, after a user row, after an assistant row.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Edit letters are joined up to this length; longer ones stay a tree of parts (a rope).
FLAT = 1 << 12
#: A pair of letters gets a name if it occurs this often in the logs of one batch.
FREQUENT = 16


def parts(rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        top = waiting.pop()
        if isinstance(top, str):
            yield top
        else:
            waiting += [top[2], top[1]]


def joined(a, b):
    """A rope of two ropes: plain text, or (length, first, second)."""
    if not a or not b:
        return a or b
    size = (len(a) if isinstance(a, str) else a[0]) + (len(b) if isinstance(b, str) else b[0])
    return a + b if size <= FLAT and isinstance(a, str) and isinstance(b, str) else (size, a, b)


def before(a, b) -> bool:
    """Whether rope ``a`` comes first; shared parts are not compared letter by letter."""
    if isinstance(a, str) and isinstance(b, str):
        return a < b
    left, right, x, y = parts(a), parts(b), "", ""
    while True:
        x, y = x or next(left, ""), y or next(right, "")
        if not x or not y:
            return bool(y)
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x[:n] < y[:n]
        x, y = x[n:], y[n:]


def better(a, b):
    """The cheaper of two (cost, edits), or the one with the lesser edits."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return b if before(b[1], a[1]) else a


def product(first: dict, second: dict) -> dict:
    """Both runs one after the other: {(before, after): (cost, edits)}."""
    out = {}
    for (i, k), (cost, edits) in first.items():
        for j in range(4):
            step = second.get((k, j))
            if step:
                out[i, j] = better(out.get((i, j)), (cost + step[0], joined(edits, step[1])))
    return out


def _letter_matrix(letter: str) -> dict:
    initial, fault = divmod(LETTERS.index(letter), 4)
    fault = FAULTS[fault]
    out = {(state, state): (DELETE, "D") for state in range(4)}
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        steps = [(state, after, RENAME + more, "R") for role in "ua" for state, after in AFTER[role].items()]
        steps += [(state, after, more, "K") for state, after in AFTER.get(INITIALS[initial:initial + 1], {}).items()]
        for state, after, cost, edit in steps:
            out[state, after] = better(out.get((state, after)), (cost, edit))
    return product(INSERTS, out)


#: Rows inserted before a row, or at the end.
INSERTS = {(state, state): (0, "") for state in range(4)} | {
    (EMPTY, USER): (INSERT, "I"), (SYSTEM, USER): (INSERT, "I"), (ASSISTANT, USER): (INSERT, "I"), (USER, ASSISTANT): (INSERT, "I"),
    (EMPTY, ASSISTANT): (2 * INSERT, "II"), (SYSTEM, ASSISTANT): (2 * INSERT, "II")}


def re_pair(symbols: np.ndarray, names: int, frequent: int = FREQUENT) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace frequent adjacent pairs by new symbols, ``names`` and up, until none is frequent.

    -1 separates sequences.  Returns what is left and the pair behind each new symbol.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        size = names + len(rules)
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * size + symbols[1:], size * size)
        counts = np.bincount(pairs, minlength=size * size)[:size * size]
        best = int(counts.argmax())
        if counts[best] < frequent:
            break
        at = np.flatnonzero(pairs == best)
        left, right = divmod(best, size)
        if left == right:  # in a run of one symbol every other pair counts
            run = np.concatenate([[0], np.cumsum(np.diff(at) != 1)])
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = size
        symbols = np.delete(symbols, at + 1)
        rules.append((left, right))
    return symbols, rules


def cheapest_repairs(logs: list[str], frequent: int = FREQUENT) -> list[tuple[int, str]]:
    """(cost, edits) of each log, given as letters."""
    text = np.frombuffer(("~".join(logs) + "~").encode(), np.uint8).astype(np.int64) - ord("A")
    symbols, rules = re_pair(np.where(text == ord("~") - ord("A"), -1, text), len(LETTERS), frequent)
    matrices = [_letter_matrix(letter) for letter in LETTERS]
    for left, right in rules:  # both halves have lower numbers
        matrices.append(product(matrices[left], matrices[right]))
    out, state = [], {(EMPTY, EMPTY): (0, "")}
    for symbol in symbols.tolist():
        if symbol >= 0:
            state = product(state, matrices[symbol])
            continue
        end = product(state, INSERTS)
        cost, edits = better(end.get((EMPTY, EMPTY)), end.get((EMPTY, ASSISTANT)))
        out.append((cost, "".join(parts(edits))))
        state = {(EMPTY, EMPTY): (0, "")}
    return out


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = cheapest_repairs(batch["letters"].to_pylist()) if len(batch) else []
        yield pa.RecordBatch.from_arrays([batch["letters"], pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())],
                                         ["letters", "cost", "audit"])


def _repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each repaired log.  Its edits come first, then its rows in order, over any number of batches."""
    log, edits, at, state, digest, used, done = None, "", 0, EMPTY, None, 0, []

    def write(role: str, text: str) -> None:
        nonlocal used, state
        digest.update((("\n" if used else "") + f"{role}:{text}").encode())
        used, state = used + 1, AFTER[role[0]][state]

    def added(state: int) -> str:
        return "assistant" if state == USER else "user"

    def insert_up_to_row() -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            write(added(state), "")
            at += 1

    def finish() -> None:
        if digest:
            insert_up_to_row()
            done.append((log, digest.hexdigest()))

    def rows(kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])

    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for key, place, role, text, audit in zip(*[batch[c].to_pylist() for c in ("conv_id", "place", "role", "text", "audit")]):
            if place < 0:
                finish()
                log, edits, at, state, digest, used = key, audit, 0, EMPTY, hashlib.sha256(), 0
                continue
            insert_up_to_row()
            edit = edits[at]
            at += 1
            if edit != "D":
                write(role if edit == "K" else added(state), text)
        yield rows(kind)
        done.clear()
    finish()
    if done:
        yield rows(kind)


SPACES = " \t\n\x0b\x0c\r"


def _count(letters: str, fault: str):
    """Rows with this fault in a log given as letters."""
    mine = "".join(letter for i, letter in enumerate(LETTERS) if FAULTS[i % 4] == fault)
    return (F.length(letters) - F.length(F.translate(letters, mine, ""))).cast("long").alias(fault)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: faults, the cheapest repair and the SHA-256 of the repaired log.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored.  Nulls in
    role and text count as one space, and rows without conv_id are a log of their own.
    A log is read by turn, nulls first, then by role and text.  ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours whose roles do not follow each other, and
    ``audit`` has one letter per edit (see the module).

    Rows are sorted over all tasks by ranges, so a long log is split; only its letters
    come together, one byte a row.  The hash must see a log from start to end: one
    task reads its rows one by one and keeps none of them.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "conversation-repair")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "tie"]
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.select("conv_id", "turn", text("role"), text("text")).withColumn("tie", F.monotonically_increasing_id()) \
        .repartitionByRange(tasks, *order).sortWithinPartitions(*order) \
        .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")).write.parquet(f"{folder}/rows")
    placed = spark.read.parquet(f"{folder}/rows")

    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(F.col("blank"), 1).when(F.col("is_first").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    initial = F.lit(len(INITIALS) + 1)
    for i, letter in enumerate(INITIALS, 1):
        initial = F.when(F.startswith("role", F.lit(letter)), i).otherwise(initial)
    letter = F.substring(F.lit(LETTERS), F.col("initial") * 4 - 3 + fault, F.lit(1))
    in_order = lambda key, value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value]), "")
    logs = placed.select("conv_id", "place", initial.alias("initial"), (ending == "").alias("blank"), (~ending.isin(".", "!", "?")).alias("truncated")) \
        .join(first, "place", "left").select("conv_id", "place", letter.alias("letter"), F.shiftright("place", 33).alias("slice")) \
        .groupBy("conv_id", "slice").agg(in_order("place", "letter").alias("run")) \
        .groupBy("conv_id").agg(in_order("slice", "run").alias("letters"))
    logs.write.parquet(f"{folder}/logs")
    logs = spark.read.parquet(f"{folder}/logs")

    repairs = logs.select("letters").distinct().mapInArrow(_repair_batches, "letters string, cost long, audit string")
    initials = F.translate("letters", LETTERS, "".join(i * 4 for i in INITIALS + "-"))
    fitting = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    logs.join(repairs, "letters").select(
        "conv_id", _count("letters", "blank"), _count("letters", "duplicate"), _count("letters", "truncated"),
        (F.length("letters") - 1 - fitting).cast("long").alias("illegal"), "cost", "audit").write.parquet(f"{folder}/repairs")
    repaired = spark.read.parquet(f"{folder}/repairs")

    nothing = F.lit(None).cast("string")
    heads = repaired.select("conv_id", F.lit(-1).cast("long").alias("place"), nothing.alias("role"), nothing.alias("text"), "audit")
    hashes = heads.unionByName(placed.select("conv_id", "place", "role", "text", nothing.alias("audit"))) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place") \
        .mapInArrow(_repaired_rows, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    turns = placed.select("conv_id", "turn").distinct().groupBy("conv_id").agg(gaps)
    return join_on_keys(join_on_keys(turns, repaired, ["conv_id"]), hashes, ["conv_id"]) \
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
