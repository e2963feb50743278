"""Ordered sequences per key without gathering a key into one task.

A vehicle may hold a large share of all pings (unprovisioned trackers share
one id).  A window partitioned by vehicle alone would put all of its pings
in one task, so these operators split each key's sequence into buckets of
the first order column (for pings: ``bucket_width`` ticks).  Rows are
hash-partitioned on ``(key, bucket)``, each bucket is processed on its own,
and a small table with every bucket's first and last element joins the runs
back together in bucket order.  A hot key is spread over as many tasks as
it has buckets; no sampling pass is needed.  Identical rows (repeated
pings) are first collapsed into counts with map-side combining, so even a
single repeated row holding a large share of the data is never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import run_folder

_BUCKET = "__bucket"
_COPIES = "__copies"
# Default bucket width along the first order column (ticks are seconds).
DEFAULT_BUCKET_WIDTH = 600


def _slices(df: DataFrame, slices: int | None) -> int:
    return slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucketed(df: DataFrame, order: list[str], width: float | None) -> DataFrame:
    if width:
        return df.withColumn(_BUCKET, F.floor(F.col(order[0]) / F.lit(width)).cast("long"))
    return df.withColumn(_BUCKET, F.lit(0).cast("long"))


def _counted(df: DataFrame, key: str, order: list[str], carry: list[str],
             width: float | None) -> DataFrame:
    # Identical rows collapse to one row with a copy count.  The count is a
    # partial aggregate, so copies are combined in every map task before
    # anything is shuffled, however many there are.  Buckets follow from the
    # order, so they are added after the shuffle.
    counted = df.groupBy(*dict.fromkeys([key] + order + carry)).agg(F.count(F.lit(1)).alias(_COPIES))
    return _bucketed(counted, order, width)


def consecutive_pairs(df: DataFrame, key: str, order: list[str], carry: list[str],
                      bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each element paired with the next one of the same key.

    Rows of a key are sorted by ``order`` (ascending, nulls last); n rows
    give n - 1 pairs and a lone row none.  Returns ``key, prev, next`` where
    ``prev`` and ``next`` are structs of the ``carry`` columns.  The first
    ``order`` column must be numeric when ``bucket_width`` is set.

    Identical rows are counted first: distinct rows are paired over the
    window, and a row seen c times adds c - 1 pairs with itself.  Every part of
    the result carries the counts, so all parts read the same shuffled rows and
    ``df`` is computed once.
    """
    sort = [F.col(c).asc_nulls_last() for c in order]
    inside = Window.partitionBy(key, _BUCKET).orderBy(*sort)
    # A struct inside lag() would be built before the shuffle, which then carries each value twice.
    before = F.struct(*[F.lag(c).over(inside).alias(c) for c in carry])
    windowed = _counted(df, key, order, carry, bucket_width).select(
        key, _BUCKET, _COPIES, F.struct(*carry).alias("next"),
        F.when(F.lag(F.lit(1)).over(inside).isNotNull(), before).alias("prev"),
        F.lead(F.lit(1)).over(inside).isNull().alias("__is_last"))
    within = windowed.where(F.col("prev").isNotNull()).select(key, "prev", "next", _COPIES)
    # First and last element of every (key, bucket) run; the window output
    # is already clustered by (key, bucket), so this adds no shuffle.
    ends = (windowed.where(F.col("prev").isNull() | F.col("__is_last"))
            .groupBy(key, _BUCKET)
            .agg(F.first(F.when(F.col("prev").isNull(), F.struct("next", _COPIES)), ignorenulls=True).alias("first"),
                 F.first(F.when(F.col("__is_last"), F.col("next")), ignorenulls=True).alias("last")))
    runs = Window.partitionBy(key).orderBy(F.col(_BUCKET).asc_nulls_last())
    across = ends.select(key, F.lag("last").over(runs).alias("prev"), "first.next", f"first.{_COPIES}")
    # The first copy of a row follows the row before it, every other one its twin.
    copy = F.explode(F.sequence(F.lit(1), F.col(_COPIES))).alias("__copy")
    return (within.unionByName(across).select(key, "prev", "next", copy)
            .select(key, F.when(F.col("__copy") == 1, F.col("prev")).otherwise(F.col("next")).alias("prev"), "next")
            .where(F.col("prev").isNotNull()))


def sorted_lists(df: DataFrame, key: str, order: list[str], items: list[str], name: str,
                 bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per key with all its ``items`` structs sorted by ``order``
    (a prefix of ``items``), repeats kept.

    Identical rows are counted first; each bucket sorts its distinct items
    and expands the copies, and the per-key merge only concatenates the
    runs in bucket order.
    """
    item = F.struct(*[F.col(c) for c in items])
    runs = (_counted(df, key, order, items, bucket_width)
            .groupBy(key, _BUCKET)
            .agg(F.array_sort(F.collect_list(F.struct(item.alias("i"), F.col(_COPIES).alias("c"))))
                 .alias("__distinct"))
            .select(key, _BUCKET, F.flatten(F.transform(
                "__distinct", lambda e: F.array_repeat(e["i"], e["c"].cast("int")))).alias("run")))
    merged = runs.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(_BUCKET), F.col("run")))).alias("runs"))
    return merged.select(key, F.flatten(F.transform("runs", lambda r: r["run"])).alias(name))


_SLICE = "__slice"


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    slices: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in the total ``order``.

    A range shuffle sorts the rows into slices; each slice's row count gives
    its offset (a table with one row per slice), and a row's position is
    its slice's offset plus its place within the slice.  No single task sees
    more than one slice.  Rows equal in ``order`` get distinct positions in
    an arbitrary order among themselves; a unique row id is the last sort
    key, so even many equal rows spread over slices.
    """
    n = _slices(df, slices)
    order = list(order) + [F.col("__tie").asc()]
    ranged = (df.withColumn("__tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_SLICE, F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    # Stored once: a second range shuffle may sample other bounds, and sizes would not match slices.
    folder = run_folder(df.sparkSession, "positions")
    ranged.write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    sizes = ranged.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_SLICE, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = F.col("__mid") - F.shiftleft(F.col(_SLICE).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _SLICE)
            .withColumn(name, F.col("__off") + within + 1)
            .drop(_SLICE, "__mid", "__off", "__tie"))
