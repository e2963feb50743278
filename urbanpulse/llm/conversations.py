"""Keep only the longest log of each conversation, and write it in chat format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 256


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce(F.col("turn"), F.lit(-1)), F.coalesce(F.col("role"), F.lit("\0")), F.coalesce(F.col("text"), F.lit("\0")))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``part`` and with p1 and p2, two hashes of all turns up to this one.

    Hashes of turns are combined with xor, so the sums over parts of
    ``PART_TURNS`` turns are formed first and a long conversation is spread
    over many tasks.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).distinct() \
        .withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS)) \
        .withColumn("h1", _turn_hash(1)).withColumn("h2", _turn_hash(2))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2")) \
        .select(F.col("conv_id").alias("_c"), F.col("part").alias("_p"),
                F.coalesce(F.bit_xor("b1").over(before), F.lit(0)).alias("b1"), F.coalesce(F.bit_xor("b2").over(before), F.lit(0)).alias("b2"))
    upto = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("x1", F.bit_xor("h1").over(upto)).withColumn("x2", F.bit_xor("h2").over(upto)) \
        .join(parts, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("part") == F.col("_p"))) \
        .select("conv_id", "turn", "part", F.col("x1").bitwiseXOR(F.col("b1")).alias("p1"), F.col("x2").bitwiseXOR(F.col("b2")).alias("p2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of every conversation that is neither the beginning of a longer one nor a copy of one with a smaller id."""
    prefixes = prefix_hashes(turns).distinct()
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "p1", "p2")).alias("e")) \
        .select("conv_id", "e.*")
    ends = last.groupBy("turn", "p1", "p2").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), "p1", "p2") \
        .join(last.select(F.col("conv_id").alias("_c"), F.col("turn").alias("_t")), F.col("conv_id").eqNullSafe(F.col("_c"))) \
        .where("turn < _t").select("turn", "p1", "p2").distinct()
    return ends.join(inner, ["turn", "p1", "p2"], "left_anti").select("conv_id")


def escape_marks(text: Column) -> Column:
    """Put a backslash into every ``<|`` and ``|>``, so that no text can forge a mark.

    Marks that already hold backslashes get one more; taking one out restores the text.
    """
    for opening, closing in (("<", r"\|"), (r"\|", ">")):
        text = F.regexp_replace(text, rf"{opening}(\\*)(?={closing})", rf"{opening}\\$1")
    return text


def render_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations in chat format: conv_id, part, n_turns and text.

    A turn is written as ``<|role|>``, its text and ``<|end|>``, each on lines of
    their own; :func:`escape_marks` keeps marks inside them apart.  A row holds at most the turns of one ``part``, numbers 0 to
    ``PART_TURNS`` - 1 and so on, so no row grows without bound.  Repeated rows
    count once; turns that share a number stand in order of role and text; null
    role or text is written as empty; rows without conv_id are one conversation.
    """
    kept = maximal_conversations(turns).select(F.col("conv_id").alias("_k"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).distinct() \
        .join(kept, F.col("conv_id").eqNullSafe(F.col("_k")), "left_semi")
    part = F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS).alias("part")
    write = lambda t: F.concat(F.lit("<|"), escape_marks(F.coalesce(t["role"], F.lit(""))), F.lit("|>\n"), escape_marks(F.coalesce(t["text"], F.lit(""))), F.lit("\n<|end|>\n"))
    return rows.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t")) \
        .select("conv_id", "part", F.size("t").cast("long").alias("n_turns"), F.array_join(F.transform("t", write), "").alias("text"))
