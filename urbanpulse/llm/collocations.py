"""The strongest collocations of every language, by best-first growth of phrases.

The score of a phrase compares how often its parts stand together with how often
each stands at all.  Words and pairs are counted in one pass over the texts.  A
pair x y bounds everything that starts with it: no phrase x y z, and not x y itself,
scores more than f(x y) / f(x).  So pairs are grown into triples in the order of
that bound, many at a time, until no pair left could still reach a language's last place.
The scores of the pairs alone tell about where that is, so few pairs are grown at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.runtime import run_folder

LEAST = 10
KEPT = 2000
#: Pairs grown in one pass over the texts; tasks get their 64-bit hashes, 8 MB.
FRONTIER = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(docs: DataFrame) -> DataFrame:
    """``lang, w``: the words of each piece of text between punctuation marks or line ends."""
    pieces = F.explode(F.split(F.translate("text", UPPER, LOWER), r"[.,;:!?\x0A-\x0D]"))
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), pieces.alias("piece")) \
        .select("lang", F.trim("piece", F.lit(" \t")).alias("piece")).where("piece != ''") \
        .select("lang", F.split("piece", "[ \t]+").alias("w"))


def _score(a: Column, l: Column, r: Column) -> Column:
    """floor(1000000 * a * a / (l * r)), exact for counts up to 10^15."""
    wide = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * wide(a) * wide(a), wide(l) * wide(r))


def _after(steps: int) -> Column:
    """For each word the one ``steps`` later; shorter than the words by as much."""
    return F.slice("w", steps + 1, F.size("w"))


def _next_pairs(waiting: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` of the pairs, those with the highest bounds."""
    n = waiting.count()
    if n <= most:
        return waiting
    # Many pairs may share a bound: their hashes put them in order.
    place = F.col("bound") * (1 << 32) + F.pmod(F.xxhash64("lang", "x", "y"), F.lit(1 << 32))
    return waiting.where(place >= waiting.agg(F.percentile_approx(place, 1 - most / n, 100000)).first()[0])


def _triples(docs: DataFrame, frontier: DataFrame, least: int) -> DataFrame:
    """``lang, x, y, z, a`` of triples that begin or end with a pair of the frontier."""
    grown = lambda first, second, name: (F.broadcast(frontier.select(F.xxhash64("lang", "x", "y").alias(name)).distinct()), F.xxhash64("lang", first, second) == F.col(name), "left")
    return _words(docs).where(F.size("w") > 2).select("lang", F.inline(F.arrays_zip(F.col("w").alias("x"), _after(1).alias("y"), _after(2).alias("z")))) \
        .where("z is not null").join(*grown("x", "y", "begins")).join(*grown("y", "z", "ends")).where("begins is not null or ends is not null") \
        .groupBy("lang", "x", "y", "z").agg(F.count("*").alias("a")).where(F.col("a") >= least)


def rank_collocations(docs: DataFrame, least: int = LEAST, kept: int = KEPT, frontier: int = FRONTIER) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``kept`` strongest phrases of two or three words.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: no words); other columns
    are ignored and every row counts, repeated ones too.  A phrase has to occur ``least``
    times (``a``).  It is cut where floor(10^6 a^2 / (l r)) is least, ``l`` and ``r``
    being the counts of both sides, and the shorter first side wins ties.  A pair that
    stands in a triple at least half of the time is left out.  Equal scores are ordered
    by ``a`` descending, then by phrase.  ``n`` counts all words of the language.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # The last word of a piece has no next one: its row completes the count of the word.
    pairs = stored(_words(docs).select("lang", F.inline(F.arrays_zip(F.col("w").alias("x"), _after(1).alias("y"))))
                   .groupBy("lang", "x", "y").agg(F.count("*").alias("a")), "pairs")
    words = stored(pairs.groupBy("lang", "x").agg(F.sum("a").alias("f")), "words")
    frequent = words.where(F.col("f") >= least)
    first, last = frequent.withColumnRenamed("f", "fx"), frequent.select("lang", F.col("x").alias("y"), F.col("f").alias("fy"))
    pairs = stored(pairs.where((F.col("a") >= least) & F.col("y").isNotNull()).join(first, ["lang", "x"]).join(last, ["lang", "y"])
                   .select("lang", "x", "y", "a", "fx", "fy", _score(F.col("a"), F.col("fx"), F.col("fy")).alias("score"),
                           F.floor(F.lit(1000000) * F.col("a") / F.col("fx")).alias("bound")), "frequent")

    def last_places(phrases: DataFrame) -> DataFrame:
        return phrases.where(F.col("rank") == kept).select("lang", F.col("score").alias("lowest"))

    def reaching(left: DataFrame, last: DataFrame) -> DataFrame:
        """The pairs that could still reach the last place of their language or tie with it."""
        return left.join(last, "lang", "left").where("lowest is null or bound >= lowest").drop("lowest")

    ranked = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    # Triples take places too, and pairs lose theirs to them: this first last place is only near the true one.
    # It is stored so that its row per language goes to the pairs, not all pairs of a language to one task.
    by_score = Window.partitionBy("lang").orderBy(F.col("score").desc())
    waiting = reaching(pairs, stored(last_places(pairs.select("lang", "score", F.row_number().over(by_score).alias("rank"))), "places"))
    grown, triples, round_ = None, None, 0
    while True:
        chosen = stored(_next_pairs(waiting, frontier), f"grown-{round_}")
        new = stored(_triples(docs, chosen, least), f"triples-{round_}")
        grown = chosen if grown is None else grown.unionByName(chosen)
        # A triple can turn up in two passes, with the same count.
        triples = new if triples is None else triples.unionByName(new).distinct()

        side = lambda x, y: triples.select("lang", F.col(x).alias("x"), F.col(y).alias("y"), F.col("a").alias("longer"))
        covered = side("x", "y").unionByName(side("y", "z")).groupBy("lang", "x", "y").agg(F.max("longer").alias("longer"))
        alone = grown.join(covered, ["lang", "x", "y"], "left").where("longer is null or 100 * longer < 50 * a") \
            .select("lang", F.concat_ws(" ", "x", "y").alias("phrase"), "a", F.col("fx").alias("l"), F.col("fy").alias("r"), "score")
        begins = pairs.select("lang", "x", "y", F.col("a").alias("fxy"), "fx")
        ends = pairs.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("fyz"), F.col("fy").alias("fz"))
        cut = lambda k, l, r: F.struct(_score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
        longer = triples.join(begins, ["lang", "x", "y"]).join(ends, ["lang", "y", "z"]) \
            .withColumn("cut", F.least(cut(1, "fx", "fyz"), cut(2, "fxy", "fz"))) \
            .select("lang", F.concat_ws(" ", "x", "y", "z").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
        best = stored(alone.unionByName(longer).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= kept), f"best-{round_}")

        waiting = reaching(pairs.join(grown.select("lang", "x", "y"), ["lang", "x", "y"], "left_anti"), last_places(best))
        if waiting.isEmpty():
            break
        round_ += 1
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
