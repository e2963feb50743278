"""Keep or drop documents by rules that vote, weighed by how reliable each proves to be.

Every rule votes good or bad, or abstains.  No rule decides alone: expectation
maximisation over the counts of all vote patterns estimates how often each
rule is right for good and for bad documents, and a document's probability of
being good follows from its votes.  Only built-in column functions run on the
documents; the patterns, at most 3 to the power of the number of rules, are
fitted on the Spark driver.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.runtime import run_folder

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = string.punctuation
CAPITALS = string.ascii_uppercase


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def look(w: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                            lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))
        return _with(grams, lambda g: F.when(F.size(F.array_distinct(g["h"])) == F.size(g), 0)
                     .otherwise(_with(F.sort_array(g), repeats)))

    def repeats(s: Column) -> Column:
        at = F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"]))["i"]
        return _with(at, lambda p: F.size(F.array_distinct(F.concat(p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(_with(words, look)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """The documents' rows with the counts that the rules look at, added as a struct ``m``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)

    def counts(w: Column) -> Column:
        joined = F.array_join(w, "")
        return F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(joined).cast("long").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _repeated_words(w).alias("n_repeat_words"),
            (F.length(joined) - F.length(F.translate(joined, MARKS, ""))).cast("long").alias("n_marks"),
            (F.length(joined) - F.length(F.translate(joined, CAPITALS, ""))).cast("long").alias("n_capitals"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"))

    by_line = _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                              (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.withColumn("m", F.struct(_with(words, counts).alias("w"), by_line.alias("l"))) \
        .withColumn("m", F.struct("m.w.*", "m.l.*"))


def rules(m: Column) -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    def vote(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)

    words = F.greatest(m["n_words"], F.lit(1))
    chars = F.greatest(m["word_chars"], F.lit(1))
    mean = m["word_chars"] / words
    return {
        "length": F.when(m["n_words"] >= 80, 1).when(m["n_words"] < 50, -1).otherwise(0),
        "word_length": F.when(mean.between(3, 9), 1).when((mean < 2) | (mean > 12), -1).otherwise(0),
        "symbols": vote(m["n_symbols"] / words, 0.01, 0.05),
        "marks": vote(m["n_marks"] / chars, 0.1, 0.15),
        "capitals": vote(m["n_capitals"] / chars, 0.1, 0.4),
        "sameness": vote(1 - m["n_distinct"] / words, 0.7, 0.85),
        "repeats": vote(m["n_repeat_words"] / words, 0.15, 0.4),
        "lines": vote(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.1, 0.3),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of a good document, and per rule the log-odds that each vote adds.

    ``patterns`` are vote tuples with their numbers of documents.  The fit
    starts from the belief that one vote for bad outweighs many for good,
    since each kind of poor text offends against few rules only.  Counts are
    smoothed, so a vote that never occurs adds nothing extreme.
    """
    size = len(patterns[0][0]) if patterns else 0
    prior, weights = math.log(4), [{1: math.log(1.2), 0: 0.0, -1: -math.log(40)} for _ in range(size)]
    for _ in range(rounds):
        good, bad = 1.0, 1.0
        seen = [{v: [2.0 if v == 1 else 1.0, 2.0 if v == -1 else 1.0] for v in (1, 0, -1)} for _ in range(size)]
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(w[v] for w, v in zip(weights, votes))))))
            good, bad = good + n * p, bad + n * (1 - p)
            for s, v in zip(seen, votes):
                s[v][0] += n * p
                s[v][1] += n * (1 - p)
        new = math.log(good / bad)
        weights = [{v: math.log(g / (good + 3) / (b / (bad + 3))) for v, (g, b) in s.items()} for s in seen]
        if abs(new - prior) < 1e-9:
            break
        prior = new
    return prior, weights


def rate_documents(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, the measured counts and ``quality``, the probability that a document is good.

    The counts are stored once in the shared folder, then fitted and rated
    from there.  Null text counts as empty; repeated rows are rated each; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    stored = run_folder(spark, "quality")
    measure(docs.select(id_column, "text")).select(id_column, "m.*").write.parquet(stored)
    measured = spark.read.parquet(stored)
    row = F.struct(*[c for c in measured.columns if c != id_column])
    votes = measured.select("*", *[v.alias(f"_{name}") for name, v in rules(row).items()])
    names = [c for c in votes.columns if c.startswith("_")]
    patterns = [(tuple(r[:-1]), r[-1]) for r in votes.groupBy(*names).count().collect()]
    prior, weights = fit_votes(patterns)
    odds = F.lit(prior)
    for name, w in zip(names, weights):
        odds = odds + F.when(F.col(name) == 1, w[1]).when(F.col(name) == -1, w[-1]).otherwise(w[0])
    return votes.withColumn("quality", 1 / (1 + F.exp(-odds))).drop(*names)


def base_failed(min_words: int = 50, max_repeated: int = 50) -> Column:
    """Too short, or too many of its words (in percent) repeated: fails whatever the votes say."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
