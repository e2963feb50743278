"""Remove long passages that an earlier document already has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.repeats import Units, without_repeats


def drop_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """Cut every run of at least ``words`` words that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space.  What counts
    is the input, not what is left of it, so the result depends on no order
    of work.  Returns doc_id, n_words, n_removed and ``text``, the kept words
    joined by single spaces.  Null or short text loses nothing; a null doc_id
    counts as the largest; equal rows count as one document.
    """
    units = Units("words", words, max(1, (2 * words) // 5 - 1), within=False)
    return without_repeats(docs, units).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.decode("kept", "UTF-8").alias("text"))
