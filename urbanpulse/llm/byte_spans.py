"""Remove byte strings that occurred before, anywhere in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.repeats import Units, without_repeats


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document;
    strings may overlap and never cross documents.  Returns doc_id, n_bytes,
    n_removed, n_spans (runs cut out) and ``kept``, the remaining bytes, which
    need not be valid UTF-8.  Null or short text loses nothing; a null doc_id
    counts as the largest; equal rows count as one document.
    """
    units = Units("bytes", length, max(1, (3 * length) // 8), within=True)
    return without_repeats(docs, units).select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept")
