"""Turn a table of documents into packed training sequences, stage by stage.

Every stage is a function of (spark, documents, tables folder).  Its result is
stored as Parquet below spark.checkpoint.dir and read again as the next one's
documents.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.decontamination import find_leaks
from urbanpulse.llm.near_copies import link_near_copies
from urbanpulse.llm.packing import pack_documents
from urbanpulse.llm.quality import base_failed, rate_documents
from urbanpulse.llm.secret_scan import scan_secrets
from urbanpulse.runtime import run_folder, store, table


def _only(docs: DataFrame, keys: DataFrame, once: bool = False) -> DataFrame:
    """The documents whose row key is listed; with ``once``, one of the rows equal in doc_id and text."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    kept = rows.join(keys.select("key").distinct(), "key", "left_semi")
    return (kept.dropDuplicates(["key"]) if once else kept).select("row.*")


def _apart(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in ``row``, where no result of an operator can replace them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _together(parts: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, ``changed`` ones if they exist."""
    own = {"text": F.col("text")} | changed
    return parts.select(*[own.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or that the quality rules vote out."""
    rated = rate_documents(docs.select(F.xxhash64("doc_id", "text").alias("key"), "text"), "key")
    return _only(docs, rated.where(~base_failed() & (F.col("quality") >= 0.5)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and one of repeated rows."""
    first = link_near_copies(docs).groupBy("group", F.col("n_shingles") == 0) \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    return _only(docs, first, once=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _together(find_leaks(_apart(docs), table(spark, tables, "benchmark")).where(F.size("leaks") == 0), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the text by a note of their kind; n_chars, if there, follows the new text."""
    changed = {"text": F.col("redacted")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("secrets") > 0, F.length("redacted").cast("long")).otherwise(F.col("row.n_chars"))
    return _together(scan_secrets(_apart(docs)), docs, **changed)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document in training sequences, for a model that reads UTF-8 bytes."""
    return pack_documents(docs.select("doc_id", (F.octet_length("text") + 1).alias("length")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs, folder = table(spark, tables, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
