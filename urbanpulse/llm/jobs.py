"""The corpus operators as jobs over a folder of tables.

Each job takes (spark, tables) where ``tables`` holds documents, benchmark and
conversations as Parquet, works on every row and whole texts, and returns one
row per document (per part of a conversation, per packed piece).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.byte_spans import drop_repeated_bytes
from urbanpulse.llm.collocations import rank_collocations
from urbanpulse.llm.conversations import render_conversations
from urbanpulse.llm.decontamination import find_leaks
from urbanpulse.llm.metric_search import top_products
from urbanpulse.llm.near_copies import link_near_copies
from urbanpulse.llm.packing import pack_documents
from urbanpulse.llm.passages import drop_repeated_passages
from urbanpulse.llm.quality import base_failed, rate_documents
from urbanpulse.llm.secret_scan import scan_secrets, span_text
from urbanpulse.llm.token_counts import count_tokens
from urbanpulse.llm.token_files import read_token_files, write_token_files
from urbanpulse.runtime import run_folder, table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Store all documents as compressed token ids; where each one lies in the files, and its checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(table(spark, tables, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_near_copies(table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def chat_format(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation's longest log in chat format."""
    return render_conversations(table(spark, tables, "conversations"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents packed into sequences for a model that reads UTF-8 bytes, with one end mark each."""
    docs = table(spark, tables, "documents")
    return pack_documents(docs.select("doc_id", (F.octet_length("text") + 1).alias("length")))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 50-word passages that earlier documents have."""
    return drop_repeated_passages(table(spark, tables, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def piece_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Subword tokens of each document, and whether it exceeds a context of 4,096."""
    return count_tokens(table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("leaked_items"), ","), 256).alias("items_sha256"), (F.size("leaks") > 0).alias("contaminated"))


def quality_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth keeping by the votes of all quality rules."""
    return rate_documents(table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"),
        (~base_failed() & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds credentials."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_text("assign", "access", "hex"), 256).alias("base_sha256"), span_text().alias("spans"))


def byte_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occurred before."""
    return drop_repeated_bytes(table(spark, tables, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def closest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every 20th embedding, the 20 others with the largest inner product, in steps of 1/64."""
    vectors = table(spark, tables, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")
    return top_products(vectors.where(finite).select("vec_id", steps), F.col("vec_id") % 20 == 0)


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return rank_collocations(table(spark, tables, "documents"))
