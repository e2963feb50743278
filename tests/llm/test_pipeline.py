"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_words int, secrets string, leaks string, row string, key string"
OTHERS = (99, "mine", "mine too", "r", "k")


@pytest.fixture(scope="module")
def prose():
    rnd = random.Random(4)
    vocabulary = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    return lambda n=120: " ".join(" ".join(rnd.choice(vocabulary) for _ in range(10)) + "." for _ in range(n // 10))


def _kept(df, docs):
    """Ids of what a stage keeps; all its columns must have come through unchanged."""
    assert df.columns == docs.columns
    rows = df.collect()
    assert all(tuple(r)[2:] == OTHERS for r in rows)
    return sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, *OTHERS) for i, t in texts], SCHEMA).repartition(3)


def test_quality_rules_drop_short_and_repetitive_documents(spark, prose):
    docs = _frame(spark, [(i, prose()) for i in range(30)] + [(30, "too short"), (31, None), (32, "again and " * 60)])
    assert _kept(pipeline.keep_good_documents(spark, docs, ""), docs) == list(range(30))


def test_one_document_of_near_copies_stays(spark, prose):
    text, other = prose(), prose()
    docs = _frame(spark, [(5, text), (3, text + " end"), (3, text + " end"), (9, text.upper()), (4, other), (6, ""), (7, None)])
    assert _kept(pipeline.keep_one_of_near_copies(spark, docs, ""), docs) == [3, 4, 6, 7]


def test_benchmark_passages_go_and_secrets_are_redacted(spark, prose, scratch):
    item = prose(20)
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _frame(spark, [(1, prose()), (2, prose() + " " + item + " " + prose()), (3, None), (4, item[:20])])
    assert _kept(pipeline.drop_benchmark_leaks(spark, docs, scratch), docs) == [1, 3, 4]

    docs = _frame(spark, [(1, "password = hunter2hunter2 is set"), (2, "nothing here"), (3, None)])
    clean = pipeline.redact_secrets(spark, docs, "")
    assert _kept(clean, docs) == [1, 2, 3]
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "hunter2" not in texts[1] and texts[1].endswith(" is set") and texts[2] == "nothing here" and texts[3] is None
    counted = pipeline.redact_secrets(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "").where("doc_id < 3").collect()
    assert all(r.n_chars == len(r.text) for r in counted)


def test_every_document_is_packed(spark, prose):
    docs = _frame(spark, [(i, prose(10 * (i % 9 + 1))) for i in range(40)] + [(40, ""), (41, None)])
    assert {r.doc_id for r in pipeline.pack_sequences(spark, docs, "").select("doc_id").distinct().collect()} >= set(range(40))
