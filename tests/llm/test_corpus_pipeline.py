"""The stages on documents whose ids are missing or shared. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytest.importorskip("tokenizers")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LARGE = (1 << 60) + 1


@pytest.fixture(scope="module")
def texts():
    words, chosen = [a + b for a in ("ka", "lo", "mi", "tre", "sun") for b in ("ra", "ne", "vo", "pit", "sel", "du")], random.Random(8)
    return [" ".join(chosen.choices(words, k=60)) for _ in range(8)]


@pytest.fixture
def data_dir(spark, texts, scratch):
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def table(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "made up", len(t)) for i, t in rows], COLUMNS)


def kept(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_missing_and_shared_ids_neither_lose_nor_repeat_documents(spark, texts, data_dir):
    a, b, c, d, e, f, g, item = texts
    rows = [(LARGE, a), (LARGE, a), (2, a), (3, b), (3, c), (None, d), (None, d), (None, e), (None, b), (5, f), (5, f"{f} {item}"), (None, item), (None, "12 !"), (6, g)]
    docs = corpus_pipeline.known_language(spark, table(spark, rows), data_dir)
    assert kept(docs) == sorted((r for r in rows if r[1] != "12 !"), key=str) and docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    docs = corpus_pipeline.distinct_texts(spark, docs, data_dir)
    distinct = [(2, a), (3, b), (3, c), (None, d), (None, e), (5, f), (5, f"{f} {item}"), (None, item), (6, g)]
    assert kept(docs) == sorted(distinct, key=str)
    docs = corpus_pipeline.unseen_benchmarks(spark, docs, data_dir)
    assert kept(docs) == sorted((r for r in distinct if item not in r[1]), key=str)


def test_packing_keeps_ids_beside_missing_ones(spark, texts, data_dir):
    rows = [(LARGE, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[3]), (3, texts[4])]
    pieces = corpus_pipeline.packed(spark, table(spark, rows).coalesce(1), data_dir)
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.sum(F.when(F.col("start") == 0, F.col("doc_tokens"))).alias("tokens"), F.sum((F.col("start") == 0).cast("int")).alias("docs"))
    got = {r.doc_id: r for r in whole.collect()}
    assert {i: r.docs for i, r in got.items()} == {LARGE: 1, None: 2, 3: 2}
    assert all(r.n == r.tokens for r in got.values())


def test_unlabelled_documents_stay(spark, texts, data_dir):
    rows = [(1, texts[0]), (2, "дом"), (3, "12 !"), (4, ""), (None, texts[1])]
    assert kept(corpus_pipeline.known_language(spark, table(spark, rows, lang=None), data_dir)) == sorted([rows[0], rows[1], rows[4]], key=str)
