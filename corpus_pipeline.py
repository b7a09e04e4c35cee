"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before has kept, with all their columns,
and is written before the next one reads it, so a lost executor costs one stage's
tasks at most. The last stage returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import decontamination, language, minhash, packing, personal_data, text
from lexiflow.session import table_path, work_root

#: The NO_IDS numbers from NO_ID on, the lowest there are, stand for missing ids while documents are packed.
NO_ID, NO_IDS = -(1 << 63), 1 << 16


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` by id and text, which tells documents apart that share an id or have none."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language is found; those without a letter go.

    If no text has a known ``lang``, there is no language to find and all with a letter stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs.select("text", F.struct("*").alias("row")), model)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows with the same id and text are one document, of which one row stays. Different
    texts under one id are documents of their own, as are texts without an id; these
    stay only if their group has no document with an id.
    """
    keyed = _keyed(docs)
    texts = keyed.select("doc_id", "row_key", "text")
    # Any number of rows can lack an id and have the same text; they are compared once.
    once = texts.filter("doc_id IS NOT NULL").union(texts.filter("doc_id IS NULL").distinct())
    groups = minhash.near_duplicates(once.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    ids = keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(smallest.alias("kept")).select("kept.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whatever others with the same id or none hold."""
    keyed = _keyed(docs)
    searched = keyed.select(F.col("row_key").alias("doc_id"), "text")
    hits = decontamination.find_items(searched, spark.read.parquet(table_path(data_dir, "benchmark")))
    return keyed.join(hits.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    marked = personal_data.mark(docs, personal_data.train())
    changed = marked.withColumn("text", personal_data.redacted(F.col("text"), F.col("personal_data")))
    return changed.withColumn("n_chars", F.when(F.size("personal_data") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in windows, one row per piece with its ids.

    Pieces of a document without an id have none either.
    """
    missing = F.lit(NO_ID) + F.xxhash64("text").bitwiseAND(NO_IDS - 1)
    pieces = packing.pack(docs.withColumn("doc_id", F.coalesce("doc_id", missing)), text.tokenizer_json("byte_bpe_50k.json"))
    return pieces.withColumn("doc_id", F.when(F.col("doc_id") >= NO_ID + NO_IDS, F.col("doc_id")))


STAGES = [
    ("language", known_language),
    ("near-duplicates", distinct_texts),
    ("decontamination", unseen_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the ``documents`` table; each stage's result stays in a folder of its own in the work area."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
