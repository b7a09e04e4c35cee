"""The operators applied to the tables of a data folder, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import chat, conversations, decontamination, fingerprints, language, minhash, packing, personal_data, phrases, text, token_counts, toxicity, urls, vectors
from lexiflow.session import freeze, table_path

#: Verdicts that hold whatever a host's reputation.
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Texts with more tokens are marked as over the limit.
TOKEN_LIMIT = 2048
WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """A fold number that depends on ``doc_id`` alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url parts and verdict; quality labels given under a page's id are its outcomes."""
    outcomes = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return urls.judge_urls(_table(spark, data_dir, "pages"), outcomes, URL_RULES)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), text.tokenizer_json(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in windows, one row per piece, without the ids themselves."""
    return packing.pack(_table(spark, data_dir, "documents"), text.tokenizer_json(BYTE_TOKENIZER), keep_ids=False)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of all embeddings with a cosine of 0.95 or more."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), 0.95)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the fifth of them marked ``held_out``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.fit(docs, _table(spark, data_dir, "labels").filter(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85 percent of their three-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85, bands=16)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places; clean documents have no row."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and a digest of the well-formed spans, and the list of all."""
    marked = personal_data.mark(_table(spark, data_dir, "documents").select("doc_id", "text"), personal_data.train())
    strict = F.filter("personal_data", lambda s: s.strict)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    of = lambda kind: F.size(F.filter(strict, lambda s: s.kind == kind))
    counts = [of(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return marked.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that has not seen the quarter of them marked ``held_out``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs.filter(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def chat_digests(messages: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: digests of their turns and of the text under the loss mask."""
    chats = chat.format_chats(messages)
    turns = chat.parse(F.col("formatted"))
    loss = chat.text_under(F.col("formatted"), F.col("loss_spans"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two and three words that belong together most, for each language of the documents."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def edit_likeness(edits: DataFrame) -> DataFrame:
    """How alike documents are to edited versions of themselves and to their neighbours, by fingerprint.

    ``edits(doc_id, text, fingerprint, edited, next_fingerprint)`` holds the fingerprints that are known already.
    """
    found = edits.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def conversation_repairs(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``ids(conv_id)``, from what is left of it in ``messages``.

    A conversation of which nothing is left has no faults and needs no repair.
    """
    rows = freeze(conversations.numbered(messages))
    found = ids.distinct().join(conversations.structure(rows), "conv_id", "left").join(conversations.audits(conversations.repair(rows)), "conv_id", "left")
    numbers = ["gaps", *conversations.FAULTS, "illegal", "cost"]
    return found.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select("conv_id", *numbers, "audit", "repaired_sha256")
