"""Encoding labelled text: label index, tokens, vocabulary and term counts.

Lines repeated whole (same ``line_id``) are folded into one row with a ``copies``
weight before any per-row work; every statistic multiplies by it, so repeats count
each time without tokenising a line twice. Results that list input rows expand
the weight again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.ordering import global_rank, running_totals
from lexiflow.session import bounded_rows

# CountVectorizer's default vocabulary size: the most frequent terms kept.
MAX_TERMS = 262_144

# Labels, by descending frequency, whose index is broadcast.
COMMON_LABELS = 10_000

TOKENS = "tokens"
TEXT_VEC = "textVec"
COPIES = "copies"


def tokenizer(input_col: str = "text", output_col: str = TOKENS) -> Tokenizer:
    """Lower-case, then split at every single white-space character (Java split rules)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def tokenize(labelled: DataFrame, text_col: str = "text", key: str = "line_id") -> DataFrame:
    """``line_id, position, token``: one row per token of each row, repeats kept."""
    tokens = tokenizer(text_col).transform(labelled.select(key, text_col))
    return tokens.select(key, F.posexplode(TOKENS).alias("position", "token"))


def fold_copies(labelled: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per distinct line with ``copies``, the number of times it was delivered."""
    return labelled.groupBy(*labelled.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop the weight."""
    return df.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col(COPIES).cast("int")))).drop(
        "__copy", COPIES
    )


def row_term_counts(folded: DataFrame, text_col: str = "text", key: str = "line_id") -> DataFrame:
    """``key, copies, term, count``: how often each token occurs in each distinct line."""
    tokens = tokenizer(text_col).transform(folded.select(key, COPIES, text_col))
    exploded = tokens.select(key, COPIES, F.explode(TOKENS).alias("term"))
    return exploded.groupBy(key, COPIES, "term").agg(F.count(F.lit(1)).alias("count"))


def term_statistics(term_counts: DataFrame) -> DataFrame:
    """``term, total, rows``: occurrences and rows holding each term, copies counted."""
    return term_counts.groupBy("term").agg(
        F.sum(F.col("count") * F.col(COPIES)).cast("long").alias("total"),
        F.sum(COPIES).cast("long").alias("rows"),
    )


def term_totals(folded: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """``by..., term, total``: occurrences of each term in distinct lines, copies counted.

    Tokens are summed where they are made, so no table of term counts by line is shuffled.
    """
    tokens = tokenizer(text_col).transform(folded.select(*by, COPIES, text_col))
    terms = tokens.select(*by, COPIES, F.explode(TOKENS).alias("term"))
    return terms.groupBy(*by, "term").agg(F.sum(COPIES).cast("long").alias("total"))


def cap_vocabulary(stats: DataFrame, max_terms: int = MAX_TERMS, distinct_terms: int | None = None) -> DataFrame:
    """Keep the ``max_terms`` terms with the largest total; ties at the cut by term.

    The cut is found on the histogram of totals (one row per distinct total), and
    only the terms tied at the cut are ranked, by a distributed rank.
    ``distinct_terms``, when the caller has counted ``stats``, saves the check.
    """
    if distinct_terms is not None and distinct_terms <= max_terms:
        return stats
    if distinct_terms is None and bounded_rows(stats, max_terms):
        return stats
    hist = stats.groupBy("total").agg(F.count(F.lit(1)).alias("terms"))
    cum = running_totals(hist, [F.desc("total")], ["terms"])
    cut = (
        cum.filter(F.col("terms_cum") >= max_terms)
        .orderBy(F.desc("total"))
        .select("total", (F.col("terms_cum") - F.col("terms")).alias("above"))
        .first()
    )
    threshold, above = cut["total"], cut["above"]
    tied = global_rank(stats.filter(F.col("total") == threshold), [F.asc("term")], name="__tie")
    kept_ties = tied.filter(F.col("__tie") <= max_terms - above).drop("__tie")
    return stats.filter(F.col("total") > threshold).unionByName(kept_ties)


def term_vocabulary(labelled: DataFrame, max_terms: int = MAX_TERMS, text_col: str = "text") -> DataFrame:
    """``term, total, rows`` of every token of ``labelled`` (capped at ``max_terms``)."""
    return cap_vocabulary(term_statistics(row_term_counts(fold_copies(labelled), text_col)), max_terms)


def label_index(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, rows, indexedLabel``: 0 for the most frequent label, then 1, 2, ...

    Labels of equal count are numbered by label. The labels are ranked by a
    distributed rank, so any number of distinct labels is fine.
    """
    counts = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_rank(counts, [F.desc("rows"), F.asc(label_col)], name="__rank")
    return ranked.select(
        label_col, "rows", (F.col("__rank") - 1).cast("double").alias("indexedLabel")
    )


def attach_label_index(df: DataFrame, index: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``indexedLabel`` by label.

    The commonest labels, a fixed number, hold most rows and are broadcast; only rows
    with a rarer label are joined by a shuffle, so no label is a hot key.
    """
    small = index.select(label_col, "indexedLabel")
    common = df.join(F.broadcast(small.filter(F.col("indexedLabel") < COMMON_LABELS)), label_col, "left")
    rare = common.filter(F.col("indexedLabel").isNull()).drop("indexedLabel")
    tail = small.filter(F.col("indexedLabel") >= COMMON_LABELS)
    return common.filter(F.col("indexedLabel").isNotNull()).unionByName(rare.join(tail, label_col, "left"))


@dataclass
class Encoder:
    """The fitted encoder: tokenizer plus vocabulary, as a ``PipelineModel``."""

    model: PipelineModel
    vocab_size: int

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    @property
    def vocabulary(self) -> list[str]:
        """The terms in vector order (read from the JVM model; for inspection)."""
        return list(self.model.stages[-1].vocabulary)


def fit_encoder(vocab: DataFrame, text_col: str = "text", vocab_size: int | None = None) -> Encoder:
    """Build the encoder from a vocabulary table (one row per term).

    The vectorizer is fitted inside the JVM on one single-token row per term: every
    term then counts once and is kept, so its vocabulary is exactly this table. The
    vector position of a term is arbitrary; compare vectors by term, never by index.
    """
    size = vocab_size if vocab_size is not None else vocab.count()
    rows = vocab.select(F.array(F.col("term")).alias(TOKENS))
    vectorizer = CountVectorizer(
        inputCol=TOKENS, outputCol=TEXT_VEC, vocabSize=max(1, size), minDF=1.0, minTF=1.0
    ).fit(rows)
    model = PipelineModel(stages=[tokenizer(text_col), vectorizer])
    return Encoder(model, size)


def vocabulary_terms(vocab: DataFrame) -> DataFrame:
    """The ``term`` column of a vocabulary, broadcast, as a vocabulary is capped."""
    return F.broadcast(vocab.select("term"))


def in_vocabulary(term_counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Keep only the term counts whose term is in the vocabulary."""
    return term_counts.join(vocabulary_terms(vocab), "term", "left_semi")
