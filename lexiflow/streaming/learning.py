"""A spam model that stays up to date while labelled lines arrive.

Naive Bayes needs only sums: rows per class, and occurrences per class and term. Each
batch adds its own lines to the sums of the batch before and saves the model that follows
from them, so no line is read twice and the result is that of a training on all lines at
once, whatever their order and division into batches. Lines that were delivered before
are recognised by the stream's own state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.classify import bayes, encoding
from lexiflow.sources.labelled import labelled_text_scan, malformed_lines
from lexiflow.sources.versions import read_newest, replace_table
from lexiflow.streaming.sinks import EpochFolderSink

#: Occurrences of a term by class; the row without a term counts lines instead.
SUMS = T.StructType([T.StructField("term", T.StringType()), *(T.StructField(c, T.LongType()) for c in ("ham", "spam", "other"))])
COEFFICIENTS = T.StructType([T.StructField(bayes.LABEL, T.DoubleType()), T.StructField("term", T.StringType()),
                             T.StructField("log_prior", T.DoubleType()), T.StructField("log_prob", T.DoubleType())])


def class_sums(labelled: DataFrame, classes: Sequence[str] = ("ham", "spam")) -> DataFrame:
    """``SUMS`` of the rows ``labelled(label, text)``; labels besides the two ``classes`` count as other."""
    kind = F.when(F.col("label") == classes[0], "ham").when(F.col("label") == classes[1], "spam").otherwise("other")
    tokens = encoding.tokenizer().transform(labelled.select(kind.alias("kind"), "text"))
    # A null among the tokens stands for the line itself.
    terms = tokens.select("kind", F.explode(F.concat(encoding.TOKENS, F.array(F.lit(None).cast("string")))).alias("term"))
    return terms.groupBy("term").agg(*[F.count(F.when(F.col("kind") == c, 1)).alias(c) for c in SUMS.names[1:]])


def coefficients_from_sums(sums: DataFrame, smoothing: float = 1.0, max_terms: int = encoding.MAX_TERMS) -> DataFrame:
    """``indexedLabel, term, log_prior, log_prob`` that follow from ``SUMS``; ham is class 0 and spam class 1."""
    terms = sums.filter("term IS NOT NULL").withColumn("total", F.col("ham") + F.col("spam") + F.col("other"))
    distinct_terms = terms.count()
    vocabulary = encoding.cap_vocabulary(terms, max_terms, distinct_terms)
    by_class = F.explode(F.array(*[F.struct(F.lit(float(i)).alias(bayes.LABEL), F.col(c).cast("double").alias("n")) for i, c in enumerate(("ham", "spam"))]))
    rows = sums.filter("term IS NULL").select(by_class.alias("c")).select("c.*")
    counts = vocabulary.select("term", by_class.alias("c")).select(f"c.{bayes.LABEL}", "term", F.col("c.n").alias("T"))
    return bayes.coefficients(rows, counts, vocabulary, min(distinct_terms, max_terms), smoothing)


class SpamModelSink:
    """A ``foreachBatch`` function that learns each batch of ``(line_id, value)`` lines and saves the model.

    ``path`` gets three tables: ``sums`` and ``malformed`` lines, each with a folder for every
    batch, which a retried batch writes again, and ``model``, whose readers always find the
    newest complete version. Lines must not repeat; see ``new_lines``.
    """

    def __init__(self, path: str, smoothing: float = 1.0, max_terms: int = encoding.MAX_TERMS):
        self.path, self.smoothing, self.max_terms = path.rstrip("/"), smoothing, max_terms
        self.sums = EpochFolderSink(f"{self.path}/sums", self._added)
        self.malformed = EpochFolderSink(f"{self.path}/malformed", lambda lines, _: malformed_lines(lines))

    def _sums_of(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        return spark.read.schema(SUMS).parquet(f"{self.path}/sums/epoch={epoch_id}")

    def _added(self, lines: DataFrame, epoch_id: int) -> DataFrame:
        new = class_sums(labelled_text_scan(lines))
        if epoch_id == 0:
            return new
        both = new.unionByName(self._sums_of(lines.sparkSession, epoch_id - 1))
        return both.groupBy("term").agg(*[F.sum(c).alias(c) for c in SUMS.names[1:]])

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        lines = lines.persist()  # read for both tables
        try:
            self.malformed(lines, epoch_id)
            self.sums(lines, epoch_id)
        finally:
            lines.unpersist()
        sums = self._sums_of(lines.sparkSession, epoch_id)
        replace_table(coefficients_from_sums(sums, self.smoothing, self.max_terms), f"{self.path}/model", COEFFICIENTS)


def new_lines(lines: DataFrame) -> DataFrame:
    """The stream ``lines(line_id, value)`` without lines that came before, however long ago.

    The state holds one id for each line ever received, spread over the cluster.
    """
    return lines.select("line_id", "value").dropDuplicates(["line_id"])


def saved_model(spark: SparkSession, path: str) -> DataFrame:
    """The coefficients that a ``SpamModelSink`` at ``path`` saved last; no rows before its first batch."""
    return read_newest(spark, f"{path.rstrip('/')}/model", COEFFICIENTS)
