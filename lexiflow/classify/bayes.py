"""Multinomial Naive Bayes with additive smoothing ``a``.

With ``n_c`` rows of class ``c`` among ``N``, ``T_ct`` the count of term ``t`` in
class ``c``, ``T_c`` their sum, ``V`` the vocabulary size and ``K`` classes::

    log_prior_c = ln((n_c + a) / (N + K a))
    log_prob_ct = ln((T_ct + a) / (T_c + V a))
    raw_c       = log_prior_c + sum_t x_t log_prob_ct

The coefficient table is computed here as DataFrame aggregations (one row per
class and vocabulary term); ``fit_classifier`` trains MLlib's ``NaiveBayes`` on the
same rows for scoring, and the two agree. With ``a = 0`` a term unseen in a class
has ``log_prob = -inf``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.classify.encoding import COPIES, TEXT_VEC

LABEL = "indexedLabel"


def safe_log(x: Column) -> Column:
    """Natural log with ``ln(0) = -inf`` (Spark's ``log`` gives null there)."""
    return F.when(x > 0, F.log(x)).otherwise(F.lit(float("-inf")))


def class_column(label: Column, class_labels: Sequence[str]) -> Column:
    """The class index (0.0, 1.0, ...) of ``label`` in ``class_labels``, null for others."""
    out = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(class_labels))):
        out = F.when(label == F.lit(name), F.lit(float(i))).otherwise(out)
    return out


def class_statistics(rows: DataFrame, term_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row and term totals per class.

    ``rows``: ``line_id, indexedLabel, copies``; ``term_counts``: ``line_id, term, count``.
    Returns ``(indexedLabel, n)`` and ``(indexedLabel, term, T)``, copies counted.
    """
    class_rows = rows.groupBy(LABEL).agg(F.sum(COPIES).cast("double").alias("n"))
    weighted = term_counts.select("line_id", "term", "count").join(
        rows.select("line_id", LABEL, COPIES), "line_id"
    )
    class_terms = weighted.groupBy(LABEL, "term").agg(
        F.sum(F.col("count") * F.col(COPIES)).cast("double").alias("T")
    )
    return class_rows, class_terms


def coefficients(
    class_rows: DataFrame,
    class_terms: DataFrame,
    vocab: DataFrame,
    vocab_size: int,
    smoothing: float,
    num_classes: int = 2,
) -> DataFrame:
    """``indexedLabel, term, log_prior, log_prob`` for every class and vocabulary term."""
    a = float(smoothing)
    k = int(num_classes)
    classes = F.explode(F.array(*[F.lit(float(c)) for c in range(k)]))
    # Per-class constants: K rows, so the broadcast is bounded by the number of classes.
    per_class = (
        vocab.sparkSession.range(k)
        .select(F.col("id").cast("double").alias(LABEL))
        .join(class_rows, LABEL, "left")
        .join(class_terms.groupBy(LABEL).agg(F.sum("T").alias("T_c")), LABEL, "left")
        .fillna(0.0, ["n", "T_c"])
    )
    n_total = F.sum("n").over(_all_rows())
    per_class = per_class.select(
        LABEL,
        (safe_log(F.col("n") + a) - F.log(n_total + k * a)).alias("log_prior"),
        safe_log(F.col("T_c") + vocab_size * a).alias("log_denominator"),
    )
    grid = vocab.select("term", classes.alias(LABEL))
    counted = grid.join(class_terms, [LABEL, "term"], "left").fillna(0.0, ["T"])
    joined = counted.join(F.broadcast(per_class), LABEL)
    return joined.select(
        LABEL,
        "term",
        "log_prior",
        (safe_log(F.col("T") + a) - F.col("log_denominator")).alias("log_prob"),
    )


def _all_rows():
    from pyspark.sql import Window

    return Window.partitionBy()


def fit_classifier(
    encoded: DataFrame, smoothing: float, weighted: bool = True, num_classes: int = 2
) -> NaiveBayesModel:
    """Train MLlib's multinomial ``NaiveBayes`` on ``textVec`` and ``indexedLabel``.

    The label column is tagged as nominal with ``num_classes`` values, so the
    estimator does not scan the rows for the largest label first.
    """
    labelled = encoded.withColumn(
        LABEL, F.col(LABEL).alias(LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": int(num_classes)}})
    )
    nb = NaiveBayes(
        featuresCol=TEXT_VEC,
        labelCol=LABEL,
        smoothing=float(smoothing),
        modelType="multinomial",
    )
    if weighted:
        nb = nb.setWeightCol(COPIES)
    return nb.fit(labelled)


def score(model: NaiveBayesModel, encoded: DataFrame) -> DataFrame:
    """Add ``raw_0, raw_1, probability`` (of class 1) and ``prediction``."""
    out = model.transform(encoded)
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    keep = [c for c in encoded.columns]
    return out.select(
        *keep,
        raw.getItem(0).alias("raw_0"),
        raw.getItem(1).alias("raw_1"),
        prob.getItem(1).alias("probability"),
        F.col("prediction"),
    )


def model_coefficients(model: NaiveBayesModel, vocabulary: Sequence[str], spark) -> DataFrame:
    """The coefficients held by an MLlib model, by term (for checks against ``coefficients``).

    The model already sits on the driver; this lists its ``K x V`` values.
    """
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [
        (float(c), term, float(pi[c]), float(theta[c][j]))
        for c in range(len(pi))
        for j, term in enumerate(vocabulary)
    ]
    return spark.createDataFrame(rows, f"{LABEL} double, term string, log_prior double, log_prob double")
