"""Brute-force and law checks for results that have no reference SQL."""

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from lexiflow.plans import messages, spam

ids = st.one_of(st.integers(1, 4), st.none())
titles = st.one_of(st.sampled_from(["Pilot", "", " baker", "Tutor"]), st.none())


def test_encoded_vectors_hold_row_term_counts(spark, sf0001):
    corpus = spam.SpamCorpus(spark, sf0001)
    try:
        vocabulary = corpus.encoder.vocabulary
        encoded = corpus.encoded.select("line_id", "tokens", vector_to_array("textVec").alias("v")).collect()
        assert len(encoded) == messages.labelled_rows(spark, sf0001).count()
        for row in encoded[:200]:
            by_term = {vocabulary[i]: c for i, c in enumerate(row["v"]) if c}
            assert by_term == dict(Counter(row["tokens"]))
    finally:
        corpus.close()


def test_held_out_and_training_laws(spark, sf0001):
    held = spam.held_out_predictions(spark, sf0001).collect()
    split = spam.stratified_split(spark, sf0001)
    assert len(held) == split.filter(F.col("split") == "test").count()
    for r in held:
        assert (r["prediction"] == 1.0) == (r["raw_1"] > r["raw_0"])
        p = r["probability"]
        assert math.isnan(p) or 0.0 <= p <= 1.0
    metrics = spam.spam_classifier_training(spark, sf0001).first()
    assert metrics["train_rows"] + metrics["test_rows"] == split.count()
    assert metrics["vocabulary_size"] == messages.term_vocabulary(spark, sf0001).count()
    assert 0.0 <= metrics["cv_area"] <= 1.0 and 0.0 <= metrics["test_area"] <= 1.0
    assert round(metrics["best_smoothing"] / 0.005, 6) == round(metrics["best_smoothing"] / 0.005)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(2**40), 2**40), max_size=40))
def test_split_is_complete_and_disjoint(spark, keys):
    from lexiflow.classify import splits

    df = spark.createDataFrame([(k,) for k in keys], "line_id bigint")
    out = splits.assign_folds(splits.stratified_split(df)).collect()
    assert sorted(r["line_id"] for r in out) == sorted(keys)
    assert all(r["split"] in ("train", "test") and r["fold"] in (0, 1, 2) for r in out)
