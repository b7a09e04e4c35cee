import math
import pathlib
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lexiflow.classify import bayes, encoding, pr_curve, splits, tuning
from lexiflow.classify.bayes import LABEL
from lexiflow.classify.encoding import COPIES
from lexiflow.plans import spam

CLASSES = ["ham", "spam"]


def labelled(spark, rows):
    return spark.createDataFrame(
        [(i, lab, text) for i, (lab, text) in enumerate(rows)], "line_id long, label string, text string"
    )


def small_model(spark, train_rows, smoothing=1.0):
    df = labelled(spark, train_rows)
    folded = encoding.fold_copies(df)
    counts = encoding.row_term_counts(folded)
    vocab = encoding.cap_vocabulary(encoding.term_statistics(counts))
    encoder = encoding.fit_encoder(vocab)
    rows = folded.withColumn(LABEL, bayes.class_column(F.col("label"), CLASSES))
    model = bayes.fit_classifier(encoder.transform(rows), smoothing)
    return encoder, model, rows, counts, vocab


TRAIN = [
    ("ham", "see you soon"), ("ham", "see you"), ("ham", "call you"),
    ("spam", "win cash"), ("spam", "win win call"),
]
TEST = [("spam", "win"), ("ham", "you"), ("spam", "win cash win"), ("ham", "see you soon")]


def test_worked_example_scores(spark):
    encoder, model, rows, counts, vocab = small_model(spark, TRAIN)
    test = labelled(spark, TEST).withColumn(LABEL, bayes.class_column(F.col("label"), CLASSES))
    scored = bayes.score(model, encoder.transform(test)).orderBy("line_id").collect()
    expected = [
        (-3.124565, -1.858899, 0.780000, 1.0),
        (-1.738271, -3.245193, 0.181395, 0.0),
        (-8.254464, -4.575248, 0.975379, 1.0),
        (-5.076410, -8.040984, 0.049052, 0.0),
    ]
    for row, (r0, r1, p, pred) in zip(scored, expected):
        assert row["raw_0"] == pytest.approx(r0, abs=1e-6)
        assert row["raw_1"] == pytest.approx(r1, abs=1e-6)
        assert row["probability"] == pytest.approx(p, abs=1e-6)
        assert row["prediction"] == pred
    df = spark.createDataFrame([(r["raw_1"], r["probability"], r[LABEL]) for r in scored], "raw_1 double, p double, indexedLabel double")
    assert pr_curve.area_under_pr(df, "raw_1").first()["area"] == pytest.approx(0.791667, abs=1e-6)
    assert pr_curve.area_under_pr(df, "p").first()["area"] == pytest.approx(1.0)


def test_coefficients_match_worked_example_and_mllib(spark):
    encoder, model, rows, counts, vocab = small_model(spark, TRAIN)
    class_rows, class_terms = bayes.class_statistics(rows.select("line_id", LABEL, COPIES), counts)
    coef = bayes.coefficients(class_rows, class_terms, vocab, 6, 1.0)
    got = {(r[LABEL], r["term"]): (r["log_prior"], r["log_prob"]) for r in coef.collect()}
    assert got[(0.0, "you")] == pytest.approx((math.log(4 / 7), math.log(4 / 13)))
    assert got[(1.0, "win")] == pytest.approx((math.log(3 / 7), math.log(4 / 11)))
    assert got[(1.0, "soon")][1] == pytest.approx(math.log(1 / 11))
    mllib = {(r[LABEL], r["term"]): (r["log_prior"], r["log_prob"])
             for r in bayes.model_coefficients(model, encoder.vocabulary, spark).collect()}
    assert mllib.keys() == got.keys()
    for key in got:
        assert mllib[key] == pytest.approx(got[key], abs=1e-12)


def test_zero_smoothing_gives_minus_infinity(spark):
    _, _, rows, counts, vocab = small_model(spark, TRAIN)
    class_rows, class_terms = bayes.class_statistics(rows.select("line_id", LABEL, COPIES), counts)
    coef = bayes.coefficients(class_rows, class_terms, vocab, 6, 0.0)
    got = {(r[LABEL], r["term"]): r["log_prob"] for r in coef.collect()}
    assert got[(0.0, "win")] == float("-inf")
    assert got[(1.0, "win")] == pytest.approx(math.log(3 / 5))


def test_area_matches_mllib_evaluator(spark):
    rnd = random.Random(11)
    rows = [(float(rnd.randint(0, 30)), float(rnd.random() < 0.3), float(rnd.randint(1, 3))) for _ in range(600)]
    df = spark.createDataFrame(rows, "score double, indexedLabel double, w double").repartition(5)
    for weight in [None, "w"]:
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=LABEL, metricName="areaUnderPR", numBins=0)
        if weight:
            ev.setWeightCol(weight)
        expected = ev.evaluate(df)
        got = pr_curve.area_under_pr(df, "score", weight_col=weight).first()["area"]
        assert got == pytest.approx(expected, abs=1e-12)
    grouped = df.withColumn("g", (F.col("score") % 2).cast("int"))
    by_group = {r["g"]: r["area"] for r in pr_curve.area_under_pr(grouped, "score", group_by=["g"]).collect()}
    for g in (0, 1):
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=LABEL, metricName="areaUnderPR", numBins=0)
        assert by_group[g] == pytest.approx(ev.evaluate(grouped.filter(F.col("g") == g)), abs=1e-12)


def test_binned_area_is_close_to_exact(spark):
    rnd = random.Random(2)
    rows = [(rnd.random(), float(rnd.random() < 0.2)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "score double, indexedLabel double")
    exact = pr_curve.area_under_pr(df, "score").first()["area"]
    binned = pr_curve.area_under_pr_binned(df, "score", num_bins=100).first()
    assert binned["points"] <= 101
    assert binned["area"] == pytest.approx(exact, abs=0.02)


def test_vocabulary_cap_keeps_largest_totals(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(80)]
    rows = [("ham", " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 12)))) for _ in range(120)]
    df = labelled(spark, rows)
    full = {r["term"]: r["total"] for r in encoding.term_vocabulary(df).collect()}
    capped = {r["term"]: r["total"] for r in encoding.term_vocabulary(df, max_terms=30).collect()}
    assert len(capped) == 30
    cut = sorted(full.values(), reverse=True)[29]
    assert all(total >= cut for total in capped.values())
    assert all(term in capped for term, total in full.items() if total > cut)


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    c = spam.SpamCorpus(spark, f"{data_root}/sf0.001")
    yield c
    c.close()


def test_sweep_matches_fold_by_fold_fits(spark, corpus):
    grid = [0.0, 0.25, 1.0]
    rows = corpus.training.select("line_id", LABEL, COPIES, "fold")
    counts = corpus.term_counts.join(rows.select("line_id"), "line_id", "left_semi").select("line_id", "term", "count")
    result = {r["smoothing"]: r["mean_area"] for r in tuning.cross_validate(rows, counts, corpus.vocab_size, grid).collect()}
    jvm = {r["smoothing"]: r["mean_area"] for r in tuning.cross_validate(rows, counts, corpus.vocab_size, grid, engine="jvm").collect()}
    encoded = corpus.encode(corpus.training)
    for a in grid:
        areas = []
        for f in range(3):
            model = bayes.fit_classifier(encoded.filter(F.col("fold") != f), a)
            scored = model.transform(encoded.filter(F.col("fold") == f))
            raw1 = scored.select(F.col(LABEL), F.col(COPIES), vector_to_array("rawPrediction").getItem(1).alias("r"))
            ev = BinaryClassificationEvaluator(rawPredictionCol="r", labelCol=LABEL, weightCol=COPIES,
                                               metricName="areaUnderPR", numBins=0)
            areas.append(ev.evaluate(raw1))
        assert result[a] == pytest.approx(sum(areas) / 3, abs=1e-9)
        assert jvm[a] == pytest.approx(result[a], abs=1e-9)


def made_up_lines(spark, n):
    """Distinct training lines made up for the test, a third of them spam."""
    rnd = random.Random(3)
    rows = [(i, float(i % 3 == 0), rnd.randint(1, 3), rnd.randrange(3), [f"w{int(rnd.random() ** 2 * 60) + (i % 3 == 0) * 9}" for _ in range(rnd.randint(0, 12))])
            for i in range(n)]
    return spark.createDataFrame(rows, "line_id long, indexedLabel double, copies long, fold int, tokens array<string>").repartition(4)


def test_sweep_leaves_no_scores_on_disk(spark):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        return sum(f.stat().st_size for d in blocks.localDirsString() for f in pathlib.Path(d).rglob("shuffle_*.data"))

    lines = made_up_lines(spark, 3000)
    vocabulary = lines.select(F.explode("tokens").alias("term")).distinct()
    before = shuffled()
    assert tuning.cross_validate(lines, vocabulary, vocabulary.count()).count() == 201
    # One score of eight bytes for each line and grid value would be 4.8 MB.
    assert shuffled() - before < 1_000_000


def test_sweep_in_rounds_and_ranges_is_exact(spark, monkeypatch):
    monkeypatch.setattr(tuning, "_ROUND_SCORES", 2000)
    monkeypatch.setattr(tuning, "_RANGE_LINES", 150)
    monkeypatch.setattr(tuning, "_BLOCK_CELLS", 100)
    lines, grid = made_up_lines(spark, 900), [0.0, 0.3, 1.0]
    counts = lines.select("line_id", F.explode("tokens").alias("term")).groupBy("line_id", "term").agg(F.count("*").alias("count"))
    vocabulary = counts.select("term").distinct()
    size = vocabulary.count()
    got = {r["smoothing"]: r["mean_area"] for r in tuning.cross_validate(lines, vocabulary, size, grid).collect()}
    expected = {r["smoothing"]: r["mean_area"] for r in tuning.cross_validate(lines.drop("tokens"), counts, size, grid, engine="jvm").collect()}
    assert got == pytest.approx(expected, abs=1e-9)


def test_split_and_fold_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    split = spam.stratified_split(spark, data_dir)
    rows = spam.labelled_rows(spark, data_dir).filter(F.col("label").isin("ham", "spam"))
    assert split.count() == rows.count()
    for label, n, train in [
        (r["label"], r["n"], r["train"])
        for r in split.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("train")).collect()
    ]:
        assert abs(train - 0.6 * n) <= 4 * math.sqrt(0.24 * n) + 1
    folds = spam.cv_fold_assignment(spark, data_dir)
    total = folds.count()
    assert total == split.filter(F.col("split") == "train").count()
    for r in folds.groupBy("fold").count().collect():
        assert abs(r["count"] - total / 3) <= 4 * math.sqrt(2 * total / 9) + 1


def test_split_is_a_function_of_the_key(spark):
    df = spark.range(2000).withColumnRenamed("id", "line_id")
    a = {r["line_id"]: r["split"] for r in splits.stratified_split(df).collect()}
    b = {r["line_id"]: r["split"] for r in splits.stratified_split(df.repartition(7)).collect()}
    assert a == b


def test_capped_vocabulary_flows_through_the_model(spark, data_root):
    corpus = spam.SpamCorpus(spark, f"{data_root}/sf0.001", max_terms=300)
    try:
        assert corpus.vocab_size == 300
        assert corpus.vocabulary.count() == 300
        assert len(corpus.encoder.vocabulary) == 300
        assert corpus.term_counts.select("term").distinct().count() <= 300
        assert corpus.coefficients(corpus.classified, 1.0).count() == 600
        assert corpus.fit(corpus.classified, 1.0).numFeatures == 300
    finally:
        corpus.close()


def test_spam_is_class_one_when_it_is_commoner(spark, scratch):
    # Lines made up for the test, with three times as much spam as ham.
    rows = [(i, f"spam,win a prize now {i % 3}") for i in range(45)] + [(100 + i, f"ham,see you at lunch {i % 3}") for i in range(15)]
    spark.createDataFrame(rows, "line_id long, value string").write.parquet(f"{scratch}/sms_lines.parquet")
    scored = spam.naive_bayes_predict(spark, scratch).collect()
    assert {r["indexedLabel"] for r in scored if r["line_id"] < 100} == {1.0}
    assert all((r["prediction"] == 1.0) == (r["line_id"] < 100) and (r["probability"] > 0.5) == (r["line_id"] < 100) for r in scored)


def test_suspect_labels_equal_a_model_without_the_line(spark, scratch):
    # Made-up messages: number, line, copies.
    lines = [(1, "ham,see you at noon", 1), (2, "ham,win a free prize now", 2), (3, "spam,free prize win", 1), (4, "spam,win win now", 3),
             (5, "ham,noon is fine", 1), (6, "spam,see you", 1), (7, "ham, ", 1), (8, "spam,claim a prize now", 1), (9, "ham,you see", 1)]
    spark.createDataFrame([(i, v) for i, v, n in lines for _ in range(n)], "line_id long, value string").write.parquet(f"{scratch}/sms_lines.parquet")
    rows = [(i, *v.split(",", 1), n) for i, v, n in lines]
    # A text of one blank has no token; the tables' texts hold no others.
    words = {i: text.split() for i, _, text, _ in rows}
    vocabulary = len({w for ws in words.values() for w in ws})

    def score(label, line):
        own = [(i, n) for i, of, _, n in rows if of == label and i != line]
        count = lambda w: sum(n * words[i].count(w) for i, n in own)
        total = sum(n * len(words[i]) for i, n in own)
        return math.log(sum(n for _, n in own) + 1) + sum(math.log((count(w) + 1) / (total + vocabulary)) for w in words[line])

    margins = {i: score({"ham": "spam", "spam": "ham"}[label], i) - score(label, i) for i, label, _, _ in rows}
    got = {r["line_id"]: r["margin"] for r in spam.suspect_labels(spark, scratch).collect()}
    assert 2 in got and 6 in got
    assert got == pytest.approx({i: m for i, m in margins.items() if m > 0}, abs=1e-9)


def test_other_lines_get_another_model_folder(spark, scratch):
    table = f"{scratch}/sms_lines.parquet"
    lines = spark.createDataFrame([(1, "ham,a"), (2, "spam,b")], "line_id long, value string")
    lines.write.parquet(table)
    before = spam.default_model_dir(spark, scratch)
    assert spam.default_model_dir(spark, scratch) == before
    lines.write.mode("append").parquet(table)
    assert spam.default_model_dir(spark, scratch) != before
