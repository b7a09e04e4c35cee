"""The Naive Bayes spam classifier, from raw labelled lines to a saved, tuned model.

Order of work, as in the original workflow: label test and split of the lines;
label index and vocabulary learned on *all* labelled rows; a 60/40 split of the
ham and spam rows; 3-fold cross-validation of the smoothing over 201 values;
a refit at the best value; the model folder written and read back; the held-out
rows scored by the reloaded model and their PR area reported.

``SpamCorpus`` holds the intermediate tables of one input folder so that a job
computes each of them once; the functions of ``(spark, data_dir)`` below return
the individual results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.classify import bayes, encoding, persist, pr_curve, splits, tuning
from lexiflow.classify.bayes import LABEL
from lexiflow.classify.encoding import COPIES
from lexiflow.plans.messages import DISTINCT_LINES_SQL, labelled_rows, malformed_line_quarantine, tokens_sql
from lexiflow.session import files_version, freeze, fresh_path, table_path, work_path
from lexiflow.sources import labelled as labelled_src
from lexiflow.sources.numbering import number_lines
from lexiflow.sources.versions import new_version

# The two classes, negative first: ham is class 0 and spam class 1.
CLASS_LABELS = ("ham", "spam")
POSITIVE_LABEL = "spam"


class SpamCorpus:
    """Intermediate tables of the classifier over one folder of input tables.

    ``labelled(line_id, label, text)`` takes the place of the folder's labelled lines; its ids are unique.
    """

    def __init__(self, spark: SparkSession, data_dir: str, max_terms: int = encoding.MAX_TERMS, labelled: DataFrame | None = None):
        self.spark = spark
        self._given = labelled
        self.data_dir = data_dir
        self.max_terms = max_terms
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def close(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # -- encoding, learned on every labelled row -------------------------------------------------

    @cached_property
    def labelled(self) -> DataFrame:
        return labelled_rows(self.spark, self.data_dir) if self._given is None else self._given

    @cached_property
    def folded(self) -> DataFrame:
        """Distinct labelled lines with their ``copies``."""
        if self._given is not None:  # No line comes twice, so there is nothing to shuffle.
            return self._keep(self._given.withColumn(COPIES, F.lit(1).cast("long")))
        return self._keep(encoding.fold_copies(self.labelled))

    @cached_property
    def all_term_counts(self) -> DataFrame:
        return self._keep(encoding.row_term_counts(self.folded))

    @cached_property
    def distinct_terms(self) -> int:
        return self._term_statistics.count()

    @cached_property
    def _term_statistics(self) -> DataFrame:
        return self._keep(encoding.term_totals(self.folded))

    @cached_property
    def vocabulary(self) -> DataFrame:
        capped = encoding.cap_vocabulary(self._term_statistics, self.max_terms, self.distinct_terms)
        return capped if capped is self._term_statistics else self._keep(capped)

    @cached_property
    def encoder(self) -> encoding.Encoder:
        return encoding.fit_encoder(self.vocabulary, vocab_size=min(self.distinct_terms, self.max_terms))

    @property
    def vocab_size(self) -> int:
        return self.encoder.vocab_size

    @cached_property
    def term_counts(self) -> DataFrame:
        """``line_id, copies, term, count`` restricted to the vocabulary."""
        if self.vocab_size < self.max_terms:
            return self.all_term_counts
        return self._keep(encoding.in_vocabulary(self.all_term_counts, self.vocabulary))

    @cached_property
    def label_index(self) -> DataFrame:
        return self._keep(encoding.label_index(self.labelled))

    @property
    def class_labels(self) -> list[str]:
        """The classifier's classes in order: ham is 0 and spam is 1, whichever is commoner."""
        return list(CLASS_LABELS)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Rows with ``text`` -> plus ``tokens`` and ``textVec``."""
        return self.encoder.transform(rows)

    @cached_property
    def encoded(self) -> DataFrame:
        """Every labelled row with ``indexedLabel``, ``tokens`` and ``textVec``."""
        indexed = encoding.attach_label_index(self.labelled, self.label_index)
        return self.encode(indexed).select("line_id", "label", "text", LABEL, "tokens", "textVec")

    # -- the ham and spam rows, split and folded --------------------------------------------------

    @cached_property
    def classified(self) -> DataFrame:
        """Distinct ham/spam lines: ``line_id, label, text, copies, indexedLabel, split``."""
        rows = self.folded.filter(F.col("label").isin(*CLASS_LABELS))
        rows = rows.withColumn(LABEL, bayes.class_column(F.col("label"), self.class_labels))
        return self._keep(splits.stratified_split(rows))

    @cached_property
    def training(self) -> DataFrame:
        return splits.assign_folds(self.classified.filter(F.col("split") == "train"))

    @cached_property
    def test(self) -> DataFrame:
        return self.classified.filter(F.col("split") == "test")

    def fit(self, rows: DataFrame, smoothing: float):
        """MLlib Naive Bayes on distinct ``rows`` weighted by their copies."""
        return bayes.fit_classifier(self.encode(rows), smoothing)

    def coefficients(self, rows: DataFrame, smoothing: float) -> DataFrame:
        class_rows = rows.groupBy(LABEL).agg(F.sum(COPIES).cast("double").alias("n"))
        totals = encoding.term_totals(rows, by=[LABEL])
        if self.vocab_size == self.max_terms:
            totals = encoding.in_vocabulary(totals, self.vocabulary)
        class_terms = totals.select(LABEL, "term", F.col("total").cast("double").alias("T"))
        return bayes.coefficients(
            class_rows, class_terms, self.vocabulary, self.vocab_size, smoothing, len(self.class_labels)
        )

    def cross_validate(self, grid=None) -> DataFrame:
        rows = encoding.tokenizer().transform(self.training).select(LABEL, COPIES, "fold", encoding.TOKENS)
        return tuning.cross_validate(rows, self.vocabulary, self.vocab_size, grid, len(self.class_labels))


def _repeat(df: DataFrame) -> DataFrame:
    """Rows of distinct lines back to one row per delivered line."""
    return encoding.expand_copies(df)


def _written(corpus: SpamCorpus, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the work area, release the corpus tables
    and return the written rows: nothing stays cached, and the result no longer
    depends on recomputing the corpus if an executor is lost."""
    path = fresh_path(corpus.spark, f"results/{name}", corpus.data_dir)
    try:
        df.write.parquet(path)
    finally:
        corpus.close()
    return corpus.spark.read.parquet(path)


# -- results over the whole corpus ----------------------------------------------------------------


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, term, count``: vocabulary terms of each labelled row, repeats kept."""
    corpus = SpamCorpus(spark, data_dir)
    out = _repeat(corpus.term_counts).select("line_id", "term", F.col("count").cast("long"))
    return _written(corpus, out, "count_vectorize")


def encode_labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row with ``indexedLabel``, ``tokens`` and the term-count vector ``textVec``."""
    corpus = SpamCorpus(spark, data_dir)
    return _written(corpus, corpus.encoded, "encoded")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, split``: ham and spam rows each about 60/40 train/test."""
    corpus = SpamCorpus(spark, data_dir)
    return _written(corpus, _repeat(corpus.classified.select("line_id", "label", "split", COPIES)), "split")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, fold``: the training rows in three folds."""
    corpus = SpamCorpus(spark, data_dir)
    return _written(corpus, _repeat(corpus.training.select("line_id", "label", "fold", COPIES)), "folds")


def naive_bayes_fit(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """``indexedLabel, term, log_prior, log_prob`` fitted on all ham and spam rows."""
    corpus = SpamCorpus(spark, data_dir)
    return _written(corpus, corpus.coefficients(corpus.classified, smoothing), "coefficients")


def _scored_all(corpus: SpamCorpus, smoothing: float = 1.0) -> DataFrame:
    model = corpus.fit(corpus.classified, smoothing)
    rows = _repeat(corpus.classified.select("line_id", "text", LABEL, COPIES))
    return bayes.score(model, corpus.encode(rows)).select(
        "line_id", LABEL, "raw_0", "raw_1", "probability", "prediction"
    )


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every ham and spam row by the model fitted on all of them (smoothing 1)."""
    corpus = SpamCorpus(spark, data_dir)
    return _written(corpus, _scored_all(corpus), "scores")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area``: PR area of ``naive_bayes_predict``, ranked by ``raw_1``."""
    corpus = SpamCorpus(spark, data_dir)
    return _written(corpus, pr_curve.area_under_pr(_scored_all(corpus), "raw_1"), "area")


def area_under_pr_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area``: PR area of ``naive_bayes_predict``, ranked by ``raw_1 - raw_0``."""
    corpus = SpamCorpus(spark, data_dir)
    scored = _scored_all(corpus).withColumn("margin", F.col("raw_1") - F.col("raw_0"))
    return _written(corpus, pr_curve.area_under_pr(scored, "margin"), "area_margin")


def area_under_pr_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """``area, points``: PR area by ``raw_1`` over a curve of at most about ``num_bins`` points."""
    corpus = SpamCorpus(spark, data_dir)
    binned = pr_curve.area_under_pr_binned(_scored_all(corpus), "raw_1", num_bins=num_bins)
    return _written(corpus, binned, "area_binned")


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, text, margin``: lines that a model trained on all others labels the other way.

    ``margin`` is the other class's score minus that of the line's own. No model is
    fitted per line: the line's own counts are taken off its class's sums.
    """
    corpus = SpamCorpus(spark, data_dir)
    rows, spam = corpus.classified, F.col(LABEL) == 1.0
    weighted = F.col("count") * F.col(COPIES)
    counts = corpus.term_counts.select("line_id", "term", "count").join(rows.select("line_id", LABEL, COPIES), "line_id")
    by_class = [F.sum(F.when(spam, 0).otherwise(weighted)).alias("ham_sum"), F.sum(F.when(spam, weighted).otherwise(0)).alias("spam_sum")]
    terms = counts.groupBy("term").agg(*by_class)  # at most the vocabulary's size
    own, other = F.when(spam, F.col("spam_sum")).otherwise(F.col("ham_sum")), F.when(spam, F.col("ham_sum")).otherwise(F.col("spam_sum"))
    evidence = counts.join(F.broadcast(terms), "term").groupBy("line_id").agg(
        F.sum("count").alias("length"),
        F.sum(F.col("count") * (F.log(other + 1) - F.log(own - weighted + 1))).alias("evidence"),
    )
    sums = terms.agg(F.coalesce(F.sum("ham_sum"), F.lit(0)).alias("ham_sum"), F.coalesce(F.sum("spam_sum"), F.lit(0)).alias("spam_sum"))
    sizes = rows.agg(F.sum(F.when(spam, 0).otherwise(F.col(COPIES))).alias("ham_rows"), F.sum(F.when(spam, F.col(COPIES)).otherwise(0)).alias("spam_rows"))
    own_rows, other_rows = F.when(spam, F.col("spam_rows")).otherwise(F.col("ham_rows")), F.when(spam, F.col("ham_rows")).otherwise(F.col("spam_rows"))
    length, vocabulary = F.coalesce("length", F.lit(0)), corpus.vocab_size
    # One-row tables meet every line.
    met = rows.join(evidence, "line_id", "left").join(F.broadcast(sums)).join(F.broadcast(sizes))
    margin = (
        F.log(other_rows + 1) - F.log(own_rows - F.col(COPIES) + 1) + F.coalesce("evidence", F.lit(0.0))
        - length * (F.log(other + vocabulary) - F.log(own - length * F.col(COPIES) + vocabulary))
    )
    suspects = met.select("line_id", "label", "text", margin.alias("margin")).filter(F.col("margin") > 0)
    return _written(corpus, suspects, "suspect_labels")


def spam_term_lift(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``rank, term, spam_log_prob, ham_log_prob, lift``: the ``k`` terms whose spam
    log-probability most exceeds their ham log-probability (model of ``naive_bayes_fit``).

    Explains what the classifier keys on; ties by term.
    """
    coef = naive_bayes_fit(spark, data_dir)
    by_term = coef.groupBy("term").agg(
        F.max(F.when(F.col(LABEL) == 1.0, F.col("log_prob"))).alias("spam_log_prob"),
        F.max(F.when(F.col(LABEL) == 0.0, F.col("log_prob"))).alias("ham_log_prob"),
    ).withColumn("lift", F.col("spam_log_prob") - F.col("ham_log_prob"))
    order = [F.desc("lift"), F.asc("term")]
    head = by_term.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", "term", "spam_log_prob", "ham_log_prob", "lift")


# -- tuning, saving and scoring -------------------------------------------------------------------


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """The model folder for the lines that ``data_dir`` holds now; other lines have another one."""
    return work_path(spark, "spam_model", data_dir, files_version(spark, table_path(data_dir, "sms_lines")))


def train_spam_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, grid=None
) -> dict:
    """The whole training workflow; returns the metrics and where the model is.

    Quarantines unsplittable lines (in ``quarantine`` beside the model's parts), tunes over the grid (201 values by default),
    refits at the best value, adds a version to the model folder, reloads it and scores the
    held-out rows with the reloaded model.
    """
    model_dir, version = model_dir or default_model_dir(spark, data_dir), new_version()
    # The lines set aside are kept with the model they were left out of.
    malformed_line_quarantine(spark, data_dir, f"{model_dir}/{version}/quarantine")
    return train_on_corpus(SpamCorpus(spark, data_dir), model_dir, version, grid)


def train_on_corpus(corpus: SpamCorpus, model_dir: str, version: str, grid=None) -> dict:
    """Tunes, saves, reloads and evaluates a classifier of ``corpus``; see ``train_spam_classifier``."""
    spark = corpus.spark
    try:
        grid_result = corpus.cross_validate(grid).persist()
        best = grid_result.filter("best").first()
        smoothing = float(best["smoothing"])
        classifier = corpus.fit(corpus.training, smoothing)
        coefficients = corpus.coefficients(corpus.training, smoothing)
        settings = {
            "smoothing": smoothing,
            "class_labels": list(corpus.class_labels),
            "positive_label": POSITIVE_LABEL,
            "metric": "areaUnderPR",
            "score": "raw_1",
            "num_bins": 0,
            "folds": 3,
            "split_seed": 7,
            "train_fraction": 0.6,
            "vocabulary_size": corpus.vocab_size,
        }
        persist.save_model(model_dir, version, corpus.encoder.model, classifier, coefficients, grid_result, settings)
        grid_result.unpersist()

        reloaded = persist.load_model(spark, model_dir)
        test_rows = _repeat(corpus.test.select("line_id", "text", LABEL, COPIES))
        held_out = reloaded.score_text(test_rows).select(
            "line_id", LABEL, "raw_0", "raw_1", "probability", "prediction"
        )
        test_area = pr_curve.area_under_pr(held_out, "raw_1").first()["area"]
        sizes = {
            r["split"]: r["rows"]
            for r in corpus.classified.groupBy("split").agg(F.sum(COPIES).alias("rows")).collect()
        }
        return {
            "model_dir": model_dir,
            "best_smoothing": smoothing,
            "cv_area": float(best["mean_area"]),
            "test_area": float(test_area) if test_area is not None else None,
            "train_rows": int(sizes.get("train", 0)),
            "test_rows": int(sizes.get("test", 0)),
            "vocabulary_size": corpus.vocab_size,
        }
    finally:
        corpus.close()


def train_on_text_files(spark: SparkSession, folder: str, model_dir: str, registry: str, grid=None) -> tuple[DataFrame, dict]:
    """Trains on the labelled lines of the UTF-8 text files in ``folder``.

    LF, CR and CR LF end a line. Lines get lasting ids from ``registry`` (see
    ``sources.numbering``), and ids decide the split, so later trainings keep every earlier
    line on its side. Returns the metrics of ``train_spam_classifier`` and
    ``line_id, label, text, split, prediction`` for each line labelled exactly ``ham`` or
    ``spam``, scored by the reloaded model.
    """
    version = new_version()
    # Every later step reads the numbered lines again; frozen, they need no join with the registry each time.
    lines = freeze(number_lines(spark.read.text(folder), registry))
    labelled_src.malformed_lines(lines).write.parquet(f"{model_dir}/{version}/quarantine")
    corpus = SpamCorpus(spark, folder, labelled=labelled_src.labelled_text_scan(lines))
    metrics = train_on_corpus(corpus, model_dir, version, grid)
    rows = splits.stratified_split(corpus.labelled.filter(F.col("label").isin(*CLASS_LABELS)))
    scored = persist.load_model(spark, model_dir).score_text(rows)
    return scored.select("line_id", "label", "text", "split", "prediction"), metrics


def text_file_training(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """The lines of ``folder`` with their side of the split and their prediction; prints the held-out area.

    Model and line ids stay in ``keep``, by default a place in the work area for this folder.
    """
    keep = keep or work_path(spark, "text_file_model", folder)
    scored, metrics = train_on_text_files(spark, folder, f"{keep}/model", f"{keep}/line_ids")
    print(f"area under the precision-recall curve of {metrics['test_rows']} held-out lines: {metrics['test_area']}")
    return scored


def ensure_model(spark: SparkSession, data_dir: str) -> str:
    """The model folder for ``data_dir``, trained first if this application has none yet."""
    model_dir = default_model_dir(spark, data_dir)
    if persist.newest_settings(spark, model_dir) is None:
        train_spam_classifier(spark, data_dir, model_dir)
    return model_dir


def ensure_screening_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the model that screens unlabelled messages, fitted first if there is none.

    It takes the best smoothing above 0. At 0 a term unseen in a class rules that class
    out, and new messages often hold such terms for both.
    """
    tuned = persist.load_model(spark, ensure_model(spark, data_dir))
    folder = work_path(spark, "screening_model", data_dir, tuned.settings["version"])
    if persist.newest_settings(spark, folder) is None:
        best = tuned.grid.filter("smoothing > 0").orderBy(F.desc("mean_area"), "smoothing").first()["smoothing"]
        corpus = SpamCorpus(spark, data_dir)
        try:
            persist.save_model(
                folder, new_version(), corpus.encoder.model, corpus.fit(corpus.training, best),
                corpus.coefficients(corpus.training, best), tuned.grid, {**tuned.settings, "smoothing": best},
            )
        finally:
            corpus.close()
    return folder


def spam_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``best_smoothing, cv_area, test_area, train_rows, test_rows, vocabulary_size``."""
    m = train_spam_classifier(spark, data_dir)
    return spark.createDataFrame(
        [(m["best_smoothing"], m["cv_area"], m["test_area"], m["train_rows"], m["test_rows"], m["vocabulary_size"])],
        "best_smoothing double, cv_area double, test_area double, train_rows bigint, test_rows bigint, vocabulary_size int",
    )


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """``smoothing, mean_area, best`` for the 201 grid values; the best value is refitted."""
    corpus = SpamCorpus(spark, data_dir)
    try:
        result = corpus.cross_validate()
        rows = result.collect()
        best = next(r["smoothing"] for r in rows if r["best"])
        corpus.fit(corpus.training, best)
    finally:
        corpus.close()
    return spark.createDataFrame(rows, result.schema)


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the held-out test rows by the tuned (saved and reloaded) model."""
    model = persist.load_model(spark, ensure_model(spark, data_dir))
    corpus = SpamCorpus(spark, data_dir)
    test_rows = _repeat(corpus.test.select("line_id", "text", LABEL, COPIES))
    held = model.score_text(test_rows).select("line_id", LABEL, "raw_0", "raw_1", "probability", "prediction")
    return _written(corpus, held, "held_out")


def held_out_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """``indexedLabel, prediction, rows``: held-out rows by true and predicted class
    under the tuned model (a confusion matrix; empty cells are left out)."""
    held = held_out_predictions(spark, data_dir)
    return held.groupBy(LABEL, "prediction").agg(F.count(F.lit(1)).alias("rows"))


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model folder, then read its coefficients back with the smoothing."""
    model_dir = default_model_dir(spark, data_dir)
    train_spam_classifier(spark, data_dir, model_dir)
    return persist.saved_coefficients(persist.load_model(spark, model_dir))


def model_load_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row scored by the saved encoder and classifier."""
    model = persist.load_model(spark, ensure_model(spark, data_dir))
    rows = labelled_rows(spark, data_dir)
    return model.score_text(rows).select("line_id", "label", "raw_0", "raw_1", "probability", "prediction")


# -- reference SQL (DuckDB dialect) over a view ``sms_lines`` ---------------------------------
# The vocabulary here is every token of the labelled lines, which equals the capped
# vocabulary while a corpus has at most 262,144 distinct tokens. Ham is class 0 and
# spam class 1, as the label index gives them while ham is the commoner label.

_CLASSIFIED_SQL = f"""
SELECT line_id, label, text, copies,
       CASE WHEN label = 'ham' THEN 0.0 ELSE 1.0 END AS indexedLabel,
       CASE WHEN {splits.SPLIT_HASH_SQL} < 60 THEN 'train' ELSE 'test' END AS split,
       CAST({splits.FOLD_HASH_SQL} AS INTEGER) AS fold
FROM ({DISTINCT_LINES_SQL}) WHERE label IN ('ham', 'spam')
"""

_ROW_TERMS_SQL = f"""
SELECT line_id, token AS term, count(*) AS c
FROM ({tokens_sql(f"SELECT line_id, text FROM ({DISTINCT_LINES_SQL})")}) GROUP BY ALL
"""

STRATIFIED_SPLIT_SQL = f"""
SELECT line_id, label, split FROM (SELECT *, unnest(range(copies)) AS _copy FROM ({_CLASSIFIED_SQL}))
"""

FOLD_ASSIGNMENT_SQL = f"""
SELECT line_id, label, fold
FROM (SELECT *, unnest(range(copies)) AS _copy FROM ({_CLASSIFIED_SQL}) WHERE split = 'train')
"""

ROW_TERM_COUNTS_SQL = f"""
WITH lines AS ({DISTINCT_LINES_SQL}), terms AS ({_ROW_TERMS_SQL})
SELECT line_id, term, count FROM (
  SELECT t.line_id, t.term, CAST(t.c AS BIGINT) AS count, unnest(range(l.copies)) AS _copy
  FROM terms t JOIN lines l USING (line_id))
"""

_COEFFICIENTS_SQL = f"""
WITH classified AS ({_CLASSIFIED_SQL}), row_terms AS ({_ROW_TERMS_SQL}),
vocab AS (SELECT DISTINCT term FROM row_terms),
class_rows AS (SELECT indexedLabel, sum(copies) AS n FROM classified GROUP BY 1),
class_terms AS (
  SELECT c.indexedLabel, r.term, sum(r.c * c.copies) AS t
  FROM classified c JOIN row_terms r USING (line_id) GROUP BY ALL),
class_totals AS (SELECT indexedLabel, sum(t) AS tc FROM class_terms GROUP BY 1)
SELECT cr.indexedLabel, v.term,
       ln((cr.n + 1) / ((SELECT sum(n) FROM class_rows) + 2)) AS log_prior,
       ln((coalesce(ct.t, 0) + 1) / (tot.tc + (SELECT count(*) FROM vocab))) AS log_prob
FROM class_rows cr CROSS JOIN vocab v
JOIN class_totals tot ON tot.indexedLabel = cr.indexedLabel
LEFT JOIN class_terms ct ON ct.indexedLabel = cr.indexedLabel AND ct.term = v.term
"""

NAIVE_BAYES_COEFFICIENTS_SQL = _COEFFICIENTS_SQL

NAIVE_BAYES_SCORES_SQL = f"""
WITH classified AS ({_CLASSIFIED_SQL}), row_terms AS ({_ROW_TERMS_SQL}), coef AS ({_COEFFICIENTS_SQL}),
priors AS (
  SELECT max(CASE WHEN indexedLabel = 0 THEN log_prior END) AS p0,
         max(CASE WHEN indexedLabel = 1 THEN log_prior END) AS p1 FROM coef),
lik AS (
  SELECT r.line_id,
         sum(CASE WHEN k.indexedLabel = 0 THEN r.c * k.log_prob ELSE 0 END) AS l0,
         sum(CASE WHEN k.indexedLabel = 1 THEN r.c * k.log_prob ELSE 0 END) AS l1
  FROM row_terms r JOIN coef k USING (term) GROUP BY r.line_id),
scored AS (
  SELECT c.line_id, c.indexedLabel, c.copies, p0 + coalesce(l0, 0) AS raw_0, p1 + coalesce(l1, 0) AS raw_1
  FROM classified c CROSS JOIN priors LEFT JOIN lik USING (line_id))
SELECT line_id, indexedLabel, raw_0, raw_1,
       CASE WHEN raw_1 >= raw_0 THEN 1 / (1 + exp(raw_0 - raw_1))
            ELSE exp(raw_1 - raw_0) / (1 + exp(raw_1 - raw_0)) END AS probability,
       CASE WHEN raw_1 > raw_0 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT *, unnest(range(copies)) AS _copy FROM scored)
"""


def pr_area_sql(scored_sql: str, score: str) -> str:
    """PR area of ``scored_sql`` (rows with ``indexedLabel``) ranked by ``score``."""
    return f"""
WITH pts AS (
  SELECT round({score}, 9) AS score, sum(indexedLabel) AS tp, count(*) AS n FROM ({scored_sql}) GROUP BY 1),
cum AS (
  SELECT *, sum(tp) OVER (ORDER BY score DESC) AS tpc, sum(n) OVER (ORDER BY score DESC) AS nc,
         sum(tp) OVER () AS p FROM pts)
SELECT sum((tpc / p - (tpc - tp) / p)
           * (tpc / nc + CASE WHEN nc - n > 0 THEN (tpc - tp) / (nc - n) ELSE tpc / nc END) / 2) AS area
FROM cum
"""


AREA_BY_SPAM_LIKELIHOOD_SQL = pr_area_sql(NAIVE_BAYES_SCORES_SQL, "raw_1")
AREA_BY_MARGIN_SQL = pr_area_sql(NAIVE_BAYES_SCORES_SQL, "raw_1 - raw_0")

CROSS_VALIDATION_SQL = f"""
WITH train AS (SELECT * FROM ({_CLASSIFIED_SQL}) WHERE split = 'train'),
row_terms AS ({_ROW_TERMS_SQL}),
vocab_size AS (SELECT count(DISTINCT term) AS v FROM row_terms),
grid AS (SELECT i, CAST(round(i * 0.005, 3) AS DOUBLE) AS a FROM range(201) t(i)),
fold_terms AS (
  SELECT t.fold, r.term, sum(CASE WHEN t.indexedLabel = 1 THEN r.c * t.copies ELSE 0 END) AS t1f
  FROM train t JOIN row_terms r USING (line_id) GROUP BY ALL),
all_terms AS (SELECT term, sum(t1f) AS t1 FROM fold_terms GROUP BY term),
folds AS (
  SELECT fold, sum(copies) AS n_f, sum(CASE WHEN indexedLabel = 1 THEN copies ELSE 0 END) AS n1_f
  FROM train GROUP BY fold),
fold_t1 AS (SELECT fold, sum(t1f) AS t1_f FROM fold_terms GROUP BY fold),
ex AS (
  SELECT f.fold, (SELECT sum(n_f) FROM folds) - f.n_f AS n_ex,
         (SELECT sum(n1_f) FROM folds) - f.n1_f AS n1_ex,
         (SELECT sum(t1_f) FROM fold_t1) - coalesce(ft.t1_f, 0) AS t1_ex
  FROM folds f LEFT JOIN fold_t1 ft USING (fold)),
row_terms_ex AS (
  SELECT t.fold, t.line_id, r.c, coalesce(a.t1, 0) - coalesce(f.t1f, 0) AS t1ex
  FROM train t JOIN row_terms r USING (line_id)
  LEFT JOIN all_terms a ON a.term = r.term
  LEFT JOIN fold_terms f ON f.fold = t.fold AND f.term = r.term),
sums AS (
  SELECT x.fold, x.line_id, g.i, sum(x.c * ln(x.t1ex + g.a)) AS s, sum(x.c) AS len
  FROM row_terms_ex x CROSS JOIN grid g GROUP BY ALL),
scores AS (
  SELECT t.fold, t.indexedLabel, t.copies, g.i,
         ln(e.n1_ex + g.a) - ln(e.n_ex + 2 * g.a)
         - CASE WHEN coalesce(s.len, 0) > 0 THEN s.len * ln(e.t1_ex + (SELECT v FROM vocab_size) * g.a) ELSE 0 END
         + coalesce(s.s, 0) AS raw_1
  FROM train t CROSS JOIN grid g JOIN ex e ON e.fold = t.fold
  LEFT JOIN sums s ON s.fold = t.fold AND s.line_id = t.line_id AND s.i = g.i),
pts AS (
  SELECT i, fold, round(raw_1, 9) AS score, sum(copies * indexedLabel) AS tp, sum(copies) AS n
  FROM scores GROUP BY ALL),
cum AS (
  SELECT *, sum(tp) OVER w AS tpc, sum(n) OVER w AS nc, sum(tp) OVER (PARTITION BY i, fold) AS p
  FROM pts WINDOW w AS (PARTITION BY i, fold ORDER BY score DESC)),
areas AS (
  SELECT i, fold, sum((tpc / p - (tpc - tp) / p)
             * (tpc / nc + CASE WHEN nc - n > 0 THEN (tpc - tp) / (nc - n) ELSE tpc / nc END) / 2) AS area
  FROM cum GROUP BY ALL),
means AS (SELECT i, avg(area) AS mean_area FROM areas GROUP BY i)
SELECT CAST(round(i * 0.005, 3) AS DOUBLE) AS smoothing, mean_area,
       i = (SELECT i FROM means ORDER BY round(mean_area, 12) DESC, i LIMIT 1) AS best
FROM means
"""

SPAM_TERM_LIFT_SQL = f"""
WITH coef AS ({_COEFFICIENTS_SQL}), by_term AS (
  SELECT term, max(CASE WHEN indexedLabel = 1 THEN log_prob END) AS spam_log_prob,
         max(CASE WHEN indexedLabel = 0 THEN log_prob END) AS ham_log_prob
  FROM coef GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY spam_log_prob - ham_log_prob DESC, term) AS BIGINT) AS rank,
       term, spam_log_prob, ham_log_prob, spam_log_prob - ham_log_prob AS lift
FROM by_term ORDER BY lift DESC, term LIMIT 20
"""


def coefficients_sql(train_sql: str, smoothing_sql: str) -> str:
    """Naive Bayes coefficients fitted on ``train_sql`` (classified rows) at ``smoothing_sql``."""
    return f"""
WITH train AS ({train_sql}), row_terms AS ({_ROW_TERMS_SQL}),
vocab AS (SELECT DISTINCT term FROM row_terms),
a AS (SELECT CAST(({smoothing_sql}) AS DOUBLE) AS a),
class_rows AS (SELECT indexedLabel, sum(copies) AS n FROM train GROUP BY 1),
class_terms AS (
  SELECT c.indexedLabel, r.term, sum(r.c * c.copies) AS t
  FROM train c JOIN row_terms r USING (line_id) GROUP BY ALL),
class_totals AS (SELECT indexedLabel, sum(t) AS tc FROM class_terms GROUP BY 1)
SELECT cr.indexedLabel, v.term,
       ln((cr.n + a.a) / ((SELECT sum(n) FROM class_rows) + 2 * a.a)) AS log_prior,
       ln((coalesce(ct.t, 0) + a.a) / (tot.tc + (SELECT count(*) FROM vocab) * a.a)) AS log_prob
FROM class_rows cr CROSS JOIN vocab v CROSS JOIN a
JOIN class_totals tot ON tot.indexedLabel = cr.indexedLabel
LEFT JOIN class_terms ct ON ct.indexedLabel = cr.indexedLabel AND ct.term = v.term
"""


def scores_sql(coef_sql: str, lines_sql: str, row_terms_sql: str, keep: str) -> str:
    """Scores of the distinct lines of ``lines_sql`` (``line_id, copies`` and ``keep``),
    whose terms are ``row_terms_sql``, repeated ``copies`` times."""
    return f"""
WITH lines AS ({lines_sql}), row_terms AS ({row_terms_sql}), coef AS ({coef_sql}),
priors AS (
  SELECT max(CASE WHEN indexedLabel = 0 THEN log_prior END) AS p0,
         max(CASE WHEN indexedLabel = 1 THEN log_prior END) AS p1 FROM coef),
lik AS (
  SELECT r.line_id,
         sum(CASE WHEN k.indexedLabel = 0 THEN r.c * k.log_prob ELSE 0 END) AS l0,
         sum(CASE WHEN k.indexedLabel = 1 THEN r.c * k.log_prob ELSE 0 END) AS l1
  FROM row_terms r JOIN coef k USING (term) GROUP BY r.line_id),
scored AS (
  SELECT l.*, p0 + coalesce(l0, 0) AS raw_0, p1 + coalesce(l1, 0) AS raw_1
  FROM lines l CROSS JOIN priors LEFT JOIN lik USING (line_id))
SELECT {keep}, raw_0, raw_1,
       CASE WHEN raw_1 >= raw_0 THEN 1 / (1 + exp(raw_0 - raw_1))
            ELSE exp(raw_1 - raw_0) / (1 + exp(raw_1 - raw_0)) END AS probability,
       CASE WHEN raw_1 > raw_0 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT *, unnest(range(copies)) AS _copy FROM scored)
"""


TUNED_SMOOTHING_SQL = f"SELECT smoothing FROM ({CROSS_VALIDATION_SQL}) WHERE best"
_TRAIN_ROWS_SQL = f"SELECT * FROM ({_CLASSIFIED_SQL}) WHERE split = 'train'"
_TEST_ROWS_SQL = f"SELECT * FROM ({_CLASSIFIED_SQL}) WHERE split = 'test'"
TUNED_COEFFICIENTS_SQL = coefficients_sql(_TRAIN_ROWS_SQL, TUNED_SMOOTHING_SQL)

SAVED_COEFFICIENTS_SQL = f"""
SELECT indexedLabel, term, log_prior, log_prob, ({TUNED_SMOOTHING_SQL}) AS smoothing
FROM ({TUNED_COEFFICIENTS_SQL})
"""

HELD_OUT_SCORES_SQL = scores_sql(
    TUNED_COEFFICIENTS_SQL, _TEST_ROWS_SQL, _ROW_TERMS_SQL, "line_id, indexedLabel"
)

SAVED_MODEL_SCORES_SQL = scores_sql(
    TUNED_COEFFICIENTS_SQL, DISTINCT_LINES_SQL, _ROW_TERMS_SQL, "line_id, label"
)

_STREAM_LINES_SQL = (
    "SELECT line_id, received_at, value AS text, count(*) AS copies FROM stream_lines GROUP BY ALL"
)
_STREAM_TERMS_SQL = f"""
SELECT line_id, token AS term, count(*) AS c
FROM ({tokens_sql(f"SELECT line_id, text FROM ({_STREAM_LINES_SQL})")}) GROUP BY ALL
"""
STREAM_SCORES_SQL = scores_sql(
    TUNED_COEFFICIENTS_SQL, _STREAM_LINES_SQL, _STREAM_TERMS_SQL, "line_id, received_at"
)

TRAINING_METRICS_SQL = f"""
WITH cv AS ({CROSS_VALIDATION_SQL}), held AS ({HELD_OUT_SCORES_SQL}),
sizes AS (SELECT sum(CASE WHEN split = 'train' THEN copies ELSE 0 END) AS train_rows,
                 sum(CASE WHEN split = 'test' THEN copies ELSE 0 END) AS test_rows
          FROM ({_CLASSIFIED_SQL}))
SELECT (SELECT smoothing FROM cv WHERE best) AS best_smoothing,
       (SELECT mean_area FROM cv WHERE best) AS cv_area,
       (SELECT area FROM ({pr_area_sql("SELECT * FROM held", "raw_1")})) AS test_area,
       CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows,
       CAST((SELECT count(DISTINCT term) FROM ({_ROW_TERMS_SQL})) AS INTEGER) AS vocabulary_size
FROM sizes
"""

HELD_OUT_CONFUSION_SQL = f"""
SELECT indexedLabel, prediction, CAST(count(*) AS BIGINT) AS rows FROM ({HELD_OUT_SCORES_SQL}) GROUP BY ALL
"""

SCREENING_SMOOTHING_SQL = f"""
SELECT smoothing FROM ({CROSS_VALIDATION_SQL}) WHERE smoothing > 0 ORDER BY mean_area DESC, smoothing LIMIT 1
"""
_RELAY_LINES_SQL = """
SELECT message_id AS line_id, host, received_at, value AS text, count(*) AS copies FROM relay_messages GROUP BY ALL
"""
_RELAY_TERMS_SQL = f"""
SELECT line_id, token AS term, count(*) AS c
FROM ({tokens_sql(f"SELECT line_id, text FROM ({_RELAY_LINES_SQL})")}) GROUP BY ALL
"""
_SCREENED_MESSAGES_SQL = scores_sql(
    coefficients_sql(_TRAIN_ROWS_SQL, SCREENING_SMOOTHING_SQL), _RELAY_LINES_SQL, _RELAY_TERMS_SQL, "line_id, host, received_at"
)
RELAY_SPAM_SHARE_SQL = f"""
WITH scored AS ({_SCREENED_MESSAGES_SQL})
SELECT host, make_timestamp(epoch_us(received_at) // 15000000 * 15000000) AS batch_start,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(prediction) AS BIGINT) AS spam_lines,
       sum(prediction) / count(*) AS spam_share
FROM scored GROUP BY ALL
"""
RELAY_CONTEXT_LINES_SQL = f"""
SELECT m.line_id AS message_id, m.host, m.received_at AS message_at, l.line_id, l.received_at, l.value
FROM ({_SCREENED_MESSAGES_SQL}) m JOIN stream_lines l ON l.host = m.host
 AND epoch_us(l.received_at) BETWEEN epoch_us(m.received_at) - 5000000 AND epoch_us(m.received_at) + 5000000
WHERE m.prediction = 1
"""
