"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a passage's
that of its words, and a linear softmax over it tells toxic from clean. Embeddings
and softmax are trained together, so a misspelling that the training texts lack
still lies near the word it shares most n-grams with.

A text is judged by its passages, as a few words decide: its score is that of the
most toxic one. Training alternates: each toxic text teaches the passage that the
current model finds most toxic, each clean text teaches all of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text import blocks, parts, word_ngrams

BUCKETS, SIZES, DIMENSIONS = 1 << 17, (3, 4, 5), 8
PASSAGE_WORDS = 20
#: Texts that an n-gram must occur in to be learned, and the pull of embeddings towards zero.
LEAST_TEXTS, DECAY = 3, 1e-5
#: Labelled texts that training takes at most, the same ones each time.
TRAINING_ROWS = 4000
#: Words of the training texts that a step works on at once.
STEP_WORDS = 1 << 20
REMEMBERED = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


@dataclass
class Model:
    """A passage's logit is ``bias`` plus the mean of its words', each the mean of its n-grams' ``weights``.

    That is the embeddings times the difference of the softmax's two rows.
    """

    weights: np.ndarray
    bias: float

    def word_logits(self, words: Sequence[str]) -> np.ndarray:
        owner, bucket = word_ngrams(words, BUCKETS, SIZES)
        return np.bincount(owner, self.weights[bucket], len(words)) / np.bincount(owner, minlength=len(words))


def _document_frequency(word: np.ndarray, doc: np.ndarray, owner: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """In how many documents each n-gram bucket occurs, counting a document once per word that holds it.

    A bucket's count stops mattering at LEAST_TEXTS, so words of one document that share n-grams count as one.
    """
    least, most = np.full(BUCKETS, np.iinfo(np.int64).max), np.full(BUCKETS, -1)
    docs_of_word = np.bincount(word, minlength=owner.max() + 1)
    first = np.full(len(docs_of_word), np.iinfo(np.int64).max)
    last = np.full(len(docs_of_word), -1)
    np.minimum.at(first, word, doc)
    np.maximum.at(last, word, doc)
    np.minimum.at(least, bucket, first[owner])
    np.maximum.at(most, bucket, last[owner])
    return np.where(most > least, np.bincount(bucket, docs_of_word[owner], BUCKETS), 1)


def passages(n: int) -> np.ndarray:
    """Starts of the passages of a text of ``n`` words; the last takes what is left over."""
    return np.arange(max(1, n // PASSAGE_WORDS)) * PASSAGE_WORDS


def _chance(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(texts: Sequence[str], toxic: Sequence[int], steps: int = 150, rate: float = 0.05, seed: int = 0) -> Model:
    """Fits embeddings and softmax in numpy. Without texts of both classes the model scores every text alike, without any below 0.5."""
    toxic = np.asarray(toxic, bool)
    model = Model(np.zeros(BUCKETS), float(np.log((toxic.sum() + 1) / ((~toxic).sum() + 2))))
    index: dict[str, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in words_of(t)], np.int32) for t in texts]
    if toxic.all() or not toxic.any() or not index:
        return model
    vocabulary = list(index)
    del index
    grams, start = [], 0
    for part in parts(vocabulary):
        word, gram = word_ngrams(part, BUCKETS, SIZES)
        grams.append(((word + start).astype(np.int32), gram.astype(np.int32)))
        start += len(part)
    owner, bucket = (np.concatenate(column) for column in zip(*grams))
    del grams
    share = (1 / np.bincount(owner))[owner].astype(np.float32)
    # N-grams of a few texts only say more about those texts than about toxicity.
    distinct = [np.unique(d) for d in docs]
    common = _document_frequency(np.concatenate(distinct), np.repeat(np.arange(len(docs)), [len(d) for d in distinct]), owner, bucket) >= LEAST_TEXTS
    owner, share = owner[common[bucket]], share[common[bucket]]
    used, bucket = np.unique(bucket[common[bucket]], return_inverse=True)
    if not len(used):
        return model

    # Passages as (passage, word) pairs.
    pair_passage, pair_word, length, doc_of = [], [], [], []
    for d, words in enumerate(docs):
        starts = passages(len(words))
        place = np.minimum(np.arange(len(words)) // PASSAGE_WORDS, len(starts) - 1)
        pair_passage.append((place + len(length)).astype(np.int32))
        pair_word.append(words)
        length += np.maximum(1, np.bincount(place, minlength=len(starts))).tolist()
        doc_of += [d] * len(starts)
    pair_passage, pair_word = np.concatenate(pair_passage), np.concatenate(pair_word)
    length, doc_of = np.array(length), np.array(doc_of)
    first = np.searchsorted(doc_of, np.arange(len(docs)))
    steps_over = [slice(i, i + STEP_WORDS) for i in range(0, len(pair_word), STEP_WORDS)]

    def summed(to: np.ndarray, of: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """Sums of ``values[of]`` by ``to``, over all pairs."""
        return sum((np.bincount(to[s], values[of[s]], size) for s in steps_over), np.zeros(size))

    random = np.random.default_rng(seed)
    embeddings, softmax, bias = random.normal(0, 0.1, (len(used), DIMENSIONS)), random.normal(0, 0.1, DIMENSIONS), 0.0
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (embeddings, softmax, np.zeros(1))]
    target = toxic[doc_of].astype(float)
    for step in range(1, steps + 1):
        # The softmax is linear: a word's logit is the mean of its n-grams' logits.
        by_word = np.bincount(owner, (embeddings @ softmax)[bucket] * share, len(vocabulary))
        logits = summed(pair_passage, pair_word, by_word, len(length)) / length + bias
        # Clean texts: every passage. Toxic texts: the most toxic passage; in the first steps all, to find out which.
        weight = np.ones(len(length))
        if step > steps // 5:
            most = np.maximum.reduceat(logits, first)
            weight = np.where((target == 0) | (logits >= most[doc_of]), 1.0, 0.0)
        weight = np.where(target == 1, weight / (weight * target).sum(), weight / (weight * (1 - target)).sum())
        error = (_chance(logits) - target) * weight
        by_word = summed(pair_word, pair_passage, error / length, len(vocabulary))
        by_bucket = np.bincount(bucket, by_word[owner] * share, len(used))
        gradients = (by_bucket[:, None] * softmax + DECAY * embeddings, by_bucket @ embeddings, np.array([error.sum()]))
        values = [embeddings, softmax, np.array([bias])]
        for value, gradient, (mean, square) in zip(values, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        bias = float(values[2][0])
    model.weights[used] = embeddings @ softmax
    model.bias = bias
    return model


class Scorer:
    """Scores texts with a model, working out each distinct word once."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def __call__(self, texts: Sequence[str | None]) -> list[float]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [words_of(t) for t in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        if new:
            self.known.update([pair for part in parts(new) for pair in zip(part, self.model.word_logits(part).tolist())])
        scores = []
        for words in split:
            most = 0.0
            if words:
                starts = passages(len(words))
                sums = np.add.reduceat(np.fromiter(map(self.known.__getitem__, words), float, len(words)), starts)
                most = (sums / np.diff(np.append(starts, len(words)))).max()
            scores.append(float(_chance(self.model.bias + most)))
        return scores


def _train_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sample = pd.concat([pd.DataFrame({"text": pd.Series(dtype=object), "toxic": []}), *batches])
    model = train(sample.text.tolist(), sample.toxic.tolist())
    yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Trains on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 1 or 0.

    Beyond ``rows`` labels, those with the lowest hash of ``doc_id`` count; only their texts
    are fetched, and read whole by one task, so the driver gets the model only. Null texts
    and labels teach nothing. Without any label no text is found toxic.
    """
    chosen = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    trained = sample.repartition(1).mapInPandas(_train_in_task, "weights binary, bias double").first()
    return Model(np.frombuffer(trained.weights), trained.bias) if trained else train([], [])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from a score of 0.5).

    Reads the whole of ``text``. Null, empty and wordless texts get the score of an
    average passage of no words. Columns of those names in ``docs`` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(sent.value)
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([s for start, end in blocks(texts, 4 << 20) for s in scorer(texts[start:end])], dtype=float)

    return docs.withColumn("score", run("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
