"""Language identification with spans for mixed texts.

The script of a word leaves the languages that are written in it; character n-grams
learned from labelled texts score the word for each of them. Viterbi decoding with a
penalty for every switch then labels runs of words, so a quotation of some length
gets its own language and a single odd word does not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text import blocks, parts, word_ngrams

BUCKETS, SIZES = 1 << 16, (1, 2, 3, 4)
#: What a switch of language costs, in the words' log-likelihoods.
SWITCH = 8.0
#: Share of a language's words from which on a script counts as its own.
SCRIPT_SHARE = 0.02
REMEMBERED = 400_000
UNKNOWN = "und"

#: First code points of script ranges, in order, and the script from there on.
_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"), (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"),
    (0x31F0, "Kana"), (0x3200, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
)
SCRIPTS = sorted({name for _, name in _RANGES})
_STARTS = np.array([start for start, _ in _RANGES])
_SCRIPT_OF = np.array([SCRIPTS.index(name) for _, name in _RANGES])

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    words = _WORD.findall(text.lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    # Digits such as superscripts end a word too.
    return "".join([c if c.isalpha() else " " for c in " ".join(words)]).split()


def _scripts(words: Sequence[str]) -> np.ndarray:
    firsts = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    return _SCRIPT_OF[np.searchsorted(_STARTS, firsts, "right") - 1]


@dataclass
class Model:
    """Log-likelihoods of n-gram buckets by language, and the scripts that each language uses."""

    languages: list[str]
    likelihoods: np.ndarray  # buckets x languages
    scripts: np.ndarray  # scripts x languages

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """For each word its log-likelihood by language, at most 0: the best language has 0."""
        owner, bucket = word_ngrams(words, BUCKETS, SIZES)
        size = np.bincount(owner, minlength=len(words))
        scores = np.stack([np.bincount(owner, self.likelihoods[bucket, k], len(words)) / np.sqrt(size) for k in range(len(self.languages))], 1)
        possible = self.scripts[_scripts(words)]
        scores = np.where(possible | ~possible.any(axis=1, keepdims=True), scores, -np.inf)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -SWITCH)


def spans(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The best labelling of the words as ``(start, end, language index)`` runs."""
    n, totals = len(scores), scores.sum(axis=0)
    best = int(totals.argmax())
    # A path of m runs pays m - 1 switches. If no run gains more than a switch costs, and the first
    # and the last together don't either, no path beats the best single language.
    gains = np.cumsum(scores - scores[:, [best]], axis=0)
    before = np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), gains]), axis=0)[:-1]
    rise = gains - before
    if rise.max() <= SWITCH and gains.max() + rise[-1].max() <= SWITCH:
        return [(0, n, best)]
    state, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(state)), key=state.__getitem__)
        floor = state[top] - SWITCH
        back.append([k if s >= floor else top for k, s in enumerate(state)])
        state = [max(s, floor) + r for s, r in zip(state, row)]
    at = max(range(len(state)), key=state.__getitem__)
    runs, end = [], n
    for i in range(n - 1, 0, -1):
        came = back[i - 1][at]
        if came != at:
            runs.append((i, end, at))
            at, end = came, i
    return [*reversed([*runs, (0, end, at)])]


def _ngram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.text.tolist()
        for start, end in blocks(texts, 8 << 20):
            by_language: dict[str, Counter] = {}
            for lang, text in zip(batch.lang.iloc[start:end], texts[start:end]):
                by_language.setdefault(lang, Counter()).update(words_of(text))
            for lang, words in by_language.items():
                if words:
                    counts = np.zeros(BUCKETS + len(SCRIPTS))
                    for names in parts(list(words)):
                        n = np.array([words[w] for w in names], float)
                        owner, bucket = word_ngrams(names, BUCKETS, SIZES)
                        counts += np.concatenate([np.bincount(bucket, n[owner], BUCKETS), np.bincount(_scripts(names), n, len(SCRIPTS))])
                    place = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": lang, "place": place, "n": counts[place].astype(np.int64)})


def fit(labelled: DataFrame) -> Model:
    """Learns from every row of ``labelled(text, lang)``; null texts and languages teach nothing.

    What comes back to the driver is one number per language and n-gram bucket.
    """
    counts = (labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInPandas(_ngram_counts, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.lang.unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts.place, counts.lang.map(languages.index).astype(int)] = counts.n
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return Model(languages, np.log(grams / grams.sum(axis=0)), scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_pred`` is the language of most words, ``score`` their share. ``lang_spans``
    lists runs of words as ``struct<first, words, lang>``, words counted from 0. A text that
    is null or has no letter gets ``und``, 0 and no runs, as does every text if
    the model knows no language. Columns of those names in ``docs`` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, runs array<struct<first: int, words: int, lang: string>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        table = np.zeros((0, 0))
        names = sent.value.languages
        for batch in batches:
            rows, texts = [], batch.tolist()
            for start, end in blocks(texts, 4 << 20):
                if len(known) > REMEMBERED:
                    known = {}
                split = [words_of(t) if names else [] for t in texts[start:end]]
                new = list({w for words in split for w in words}.difference(known))
                if new:
                    scores = np.concatenate([sent.value.word_scores(part) for part in parts(new)])
                    table = np.vstack([table, scores]) if known else scores
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                for words in split:
                    if not words:
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    found = spans(table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))])
                    share = np.bincount([k for _, _, k in found], [b - a for a, b, _ in found]) / len(words)
                    rows.append((names[share.argmax()], float(share.max()), [{"first": a, "words": b - a, "lang": names[k]} for a, b, k in found]))
            yield pd.DataFrame(rows, columns=["lang", "score", "runs"])

    found = docs.withColumn("_language", run("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score"), "lang_spans": F.col("_language.runs")}).drop("_language")
