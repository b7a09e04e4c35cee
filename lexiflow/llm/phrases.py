"""Phrases whose words belong together, mined from counts of the longest word windows alone.

From every word on, the window of the longest phrase length is taken: the word and the
ones that follow it in its piece of text, padded at the piece's end. Only these windows are
counted. Spark's ROLLUP then drops their last words one by one and adds up, which gives the
counts of all shorter phrases without ever listing them in the texts.

Windows are many, so they are kept small. Each task counts its own first. Frequent words, a
fixed number at most, go by short names, and others are spelled out, unless the names cover
all words that are frequent enough for a phrase: then a window ends before any other word.
Once counted, rare windows are folded into their beginnings before the ROLLUP.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import freeze

#: Words in the longest phrase.
LONGEST = 3
#: Bytes of text whose windows a task counts at once, about.
BLOCK_BYTES = 4 << 20
UNKNOWN = "und"

#: Frequent words that get a short name, at most, and the longest of them in bytes, so that all fit in a task.
NAMED, NAMED_BYTES = 1 << 19, 64

#: Marks a spelled-out word, and a piece's end. No word holds it, as texts are cut there.
_CUT = "."
#: A-Z become lower case, what ends a piece the cut, and tabs spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
#: Characters of short names, two or three bytes each.
_LETTERS = [chr(c) for c in [*range(0xA1, 0x2000), *range(0x2100, 0x3000), *range(0x3001, 0xD800)]]


def _name(i: int) -> str:
    """One character for the first words, two for the others."""
    return _LETTERS[i] if i < len(_LETTERS) else _LETTERS[i // len(_LETTERS) - 1] + _LETTERS[i % len(_LETTERS)]


def _words(texts: list[bytes]) -> pa.Array:
    """The words of ``texts``, with the cut as a word of its own wherever a piece ends."""
    joined = b".".join([*texts, b""]).translate(_PLAIN).replace(b".", b" . ")
    words = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten()
    return words.filter(pc.not_equal(words, b""))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language, in blocks that together hold about BLOCK_BYTES."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            data = text.encode()
            waiting.setdefault(lang, []).append(data)
            size += len(data)
            if size > BLOCK_BYTES:
                yield from waiting.items()
                waiting, size = {}, 0
    yield from waiting.items()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _by_language(batches):
        counts = pc.value_counts(_words(texts))
        yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])


def _window_counts(words: pd.Series, complete: bool):
    """``(lang, head, last, n)``: windows by their named words, the last one apart.

    Where ``words`` are ``complete``, no other word can be part of a phrase.
    """
    known, short = pa.array(words, pa.string()), pa.array(map(_name, range(len(words))), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            coded = _words(texts).dictionary_encode()
            distinct = coded.dictionary.cast(pa.string())
            at = pc.index_in(distinct, known)
            spelled = pc.binary_join_element_wise(_CUT, distinct, "")
            written = pc.coalesce(short.take(at), pa.scalar(None, pa.string()) if complete else spelled)
            ends = pc.or_(pc.equal(distinct, _CUT), pc.is_null(written)).to_numpy(zero_copy_only=False)
            cut = pc.index(distinct, _CUT).as_py()

            word = coded.indices.to_numpy().astype(np.int64)
            following, ended = [], np.zeros(len(word), bool)
            for step in range(LONGEST):
                ahead = np.append(word[step:], np.full(min(step, len(word)), cut))
                ended = ended | ends[ahead]
                following.append(np.where(ended, -1, ahead)[word != cut])
            # Numbers of ever longer beginnings stay below the number of words, so pairs fit in 64 bits.
            number = np.zeros(len(following[0]), np.int64)
            for column in following:
                number = pd.factorize(number << 32 | column + 1)[0]
            counts = np.bincount(number)
            first = np.empty(len(counts), np.int64)
            first[number[::-1]] = np.arange(len(number))[::-1]
            for start in range(0, len(counts), 1 << 16):
                chosen = first[start : start + (1 << 16)]
                parts = [pc.fill_null(written.take(pa.array(c[chosen], mask=c[chosen] < 0)), "") for c in following]
                head = pc.utf8_rtrim(pc.binary_join_element_wise(*parts[:-1], " "), " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(chosen)), head, parts[-1], pa.array(counts[start : start + (1 << 16)])], ["lang", "head", "last", "n"])

    return run


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences by language of all phrases of up to LONGEST words that have ``least`` of them, and of all words.

    Returns ``(lang, w1, w2, w3, n)``, with null for the words that a shorter phrase lacks,
    and ``(lang, total)``. ``texts`` has ``lang`` and ``text`` without nulls.
    """
    counts = texts.mapInArrow(_word_counts, "word string, n long").filter(F.col("word") != _CUT)
    common = counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    named = common.withColumn("short", F.octet_length("word") <= NAMED_BYTES).orderBy(F.desc("short"), F.desc("n"), "word").limit(NAMED)
    named = named.select(F.when(F.col("short"), F.col("word")).alias("word")).toPandas().word
    words = named.dropna()

    windows = texts.mapInArrow(_window_counts(words, len(words) == len(named) < NAMED), "lang string, head string, last string, n long")
    # Windows with the same head meet in one task, where all but the frequent ones are folded.
    counted = windows.repartition("lang", "head").groupBy("lang", "head", "last").agg(F.sum("n").alias("n"))
    rare = F.when((F.col("n") < least) | (F.col("last") == ""), F.col("n")).otherwise(0)
    heads = counted.groupBy("lang", "head").agg(F.sum("n").alias("all"), F.sum(rare).alias("n"))
    beginning = F.when(F.col("all") >= least, F.col("head")).otherwise(F.substring_index("head", " ", 1)).alias("head")
    folded = heads.select("lang", beginning, "n").groupBy("lang", "head").agg(F.sum("n").alias("n")).select("lang", "head", F.lit("").alias("last"), "n")
    longest = counted.filter(F.when(F.col("n") >= least, F.col("last") != "").otherwise(False))

    columns = [f"w{i + 1}" for i in range(LONGEST)]
    padded = [F.coalesce(F.get(F.split("head", " "), F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns[:-1])]
    sums = longest.union(folded).select("lang", *padded, F.col("last").alias(columns[-1]), "n").rollup("lang", *columns).agg(F.sum("n").alias("n"))
    # Null stands for the words that ROLLUP has dropped; what is padded is no phrase of that length.
    phrases = sums.filter("lang IS NOT NULL")
    for c in columns:
        phrases = phrases.filter(F.col(c).isNull() | (F.col(c) != ""))
    found = freeze(phrases.filter((F.col("n") >= least) | F.col("w1").isNull()))

    names = pd.DataFrame({"name": [_name(i) for i in range(len(words))], "word": words.to_numpy()}, dtype=object)
    spelled = found.sparkSession.createDataFrame(names, "name string, word string")
    phrases = found.filter("w1 IS NOT NULL")
    for c in columns:
        phrases = phrases.join(F.broadcast(spelled), F.col(c) == F.col("name"), "left").withColumn(c, F.coalesce("word", F.substring(c, 2, 1 << 30))).drop("name", "word")
    return phrases, found.filter("w1 IS NULL").select("lang", F.col("n").alias("total"))


def cut_score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 a a / (left right))`` in exact arithmetic."""
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(38,0)"), wide(left) * wide(right))


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two to LONGEST words of each language.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty).
    Words are lower-cased in A-Z and lie between spaces and tabs; phrases don't reach over
    ``. , ; : ! ?`` and line ends. ``a`` counts a phrase, which needs ``least``; ``l`` and
    ``r`` the two parts at its weakest cut, whose score is ``floor(1000000 a a / (l r))``;
    ``n`` all words. A phrase goes if a longer one holds it and has ``covered_percent`` of its
    count. Ties in score go to the larger ``a``, then by phrase. No texts give no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = phrase_counts(texts, least)
    words = F.array_compact(F.array(*[f"w{i + 1}" for i in range(LONGEST)]))
    counted = freeze(phrases.select("lang", words.alias("words"), F.col("n").alias("a")).withColumn("phrase", F.array_join("words", " ")))
    parts = counted.select("lang", "phrase", "a")
    candidates = counted.filter(F.size("words") > 1)

    # Every cut of a candidate, then the counts of its two sides.
    beginning, rest = (F.array_join(s, " ") for s in (F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, F.size("words"))))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select("lang", "phrase", "a", "k", beginning.alias("left"), rest.alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    weakest = cuts.withColumn("score", cut_score("a", "l", "r")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # What lies inside a longer candidate, with the largest count of such.
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    covers = candidates.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(covers, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    # One row per language.
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score"))
