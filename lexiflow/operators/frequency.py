"""Word statistics: splitting lines into words, counting them and ranking them.

Counting is one aggregation with a map-side partial count, so frequent words (or
lines repeated many times by one source) are folded before the shuffle. The top
k is a bounded ``TakeOrderedAndProject`` (per group: a window group limit that
also runs before the shuffle); the full ranking uses ``ordering.global_rank``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import split_words
from lexiflow.operators.ordering import global_rank


def explode_words(
    lines: DataFrame, text_col: str = "value", keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """One row per word of each line: ``keep`` columns, ``position`` (0-based) and ``word``.

    Words are split at runs of white space, commas and full stops; the leading empty
    word is kept and trailing empty words are dropped; case is kept.
    """
    return lines.select(
        *keep, F.posexplode(split_words(F.col(text_col))).alias("position", "word")
    )


def lowercase_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Lower-case each word by the full Unicode mapping (no locale rules)."""
    return words.withColumn(word_col, F.lower(F.col(word_col)))


def line_words(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Lower-cased words of each line, without positions: the input of every count."""
    return lines.select(
        *keep, F.explode(F.transform(split_words(F.col(text_col)), F.lower)).alias("word")
    )


def keyed_frequency(
    words: DataFrame, word_col: str = "word", keys: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """``word, frequency``: occurrences per word (per ``keys`` group), optionally weighted."""
    total = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    return words.groupBy(*keys, word_col).agg(total.cast("long").alias("frequency"))


def word_frequencies(lines: DataFrame, text_col: str = "value", drop_empty: bool = False) -> DataFrame:
    """Frequencies of the lower-cased words of ``lines``; the empty word counts unless dropped."""
    words = line_words(lines, text_col)
    if drop_empty:
        words = words.filter(F.col("word") != "")
    return keyed_frequency(words)


def frequency_sort(freq: DataFrame) -> DataFrame:
    """All words with ``rank``: 1-based, by descending frequency, ties by word."""
    ranked = global_rank(freq, [F.desc("frequency"), F.asc("word")])
    return ranked.select("rank", "word", "frequency")


def top_k(freq: DataFrame, k: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent words (per ``keys`` group) with ``rank``; ties by word."""
    order = [F.desc("frequency"), F.asc("word")]
    if not keys:
        head = freq.orderBy(*order).limit(k)
        ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
        return ranked.select("rank", "word", "frequency")
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = freq.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= k)
    return ranked.select(*keys, "rank", "word", "frequency")
