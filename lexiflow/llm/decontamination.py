"""Benchmark passages in documents, found by shared q-grams and confirmed by alignment.

An item of ``m`` characters that occurs with at most ``k`` edits shares at least
``m + 1 - q (k + 1)`` q-grams with its occurrence (the q-gram lemma), and their
diagonals (place in the document less place in the item) span at most ``k``. So
q-grams are counted in diagonal bands that overlap by half; a band with enough of
them marks a region, and a banded alignment decides whether it is within budget.

Texts are compared as lower-cased letters and digits with single spaces between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each character of an item.
EDIT_SHARE = 0.05
#: Length of a q-gram. At half the characters that there are for each edit, an occurrence
#: within budget always keeps one whole, however short the item and wherever the edits.
Q = 10
#: Characters of items that are searched for in one pass over the documents.
PASS_CHARACTERS = 4_000_000
_TABLE_BITS = 22
#: Added to diagonals to keep them above zero; longer than any text.
_SHIFT = 1 << 32

_CODES = np.arange(0x250)
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, _CODES)], np.uint32)
_PLAIN = np.array([chr(c).isalnum() for c in _CODES])


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the compared form, and each one's place in ``text``.

    Characters beyond the Latin letters are kept as they are, apart from white space.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    latin = codes < len(_CODES)
    low = np.where(latin, codes, 0)
    plain = np.where(latin, _PLAIN[low], (codes < 0x2000) | (codes > 0x206F) & (codes != 0x3000))
    kept = plain.copy()
    kept[1:] |= plain[:-1]
    places = np.flatnonzero(kept)
    return np.where(plain, np.where(latin, _LOWER[low], codes), 32)[places].astype(np.uint32), places


def _grams(codes: np.ndarray) -> np.ndarray:
    """The q-gram at each place, five bits a character; different q-grams may rarely look the same."""
    if len(codes) < Q:
        return np.zeros(0, np.int64)
    bits = (codes ^ (codes >> 5)).astype(np.int64) & 31
    pairs = bits[:-1] << 5 | bits[1:]
    fours = pairs[:-2] << 10 | pairs[2:]
    return (fours[:-6] << 20 | fours[4:-2]) << 10 | pairs[8:]


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def aligned(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """The occurrence of ``item`` in ``region`` with fewest edits, as ``(edits, start, end)``, if within ``budget``."""
    whole, part = region.tobytes(), item.tobytes()
    exact = whole.find(part)
    while exact > 0 and exact % 4:  # found across code points
        exact = whole.find(part, exact + 1)
    if exact >= 0:
        return 0, exact // 4, exact // 4 + len(item)
    # Only diagonals on which an occurrence within budget can lie: its place in the region less that in the item.
    n, band = len(region), np.arange(len(region) - len(item) + 2 * budget + 1)
    if not len(band):
        return None
    # Edits and start travel as one number, so the minimum carries both.
    edit, far = n + 1, (len(item) + n + 1) * (n + 1)
    outside = np.full(budget, far)
    padded, barred = np.concatenate([outside, region, outside]), np.concatenate([outside, np.zeros(n, np.int64), outside])
    both = np.where((band >= budget) & (band <= n + budget), band - budget, far)
    for i, c in enumerate(item):
        met = slice(i, i + len(band))
        step = np.minimum(both + (padded[met] != c) * edit + barred[met], np.append(both[1:], far) + edit)
        both = np.minimum.accumulate(step - band * edit) + band * edit
        if both.min() // edit > budget:
            return None
    end = int((both // edit).argmin())
    return int(both[end] // edit), int(both[end] % edit), end + len(item) - budget


class Index:
    """The q-grams of benchmark items, ready for searching documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.codes = [i for i, _ in items], [normalise(t)[0] for _, t in items]
        self.codes = [c[:-1] if len(c) and c[-1] == 32 else c for c in self.codes]
        grams = [_grams(c) for c in self.codes]
        size = np.array([len(g) for g in grams], np.int64)
        self.budget = np.array([int(EDIT_SHARE * len(c)) for c in self.codes], np.int64)
        # Items shorter than a q-gram have none to share.
        self.least = np.maximum(1, size - Q * self.budget)
        flat = np.concatenate([*grams, np.zeros(0, np.int64)])
        order = np.argsort(flat, kind="stable")
        self.grams, self.item = flat[order], np.repeat(np.arange(len(items)), size)[order]
        self.place = np.concatenate([*(np.arange(n) for n in size), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.present = np.zeros(1 << _TABLE_BITS, bool)
        self.present[_slot(flat)] = True

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """Occurrences as ``(item, start, end, edits)``, places in characters of ``text``."""
        codes, places = normalise(text)
        grams = _grams(codes)
        at = np.flatnonzero(self.present[_slot(grams)])
        first, last = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], "right")
        count = last - first
        if count.sum() < self.least.min(initial=1 << 60):
            return []
        at, posting = np.repeat(at, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[posting]
        # Each band reaches over the next one, so the diagonals of an occurrence lie whole in one of them.
        band = (at - self.place[posting] + _SHIFT) // np.maximum(16, self.budget[item] + 1)
        keys, sizes = np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)
        keys = keys[sizes >= self.least[keys >> 40]]
        found = {}
        for i, b in zip(keys >> 40, keys & (1 << 40) - 1):
            w, wanted, budget = max(16, self.budget[i] + 1), self.codes[i], int(self.budget[i])
            low = max(0, int(b) * int(w) - _SHIFT - budget)
            high = min(len(codes), (int(b) + 2) * int(w) - _SHIFT + len(wanted) + budget)
            hit = aligned(wanted, codes[low:high], budget)
            if hit:
                start, end = int(places[low + hit[1]]), int(places[low + hit[2] - 1]) + 1
                found[self.ids[i], start, end] = hit[0]
        return [(i, s, e, n) for (i, s, e), n in sorted(found.items(), key=str)]


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for each benchmark item found in ``docs(doc_id, text)``.

    ``benchmark(item_id, text)`` is searched for in passes of a bounded number of
    characters, each over all documents. ``start`` and ``end`` count characters of the
    document. Items whose compared form is shorter than a q-gram, null items and null
    texts match nothing; clean documents have no row. Equal items are each reported, as are
    items in documents whose id is repeated or null.
    """
    spark, out = docs.sparkSession, "doc_id long, item_id long, start long, end long, edits int"
    items = benchmark.filter("text IS NOT NULL").select("item_id", "text")

    def searching(index):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(None if none else d, *hit) for d, none, t in zip(batch.doc_id, batch.unnamed, batch.text) if t for hit in index.value.search(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"], dtype=object).astype("Int64")

        return run

    # A column of integers with nulls would reach pandas as floats and lose digits.
    searched = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "text")
    result, waiting, size = spark.createDataFrame([], out), [], 0

    def one_pass(result: DataFrame) -> DataFrame:
        index = spark.sparkContext.broadcast(Index(waiting))
        return result.union(searched.mapInPandas(searching(index), out))

    for item_id, text in items.toLocalIterator():
        if waiting and size + len(text) > PASS_CHARACTERS:
            result, waiting, size = one_pass(result), [], 0
        waiting.append((item_id, text))
        size += len(text)
    return one_pass(result) if waiting else result
