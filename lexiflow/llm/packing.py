"""Packing tokenized documents into fixed windows with little padding.

Documents are cut into whole windows and a remainder. How many remainders there
are of each length is a table of at most one row per length, whatever the corpus.
From it a plan is made by minimum bin slack: a subset-sum over bitsets finds the
multiset of lengths that fills a window closest to capacity, and the window is
repeated as often as the counts allow. If the best window still has a gap, one
more remainder is cut to close it and its rest goes back to the table. Remainders
then look up their place by length and by their rank among those of that length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiflow.llm.text import blocks, tokenizer
from lexiflow.session import freeze

WINDOW = 1024
#: Pieces of one length that are ranked in one task, about.
RANK_ROWS = 500_000
#: Encoded words that a task remembers, about.
REMEMBERED = 300_000

#: Words that are encoded as one text.
RUN_WORDS = 100

#: Two spaces, and white space other than space and line feed, as tokenizers see it.
_OTHER_SPACE = ["  ", *map(chr, [
    9, *range(0x0B, 0x0E), *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])]
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"
_END_MARKS = frozenset(",.;:!?")


class Encoder:
    """Token ids of texts for a byte-level tokenizer, each distinct word encoded once.

    Byte-level pre-tokens take a single space together with the word after it, so a
    text with single spaces only is the chain of its words, each after a space but
    the first. Other texts are encoded whole. Letters and the marks after them are
    pre-tokens of their own too, so ``word,`` is ``word`` and a mark.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizer(definition)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self.after_space = np.zeros(size, bool)
        self.after_space[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True
        self.marks = dict(zip(_END_MARKS, self._encode(list(_END_MARKS))))
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.dtype.itemsize == 2 else "I"
        return [array(code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space. Runs of words are told apart by their tokens that begin with one."""
        runs = [words[i : i + RUN_WORDS] for i in range(0, len(words), RUN_WORDS)]
        data = b"".join(self._encode(["".join([f" {w}" for w in run]) for run in runs]))
        starts = np.flatnonzero(self.after_space[np.frombuffer(data, self.dtype)])
        if len(starts) != len(words):  # a tokenizer that gives the space a token of its own, or none
            return self._encode([f" {w}" for w in words])
        places = [*(starts * self.dtype.itemsize).tolist(), len(data)]
        return [data[a:b] for a, b in zip(places, places[1:])]

    def _learn(self, words: set[str]) -> None:
        marked = [w for w in words if w[-1:] in _END_MARKS and w[-2:-1].isalnum() and w[-2].isascii()]
        plain = list((words.difference(marked) | {w[:-1] for w in marked}).difference(self.known))
        self.known.update(zip(plain, self._encode_words(plain)))
        self.known.update([(w, self.known[w[:-1]] + self.marks[w[-1]]) for w in marked])

    def ids(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [None if any(s in t for s in _OTHER_SPACE) else t.split(" ") for t in texts]
        self._learn({w for words in split if words for w in words[1:]}.difference(self.known))
        known = self.known
        heads = self._encode([words[0] if words else t for words, t in zip(split, texts)])
        return [head + b"".join(map(known.__getitem__, words[1:])) if words else head for head, words in zip(heads, split)]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _pieces(definition: str, end_id: int, window: int, keep_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition)
        for batch in batches:
            texts = [t or "" for t in batch.text]
            for first, last in blocks(texts):
                rows = []
                for doc_id, data in zip(batch.doc_id.iloc[first:last], encoder.ids(texts[first:last])):
                    ids = np.append(np.frombuffer(data, encoder.dtype), encoder.dtype.type(end_id))
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        kept = piece.astype("<u4").tobytes() if keep_ids or len(piece) < window else None
                        if kept and not keep_ids and encoder.dtype.itemsize == 2:
                            kept = piece.tobytes()
                        rows.append((doc_id, start, len(piece), _checksum(piece), len(ids), kept))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return run


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``capacity`` from below."""
    reached, steps, full = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, key=lambda n: (-counts[n] * n, n)):
        left, step = min(counts[length], capacity // length), 1
        while left:
            take = min(step, left)
            grown = reached | reached << take * length & full
            if grown != reached:
                steps.append((reached, length, take))
                reached = grown
            left, step = left - take, step * 2
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def plan(counts: dict[int, int], window: int = WINDOW) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of ranks.

    In a run that begins at ``rank``, each window takes ``per`` pieces and windows
    are numbered from ``sequence``; ``offset`` is where the first of them begins.
    If ``cut`` is above zero, a piece gives only that many tokens to the window and
    its rest is a piece of its own, ranked from ``rest_rank`` among its new length.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        chosen = best_fill(left, window)
        gap = window - sum(n * k for n, k in chosen.items())
        spare = [n for n in left if n > gap and left[n] > chosen.get(n, 0)] if gap else []
        cut = max(spare, key=lambda n: left[n] - chosen.get(n, 0)) if spare else 0
        need = chosen | ({cut: chosen.get(cut, 0) + 1} if cut else {})
        times = min(left[n] // k for n, k in need.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n, used[n], k, sequence, offset, 0, 0))
            used[n] += k * times
            left[n] -= k * times
            offset += n * k
        if cut:
            rest = cut - gap
            runs.append((cut, used[cut], 1, sequence, offset, gap, used.get(rest, 0) + left.get(rest, 0)))
            used[cut] += times
            left[cut] -= times
            used.setdefault(rest, 0)
            left[rest] = left.get(rest, 0) + times
        left = {n: c for n, c in left.items() if c}
        sequence += times
    return pd.DataFrame(runs, columns=["length", "rank", "per", "sequence", "offset", "cut", "rest_rank"], dtype="int64").sort_values(["length", "rank"])


def _place(runs: pd.DataFrame, small_ids: bool, keep_ids: bool):
    shift = 1 << 44
    keys = (runs.length * shift + runs["rank"]).to_numpy()
    table = runs.to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            while len(batch):
                length, rank = batch.length.to_numpy(), batch["rank"].to_numpy()
                _, first, per, sequence, offset, cut, rest_rank = table[np.searchsorted(keys, length * shift + rank, "right") - 1].T
                turn, slot = (rank - first) // per, (rank - first) % per
                placed = batch.assign(sequence_id=sequence + turn, offset=offset + slot * length)
                cuts = np.flatnonzero(cut)
                rest = batch.iloc[cuts].copy()
                if len(cuts):
                    dtype = "<u2" if small_ids else "<u4"
                    heads, tails = [], []
                    for ids, n in zip(rest.ids, cut[cuts]):
                        both = np.frombuffer(ids, dtype)
                        heads.append(both[:n])
                        tails.append(both[n:])
                    for frame, parts in ((placed, heads), (rest, tails)):
                        at = cuts if frame is placed else np.arange(len(cuts))
                        for column, values in (("length", [len(p) for p in parts]), ("ids_crc32", [_checksum(p) for p in parts]), ("ids", [p.tobytes() for p in parts])):
                            frame.iloc[at, frame.columns.get_loc(column)] = values
                    rest["start"] += cut[cuts]
                    rest["rank"] = rest_rank[cuts] + turn[cuts]
                yield placed.drop(columns=["rank"] if keep_ids else ["rank", "ids"])
                batch = rest

    return run


def pack(docs: DataFrame, definition: str, end_id: int = 0, window: int = WINDOW, keep_ids: bool = True) -> DataFrame:
    """Every token of ``docs(doc_id, text)`` placed in a window; one row per piece.

    A document is its text's ids, without added special tokens, and then ``end_id``.
    Returns ``doc_id, start, length, ids_crc32, doc_tokens``, with ``keep_ids`` the
    piece's ``ids`` (unsigned little-endian 32-bit integers), ``sequence_id`` and
    ``offset``. Pieces fill a sequence without gaps; only one sequence can fall short of
    ``window`` tokens. Sequence ids are unique but not consecutive. A null text counts as empty and gives ``end_id`` alone.
    ``doc_id`` must be unique and not null. No documents give no pieces.
    """
    small_ids = not keep_ids and tokenizer(definition).get_vocab_size() <= 1 << 16
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = freeze(docs.select("doc_id", "text").mapInPandas(_pieces(definition, end_id, window, keep_ids), f"{schema}, ids binary"))

    # Whole windows are sequences of their own: they stay where they are and are numbered by place.
    shorter = F.col("length") < window
    counts = {r[0]: r[1] for r in pieces.filter(shorter).groupBy("length").count().collect()}  # at most ``window`` rows
    runs = plan(counts, window)
    free = sum(counts.values())  # no sequence without a piece
    whole = pieces.filter(~shorter).withColumns({"sequence_id": free + F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    pieces = pieces.filter(shorter)
    parts = -(-max(counts.values(), default=1) // RANK_ROWS)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(W.partitionBy("length").orderBy("part")) - F.col("size")
    ranked = (pieces.withColumn("own", F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "start")) - 1)
              .join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", (F.col("before") + F.col("own")).alias("rank")))
    placed = ranked.mapInPandas(_place(runs, small_ids, keep_ids), schema + ", ids binary" * keep_ids + ", sequence_id long, offset long")
    return placed.union(whole.select(placed.columns))
