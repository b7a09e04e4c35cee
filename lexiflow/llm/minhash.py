"""Near-duplicate documents by word shingles: circulant MinHash and exact confirmation.

A document is the set of its distinct ``words``-word shingles; two documents are
linked when the sets' Jaccard similarity reaches a threshold, and documents
joined by links form a class.

* Signatures. A hash places each shingle on a circle of 2**32 cells (the first
  permutation). A second permutation of the cells, shifted by 0, 1, 2, ... places,
  gives the signature's coordinates: each is the smallest permuted cell of the set.
* Candidates. Signatures are cut into bands; sets that agree on a whole band share
  a bucket. Equal sets are folded into one representative before that.
* Confirmation. The full sets of a bucket's members are compared, skipping pairs
  that are connected already, so a class of n copies needs no n * n comparisons.
  A large bucket is cut into chunks, and each pair of chunks is its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.components import connected_components
from lexiflow.llm.text import blocks, mix, segment_hashes
from lexiflow.session import freeze

#: Rows of one band: with 0.8 similarity and 20 bands, a pair shares no bucket once in 40,000.
BAND_ROWS = 4
#: Shingles that one comparison task holds at most, but for a single pair of longer texts.
CHUNK_SHINGLES = 2_000_000

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a
    shingle has make one shingle; no word (or no text) makes an empty set.
    """
    for start, end in blocks(texts):
        raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts[start:end]]
        data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begins, ends = edges[::2], edges[1::2]
        hashes = segment_hashes(data, begins, ends)
        limits = np.searchsorted(begins, 1 + np.cumsum([0, *(len(r) + 1 for r in raw)]))
        with np.errstate(over="ignore"):
            rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
            for i in range(words):
                rolled = mix(rolled + hashes[i : len(hashes) - words + 1 + i]) if len(rolled) else rolled
            for first, last in zip(limits, limits[1:]):
                if last - first >= words:
                    yield np.unique(rolled[first : last - words + 1])
                elif last > first:
                    short = np.uint64(last - first)
                    for h in hashes[first:last]:
                        short = mix(short + h)
                    yield np.array([short], np.uint64)
                else:
                    yield np.zeros(0, np.uint64)


def _permute(cells: np.ndarray) -> np.ndarray:
    """The fixed permutation of the 2**32 cells (murmur3's finaliser)."""
    x = cells ^ (cells >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set."""
    cells = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), size), np.uint32)
    with np.errstate(over="ignore"):
        for k in range(size):
            out[:, k] = np.minimum.reduceat(_permute(cells + np.uint32(k)), starts)
    return out


def _sketch(words: int, bands: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            for start, end in blocks(texts):
                sets = list(shingle_sets(texts[start:end], words))
                keys = np.empty((len(sets), 0), np.uint64).tolist()
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    rows = signatures([sets[i] for i in full], BAND_ROWS * bands).astype(np.uint64)
                    with np.errstate(over="ignore"):
                        key = np.zeros((len(full), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                        for r in range(BAND_ROWS):
                            key = mix(key + rows[:, r::BAND_ROWS])
                    for i, k in zip(full, key.view(np.int64)):
                        keys[i] = k
                with np.errstate(over="ignore"):
                    prints = [[int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64))] for s in sets]
                yield pd.DataFrame({"doc_id": batch.doc_id.iloc[start:end], "n_shingles": [len(s) for s in sets],
                                    "print_1": [p[0] for p in prints], "print_2": [p[1] for p in prints], "bands": keys})

    return run


def _sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            for start, end in blocks(texts):
                yield pd.DataFrame({"doc_id": batch.doc_id.iloc[start:end], "tasks": batch.tasks.iloc[start:end],
                                    "shingles": [s.tobytes() for s in shingle_sets(texts[start:end], words)]})

    return run


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same items as all pairs with ``100 * common >= percent * union`` would.

    Walks each class breadth first, comparing an item only with those not reached yet.
    """
    lengths = np.array([len(s) for s in sets])
    _, cells = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(cells.max() + 1, bool)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    links, waiting, rest = [], [], np.arange(len(sets))
    flat = cells
    while len(rest):
        if not waiting:
            waiting.append(int(rest[0]))
            flat, rest = flat[lengths[rest[0]] :], rest[1:]
            continue
        item = waiting.pop()
        own = cells[bounds[item] : bounds[item + 1]]
        marked[own] = True
        starts = np.concatenate([[0], np.cumsum(lengths[rest])[:-1]])
        common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own] = False
        linked = 100 * common >= percent * (len(own) + lengths[rest] - common)
        if linked.any():
            links += [(item, int(j)) for j in rest[linked]]
            waiting += rest[linked].tolist()
            flat, rest = flat[np.repeat(~linked, lengths[rest])], rest[~linked]
    return links


def _confirm(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group.doc_id.to_numpy()
        found = links_within([np.frombuffer(s, np.uint64) for s in group.shingles], percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 20) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` of the document's class and ``kept``
    marks that document. Null, empty and blank texts are linked with nothing.
    ``doc_id`` must not be null; a repeated id shares one class. Further columns
    are ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sketches = freeze(docs.mapInPandas(
        _sketch(words, bands), "doc_id long, n_shingles long, print_1 long, print_2 long, bands array<long>"))
    same = ["n_shingles", "print_1", "print_2"]
    firsts = sketches.filter("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))

    members = (sketches.join(firsts.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")
               .select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key")))
    # Buckets with the same members, as most bands of a pair give, are compared once.
    buckets = (members.groupBy("band", "key")
               .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.min("doc_id").alias("low"),
                    F.sum(F.xxhash64("doc_id").bitwiseAND((1 << 40) - 1)).alias("mark"))
               .filter("n > 1")
               .groupBy("n", "size", "low", "mark").agg(F.min(F.struct("band", "key")).alias("b")))
    chunks = F.ceil(F.col("size") / CHUNK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), "chunks").cast("int")
    tasks = (members.join(buckets.select("b.band", "b.key", chunks.alias("chunks")), ["band", "key"])
             .withColumn("own", own)
             .withColumn("other", F.explode(F.expr("if(chunks = 1, array(0), filter(sequence(0, chunks - 1), x -> x != own))")))
             .select("doc_id", F.struct("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("task"))
             .groupBy("doc_id").agg(F.collect_list("task").alias("tasks")))
    task = "struct<band: int, key: long, i: int, j: int>"
    sets = docs.join(tasks, "doc_id").select("doc_id", "text", "tasks")
    links = (sets.mapInPandas(_sets(words), f"doc_id long, tasks array<{task}>, shingles binary")
             .select("doc_id", "shingles", F.explode("tasks").alias("task"))
             .groupBy("task").applyInPandas(_confirm(percent), "a long, b long"))
    classes = connected_components(links)

    found = firsts.join(classes, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    empty = sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (sketches.join(found, same).select("doc_id", "n_shingles", "component_id").union(empty)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
