"""Cross-validated choice of the Naive Bayes smoothing, for a whole grid at once.

Fitting one model per grid value and fold repeats the same counting hundreds of
times: the class and term counts do not depend on the smoothing. This module
counts once per fold, then scores every line at every grid value:

1. Count each term's class-1 occurrences per fold; a fold's training counts are
   the totals minus its own. This table is as long as the vocabulary, which is
   capped, so every task can hold it.
2. Reduce each line to the training counts of its terms and merge lines that
   are then alike: they score alike at every grid value.
3. For each grid value ``a``, compute ``raw_1`` of the line with the formulas of
   ``bayes`` and take the exact area under the PR curve per fold.

A line has one score per grid value, so all scores together are many times the
input. They are therefore made in rounds of a few grid values, and the shuffle
files of a round are released before the next: disk use does not grow with the grid.

Only ``raw_1`` is needed: the area ranks rows by it, as MLlib's evaluator does
with its default raw-prediction column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.classify.bayes import LABEL, safe_log
from lexiflow.classify.encoding import COPIES, TOKENS
from lexiflow.classify.pr_curve import area_under_pr

# The smoothing grid: 0 to 1 in steps of 0.005 (201 values).
GRID_STEP = 0.005
GRID_POINTS = 201


def smoothing_grid(points: int = GRID_POINTS, step: float = GRID_STEP) -> list[float]:
    """``[0, step, 2*step, ...]``, each value rounded to its decimal form."""
    return [round(i * step, 10) for i in range(points)]


def grid_scores(
    rows: DataFrame,
    term_counts: DataFrame,
    vocab_size: int,
    grid: Sequence[float],
    num_classes: int = 2,
    folds: int = 3,
) -> DataFrame:
    """``grid_index, fold, line_id, indexedLabel, copies, raw_1`` for every validation row.

    Rows of a fold and class with identical term counts are merged first: ``copies``
    then counts all of them and ``line_id`` is the smallest of their ids.

    Uses Spark joins and array functions only and makes all scores at once: a
    cross-check of ``cross_validate`` for small tables.

    ``rows``: ``line_id, indexedLabel, copies, fold`` (training rows, one per distinct
    line); ``term_counts``: ``line_id, term, count`` restricted to the vocabulary.
    """
    k = int(num_classes)
    v = float(vocab_size)
    spam = F.col(LABEL) == F.lit(1.0)

    # One row per (validation row, term); rows without vocabulary terms keep one row
    # with a null term so that they are still scored (by their prior).
    weighted = rows.select("line_id", LABEL, COPIES, "fold").join(
        term_counts.select("line_id", "term", "count"), "line_id", "left"
    )
    fold_terms = weighted.filter(F.col("term").isNotNull()).groupBy("fold", "term").agg(
        F.sum(F.when(spam, F.col("count") * F.col(COPIES)).otherwise(0)).cast("double").alias("t1_fold")
    )
    # Class-1 count of each term in the *other* folds: at most folds x vocabulary rows.
    all_terms = fold_terms.groupBy("term").agg(F.sum("t1_fold").alias("t1_all"))
    fold_ids = F.explode(F.array(*[F.lit(f) for f in range(folds)])).alias("fold")
    excluded = (
        all_terms.select("term", "t1_all", fold_ids)
        .join(fold_terms, ["fold", "term"], "left")
        .select("fold", "term", (F.col("t1_all") - F.coalesce(F.col("t1_fold"), F.lit(0.0))).alias("t1_ex"))
    )
    # At most folds x vocabulary rows, and the vocabulary is capped.
    excluded = F.broadcast(excluded)

    # Per-fold constants from the other folds: rows, class-1 rows and class-1 term total.
    fold_rows = rows.groupBy("fold").agg(
        F.sum(COPIES).cast("double").alias("n_f"),
        F.sum(F.when(spam, F.col(COPIES)).otherwise(0)).cast("double").alias("n1_f"),
    )
    fold_t1 = fold_terms.groupBy("fold").agg(F.sum("t1_fold").alias("T1_f"))
    per_fold = fold_rows.join(fold_t1, "fold", "left").fillna(0.0, ["T1_f"])
    totals = per_fold.agg(F.sum("n_f").alias("n"), F.sum("n1_f").alias("n1"), F.sum("T1_f").alias("T1")).first()
    per_fold = per_fold.select(
        "fold",
        (F.lit(totals["n"]) - F.col("n_f")).alias("n_ex"),
        (F.lit(totals["n1"]) - F.col("n1_f")).alias("n1_ex"),
        (F.lit(totals["T1"]) - F.col("T1_f")).alias("T1_ex"),
    )

    # The rows stay partitioned by line_id from the first join: the lookups are
    # broadcast and the grouping below needs no further shuffle.
    entry = F.when(
        F.col("term").isNotNull(),
        F.struct(F.coalesce(F.col("t1_ex"), F.lit(0.0)).alias("t1_ex"), F.col("count").cast("double").alias("x")),
    )
    scored_rows = (
        weighted.join(excluded, ["fold", "term"], "left")
        .groupBy("line_id", "fold", LABEL, COPIES)
        .agg(
            F.array_sort(F.collect_list(entry)).alias("terms"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("double").alias("length"),
        )
        .join(F.broadcast(per_fold), "fold")
    )
    # Rows of one fold and class with the same term counts (a campaign text sent
    # under many line ids) score alike: merge them into one weighted row before
    # the grid multiplies the rows. Partial aggregation folds a hot text map-side.
    scored_rows = scored_rows.groupBy("fold", LABEL, "terms", "length", "n_ex", "n1_ex", "T1_ex").agg(
        F.sum(COPIES).alias(COPIES), F.min("line_id").alias("line_id")
    )

    def raw_1(a):
        prior = safe_log(F.col("n1_ex") + a) - F.log(F.col("n_ex") + k * a)
        denominator = F.when(
            F.col("length") > 0, F.col("length") * safe_log(F.col("T1_ex") + v * a)
        ).otherwise(F.lit(0.0))
        numerator = F.aggregate(
            "terms", F.lit(0.0), lambda acc, t: acc + t["x"] * safe_log(t["t1_ex"] + a)
        )
        return prior - denominator + numerator

    grid_col = F.array(*[F.lit(float(a)) for a in grid])
    return scored_rows.select(
        "fold",
        "line_id",
        LABEL,
        COPIES,
        F.posexplode(F.transform(grid_col, raw_1)).alias("grid_index", "raw_1"),
    )


# Term counts x grid values computed per numpy block, bounding a task's working memory.
_BLOCK_CELLS = 4_000_000

# Scores made and shuffled in one round; a round takes one grid value at least.
_ROUND_SCORES = 1 << 25

# Distinct lines above which a curve is cut into several ranges of scores, each ranked by a task.
_RANGE_LINES = 1 << 22

# Scores of one batch of lines over one range of one curve; see ``_pack_curve``.
_PACKED = ["grid_index", "fold", "range", "above_tp", "above_n", "positives", "scores", "weights"]


def _training_counts(lines: DataFrame, vocabulary: DataFrame, folds: int) -> tuple[pa.Array, np.ndarray]:
    """The terms, and by fold and term the class-1 occurrences in all *other* folds."""
    spam = lines.filter(F.col(LABEL) == 1.0).select("fold", COPIES, F.explode(TOKENS).alias("term"))
    own = [F.sum(F.when(F.col("fold") == f, F.col(COPIES)).otherwise(0)).alias(f"t{f}") for f in range(folds)]
    # As long as the vocabulary, which is capped.
    table = vocabulary.join(spam.groupBy("term").agg(*own), "term", "left").fillna(0).toArrow()
    counts = np.stack([table[f"t{f}"].to_numpy() for f in range(folds)])
    return table["term"].combine_chunks(), counts.sum(axis=0) - counts


def _merged_lines(lines: DataFrame, terms: pa.Array, places: np.ndarray, span: int) -> DataFrame:
    """``fold, indexedLabel, terms, copies``: lines that score alike as one.

    ``terms`` packs pairs of 32-bit integers: the place of a training count among all
    distinct ones (``places``, by fold and term) and how many tokens of the line have it.
    """
    shared = lines.sparkSession.sparkContext.broadcast((terms, places))

    def pack(batches):
        known_terms, place = shared.value
        for batch in batches:
            tokens, fold = batch.column(TOKENS), batch.column("fold").to_numpy()
            row = np.repeat(np.arange(len(fold)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
            found = pc.index_in(tokens.flatten(), value_set=known_terms)
            row = row[found.is_valid().to_numpy(zero_copy_only=False)]
            keys, counts = np.unique(row * span + place[fold[row], found.drop_null().to_numpy()], return_counts=True)
            pairs = np.stack([keys % span, counts], axis=1).astype("<i4")
            ends = 8 * np.searchsorted(keys, np.arange(len(fold) + 1) * span)
            packed = pa.Array.from_buffers(
                pa.binary(), len(fold), [None, pa.py_buffer(ends.astype("int32")), pa.py_buffer(pairs.tobytes())]
            )
            columns = [batch.column("fold"), batch.column(LABEL), batch.column(COPIES), packed]
            yield pa.RecordBatch.from_arrays(columns, names=["fold", LABEL, COPIES, "terms"])

    packed = lines.select("fold", LABEL, COPIES, TOKENS).mapInArrow(
        pack, f"fold int, {LABEL} double, {COPIES} bigint, terms binary"
    )
    return packed.groupBy("fold", LABEL, "terms").agg(F.sum(COPIES).alias(COPIES))


def _raw_1(terms: Sequence[bytes], fold: np.ndarray, grid: np.ndarray, counts: np.ndarray, others: np.ndarray, v: float, k: int):
    """``raw_1`` by line and grid value. ``others``: rows, class-1 rows and class-1 terms outside each fold."""
    sizes = np.fromiter((len(t) // 8 for t in terms), dtype=np.int64, count=len(terms))
    pairs = np.frombuffer(b"".join(terms), "<i4").reshape(-1, 2)
    used, place = np.unique(pairs[:, 0], return_inverse=True)
    times = pairs[:, 1].astype("float64")
    sums, length = np.zeros((len(terms), len(grid))), np.zeros((len(terms), 1))
    filled, ends = np.flatnonzero(sizes), np.cumsum(sizes[sizes > 0])
    with np.errstate(divide="ignore", invalid="ignore"):
        logs = np.log(counts[used][:, None] + grid)
        start = done = 0
        while start < len(filled):
            stop = max(start + 1, int(np.searchsorted(ends, done + _BLOCK_CELLS // len(grid), side="right")))
            block, starts = slice(done, ends[stop - 1]), np.append(done, ends[start : stop - 1]) - done
            sums[filled[start:stop]] = np.add.reduceat(times[block, None] * logs[place[block]], starts, axis=0)
            length[filled[start:stop], 0] = np.add.reduceat(times[block], starts)
            start, done = stop, ends[stop - 1]
        n, n1, t1 = (others[i][fold][:, None] for i in range(3))
        prior = np.log(n1 + grid) - np.log(n + k * grid)
        raw = prior - np.where(length > 0, length * np.log(t1 + v * grid), 0.0) + sums
    # Spark orders NaN above every number.
    return np.where(np.isnan(raw), np.inf, raw)


def _pack_curve(scores: np.ndarray, weights: np.ndarray, borders: np.ndarray):
    """Per range of scores: its number, positives and rows above it, all positives, its scores and weights.

    Weights are copies, negative for rows of class 0. ``borders`` ascend.
    """
    lowest = np.isneginf(scores)
    if lowest.any():  # These tie and may be most rows.
        w = weights[lowest]
        scores = np.append(scores[~lowest], [-np.inf, -np.inf])
        weights = np.append(weights[~lowest], [w[w > 0].sum(), w[w < 0].sum()])
    part = np.searchsorted(borders, scores, side="right")
    positives = weights[weights > 0].sum()
    for i in range(len(borders) + 1):
        above, inside = weights[part > i], part == i
        yield i, above[above > 0].sum(), np.abs(above).sum(), positives, scores[inside].tobytes(), weights[inside].tobytes()


def _range_area(pdf: pd.DataFrame) -> pd.DataFrame:
    """The part of a curve's area that lies over one range of scores (NaN without positives)."""
    scores = np.frombuffer(b"".join(pdf["scores"]), "float64")
    weights = np.frombuffer(b"".join(pdf["weights"]), "int64")
    positives, area = pdf["positives"].sum(), 0.0
    if positives == 0:
        area = math.nan
    elif len(scores):
        order = np.argsort(scores)[::-1]
        scores, weights = scores[order], weights[order]
        points = np.flatnonzero(np.append(True, scores[1:] != scores[:-1]))
        tp, n = np.add.reduceat(np.maximum(weights, 0), points), np.add.reduceat(np.abs(weights), points)
        tp_cum, n_cum = pdf["above_tp"].sum() + np.cumsum(tp), pdf["above_n"].sum() + np.cumsum(n)
        precision = tp_cum / n_cum
        before = np.where(n_cum > n, (tp_cum - tp) / np.maximum(n_cum - n, 1), precision)
        area = float((tp / positives * (precision + before) / 2.0).sum())
    return pd.DataFrame({"grid_index": pdf["grid_index"][:1], "fold": pdf["fold"][:1], "area": [area]})


def _areas(lines: DataFrame, vocabulary: DataFrame, v: float, grid: Sequence[float], k: int, folds: int) -> dict[int, list[float]]:
    """The area of every fold by grid index. ``lines``: ``indexedLabel, copies, fold, tokens``."""
    terms, excluded = _training_counts(lines, vocabulary, folds)
    counts, places = np.unique(excluded, return_inverse=True)
    merged = _merged_lines(lines, terms, places.reshape(excluded.shape), max(1, len(counts))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spam = F.when(F.col(LABEL) == 1.0, F.col(COPIES)).otherwise(0)
        sizes = merged.groupBy("fold").agg(F.count(F.lit(1)), F.sum(COPIES), F.sum(spam)).collect()
        own = np.zeros((2, folds))
        for fold, _, n, n1 in sizes:
            own[:, fold] = n, n1
        others = np.vstack([own.sum(axis=1, keepdims=True) - own, excluded.sum(axis=1)])
        total = sum(r[1] for r in sizes)
        ranges, step = 1 + total // _RANGE_LINES, max(1, _ROUND_SCORES // max(1, total))
        # The borders only even out the ranges; the areas do not depend on them.
        some = merged.sample(min(1.0, 200 * ranges / total), seed=1).select("fold", "terms").collect() if ranges > 1 else []
        found = defaultdict(list)
        for first in range(0, len(grid), step):
            values = np.asarray(grid[first : first + step], dtype="float64")
            borders = np.zeros((len(values), 0))
            if some:
                sampled = _raw_1([bytes(r["terms"]) for r in some], np.array([r["fold"] for r in some]), values, counts, others, v, k)
                borders = np.sort(sampled, axis=0)[[len(some) * i // ranges for i in range(1, ranges)]].T

            def curves(batches, first=first, values=values, borders=borders):
                for batch in batches:
                    fold, copies = batch.column("fold").to_numpy(), batch.column(COPIES).to_numpy()
                    weights = np.where(batch.column(LABEL).to_numpy() == 1.0, copies, -copies)
                    raw = _raw_1(batch.column("terms").to_pylist(), fold, values, counts, others, v, k)
                    out = []
                    for f in np.unique(fold):
                        mine = fold == f
                        for i, scores in enumerate(np.ascontiguousarray(raw[mine].T)):
                            out += [(first + i, int(f), *part) for part in _pack_curve(scores, weights[mine], borders[i])]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names=_PACKED)

            packed = merged.mapInArrow(curves, ", ".join([f"{c} bigint" for c in _PACKED[:6]] + [f"{c} binary" for c in _PACKED[6:]]))
            parts = packed.groupBy("grid_index", "fold", "range").applyInPandas(_range_area, "grid_index bigint, fold bigint, area double").rdd
            for grid_index, fold, area in parts.collect():
                found[grid_index, fold].append(area)
            parts.cleanShuffleDependencies(blocking=True)
    finally:
        merged.unpersist()
    areas = defaultdict(list)
    for (grid_index, _), pieces in sorted(found.items()):
        areas[grid_index].append(math.fsum(pieces))
    return areas


def cross_validate(
    rows: DataFrame,
    terms: DataFrame,
    vocab_size: int,
    grid: Sequence[float] | None = None,
    num_classes: int = 2,
    folds: int = 3,
    engine: str = "arrow",
) -> DataFrame:
    """``smoothing, mean_area, best``: one row per grid value.

    ``rows``: ``indexedLabel, copies, fold`` of the training lines, either with their
    ``tokens``, and ``terms`` is the vocabulary, or with their ``line_id``, and ``terms``
    holds ``line_id, term, count`` restricted to the vocabulary. The first needs no join.

    ``engine="jvm"`` takes the scores of ``grid_scores`` (term counts only).

    ``best`` marks the highest mean area, the smallest smoothing on ties. A fold without both classes has no area and
    raises an error, as its mean would be undefined.
    """
    grid = list(grid) if grid is not None else smoothing_grid()
    if engine == "jvm":
        scores = grid_scores(rows, terms, vocab_size, grid, num_classes, folds)
        areas = defaultdict(list)
        for r in area_under_pr(scores, "raw_1", LABEL, 1.0, COPIES, group_by=("grid_index", "fold")).collect():
            areas[r["grid_index"]].append(math.nan if r["area"] is None else r["area"])
    elif engine == "arrow":
        if TOKENS not in rows.columns:
            repeated = F.flatten(F.collect_list(F.array_repeat("term", F.col("count").cast("int"))))
            tokens = terms.groupBy("line_id").agg(repeated.alias(TOKENS))
            rows = rows.join(tokens, "line_id", "left").withColumn(TOKENS, F.coalesce(TOKENS, F.array().cast("array<string>")))
            terms = terms.select("term").distinct()
        areas = _areas(rows, terms.select("term"), float(vocab_size), grid, int(num_classes), folds)
    else:
        raise ValueError("engine must be 'arrow' or 'jvm'")
    if len(areas) < len(grid) or any(len(a) != folds or math.isnan(sum(a)) for a in areas.values()):
        raise ValueError("a cross-validation fold lacks rows of a class; use fewer folds or more data")
    means = [math.fsum(areas[i]) / folds for i in range(len(grid))]
    best = min(range(len(grid)), key=lambda i: (-means[i], grid[i]))
    out = [(float(a), mean, i == best) for i, (a, mean) in enumerate(zip(grid, means))]
    return rows.sparkSession.createDataFrame(out, "smoothing double, mean_area double, best boolean")
