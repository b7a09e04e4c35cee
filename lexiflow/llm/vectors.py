"""Near-duplicate embeddings: an epsilon grid order join over principal directions.

Vectors of length one whose cosine reaches ``c`` lie at most ``sqrt(2 - 2c)`` apart,
which is the cell width of a grid over the leading principal directions. Sorted by
grid cell, the vectors form one sequence; intervals of it are joined recursively,
and a pair of intervals whose boxes lie further apart than the cell width is left
out with all that it holds. What remains are pairs of blocks, compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.components import connected_components, local_components
from lexiflow.session import freeze

#: Principal directions that the grid and the interval boxes use.
GRID_DIMENSIONS = 8
#: Vectors in a block; a task holds two blocks and their cosines.
BLOCK_ROWS = 4096
#: Each level of the recursion cuts an interval into 2**FAN_BITS parts.
FAN_BITS = 5
#: Row numbers within a partition take the lower bits of a block's place in the sequence.
_PART_BITS = 33


def _as_rows(cells: pd.Series) -> np.ndarray:
    """Vectors stored as bytes, as rows of length one."""
    rows = np.frombuffer(b"".join(cells), np.float64).reshape(len(cells), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(size: int):
    """Usable vectors as float64 bytes, scaled by a power of two so that squares stay finite."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.zeros((len(batch), size))
            for i, v in enumerate(batch.embedding):
                rows[i, : len(v)] = v
            rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
            yield pd.DataFrame({"vec_id": batch.vec_id, "vector": [r.tobytes() for r in rows]})

    return run


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0
    for batch in batches:
        rows = _as_rows(batch.vector)
        total = total + rows.T @ rows
    if np.ndim(total):
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})


def _project(directions: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(_as_rows(batch.vector) @ directions, columns=[f"x{i}" for i in range(directions.shape[1])])
            out.insert(0, "vector", batch.vector.to_numpy())
            out.insert(0, "vec_id", batch.vec_id.to_numpy())
            yield out

    return run


def _compare(threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sides = [group[group.block == b] for b in sorted(group.block.unique())]
        ids = np.concatenate([s.vec_id.to_numpy() for s in sides])
        rows = [_as_rows(s.vector) for s in sides]
        left, right, shift = rows[0], rows[-1], len(ids) - len(rows[-1])
        near = left.astype(np.float32) @ right.astype(np.float32).T >= threshold - 1e-4
        if near.sum() > near.size // 64:
            i, j = np.nonzero(left @ right.T >= threshold)
        else:
            i, j = np.nonzero(near)
            kept = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
            i, j = i[kept], j[kept]
        i, j = i[i != j + shift], j[i != j + shift]
        counts = np.bincount(i, minlength=len(ids)) + (np.bincount(j + shift, minlength=len(ids)) if shift else 0)
        label = local_components(len(ids), i, j + shift)
        linked = np.flatnonzero(counts)
        return pd.DataFrame({"a": ids[linked], "links": counts[linked], "b": ids[label[linked]]})

    return run


def _block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs ``(p, q)`` of blocks, ``p <= q``, whose boxes are at most ``reach`` apart.

    Starts from the whole sequence and splits surviving pairs of intervals, so the
    pairs looked at stay near those that survive.
    """
    dims = range(GRID_DIMENSIONS)
    box = [f(F.col(f"{side}{i}")).alias(f"{side}{i}") for i in dims for side, f in (("lo", F.min), ("hi", F.max))]
    last = blocks.agg(F.max("place")).first()[0]
    pairs = None
    for level in reversed(range(0, max(1, (last or 0).bit_length()), FAN_BITS)):
        parts = blocks.groupBy(F.shiftright("place", level).alias("part")).agg(*box)
        parent = F.shiftright("part", FAN_BITS)
        left = parts.select(parent.alias("p"), F.struct("*").alias("a"))
        right = parts.select(parent.alias("q"), F.struct("*").alias("b"))
        gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"a.lo{i}") - F.col(f"b.hi{i}"), F.col(f"b.lo{i}") - F.col(f"a.hi{i}")), F.lit(2)) for i in dims)
        met = left.join(right, F.col("p") == F.col("q")) if pairs is None else pairs.join(left, "p").join(right, "q")
        pairs = met.filter((F.col("a.part") <= F.col("b.part")) & (gap <= reach**2)).select(F.col("a.part").alias("p"), F.col("b.part").alias("q"))
    return pairs


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors whose cosine in double precision reaches
    ``threshold``; ``component_id`` is the smallest ``vec_id`` reachable by links.
    A vector that is null, empty, all zeros, or holds a null or non-finite component
    links with nothing. Shorter vectors count as padded with zeros. ``vec_id`` must be
    unique and not null. Further columns are ignored; no rows give no rows.
    """
    every = vectors.select("vec_id", F.col("embedding").cast(T.ArrayType(T.DoubleType())).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.filter(finite & F.exists("embedding", lambda x: x != 0))
    size = usable.agg(F.max(F.size("embedding"))).first()[0]
    alone = every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if size is None:
        return alone

    packed = usable.mapInPandas(_pack(size), "vec_id long, vector binary")
    sums = packed.mapInPandas(_moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect()  # size ** 2 rows
    moments = np.zeros(size * size)
    for place, value in sums:
        moments[place] = value
    directions = np.zeros((size, GRID_DIMENSIONS))
    main = np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1][:, :GRID_DIMENSIONS]
    directions[:, : main.shape[1]] = main

    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6
    xs = [f"x{i}" for i in range(GRID_DIMENSIONS)]
    cells = [F.floor(F.col(x) / reach) for x in xs]
    ordered = (packed.mapInPandas(_project(directions), "vec_id long, vector binary, " + ", ".join(f"{x} double" for x in xs))
               .repartitionByRange(*cells, "vec_id").sortWithinPartitions(*cells, "vec_id")
               .withColumn("row", F.monotonically_increasing_id()))
    row_in_part = F.col("row").bitwiseAND((1 << _PART_BITS) - 1)
    # A partition's rows fill up to 2 ** 20 blocks.
    place = F.shiftleft(F.shiftright("row", _PART_BITS), 20) + F.floor(row_in_part / BLOCK_ROWS)
    ordered = freeze(ordered.withColumn("block", place).drop("row"))

    boxes = ordered.groupBy(F.col("block").alias("place")).agg(*[f(x).alias(f"{side}{i}") for i, x in enumerate(xs) for side, f in (("lo", F.min), ("hi", F.max))])
    pairs = freeze(_block_pairs(boxes, reach))
    sides = pairs.select("p", "q", F.explode(F.array_distinct(F.array("p", "q"))).alias("block"))
    found = freeze(ordered.select("vec_id", "vector", "block").join(sides, "block")
                   .groupBy("p", "q").applyInPandas(_compare(threshold), "a long, links long, b long"))
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n"))
    classes = connected_components(found).withColumnRenamed("node", "vec_id")
    return (alone.select("vec_id").join(links, "vec_id", "left").join(classes, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
