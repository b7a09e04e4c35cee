"""Repair of broken conversations with the fewest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation. Rows are kept, given another role or deleted, and missing turns are inserted,
each at a cost. Between two rows a conversation is in one of four states (nothing yet,
after the system, a user or an assistant turn), so a stretch of rows is known by sixteen
numbers: the cheapest cost from each state to each other. Reconstruction is Hirschberg's:
the costs ahead of the middle and behind it meet there, the best state to cross in splits
the conversation, and each half is solved alone. That takes linear space, and a stretch
needs only its two end states, so long conversations are cut into blocks that are solved in
parallel.

Of equally cheap repairs the one whose edit letters come first in ASCII is taken. Costs
therefore travel with the rank of their letters among the sixteen. No row's letters begin
another's (inserts, then one letter for the row), so ranks decide as whole texts would.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.session import freeze

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs, and what a truncated turn that stays costs besides.
COSTS, TRUNCATED_COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}, 3
FAULTS = ("blank", "duplicate", "truncated")
#: Rows of a conversation that are solved together.
BLOCK_ROWS = 4096

STATES = range(4)
#: The state after a turn whose role has this initial; other turns can't follow.
_FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 20

_NUMBERS = T.ArrayType(T.IntegerType())
_EDITS = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("letters", "initials")]))


@cache
def row_edits(kind: str) -> dict[tuple[int, int], tuple[int, str, str]]:
    """``(cost, letters, initials)`` of the best way from state to state over one row.

    ``kind`` is the row's initial, in upper case if it is truncated, or ``-`` if it must go.
    ``initials`` are those of the turns that result, one for each letter but deletions.
    """
    ways: dict[tuple[int, int], tuple[int, str, str]] = {}
    for start in STATES:
        at, inserted = start, ""
        while len(inserted) < 3:
            before = COSTS[INSERT] * len(inserted), INSERT * len(inserted)
            ends = [(at, COSTS[DELETE], DELETE, "")]
            if kind != "-":
                extra = TRUNCATED_COST * kind.isupper()
                ends += [(_FOLLOWS.get((at, kind.lower())), COSTS[KEEP] + extra, KEEP, kind.lower())]
                ends += [(_FOLLOWS.get((at, i)), COSTS[REROLE] + extra, REROLE, i) for i in _ROLES]
            for end, cost, letter, initial in ends:
                if end is not None:
                    way = before[0] + cost, before[1] + letter, inserted + initial
                    ways[start, end] = min(ways.get((start, end), way), way)
            turn = next(i for i in _ROLES if (at, i) in _FOLLOWS)
            at, inserted = _FOLLOWS[at, turn], inserted + turn
    return ways


#: Turns that complete a conversation which ends in each state.
_ENDINGS = ("", "ua", "a", "")


def _ranked(ways: dict) -> tuple:
    """Four by four ``(cost, rank)``, costs counted from the smallest, from ``(cost, order)`` by pair of states."""
    order = sorted({w[1] for w in ways.values()})
    least = min(w[0] for w in ways.values())
    return tuple(tuple((ways[s, t][0] - least, order.index(ways[s, t][1])) if (s, t) in ways else (_FAR, 0) for t in STATES) for s in STATES)


@cache
def _row(kind: str) -> tuple:
    return _ranked(row_edits(kind))


_END = _ranked({(s, 0): (COSTS[INSERT] * len(e), len(e)) for s, e in enumerate(_ENDINGS)})


@lru_cache(1 << 16)
def _joined(a: tuple, b: tuple) -> tuple:
    """Costs and ranks over two stretches, one after the other. Few differ, so most are remembered."""
    ways = {}
    for s in STATES:
        for t in STATES:
            cost, *order = min((a[s][m][0] + b[m][t][0], a[s][m][1], b[m][t][1]) for m in STATES)
            if cost < _FAR:
                ways[s, t] = cost, order
    order = sorted(w[1] for w in ways.values())
    return _ranked({k: (cost, order.index(own)) for k, (cost, own) in ways.items()})


def crossings(stretches: Sequence[tuple], start: int, end: int) -> list[int]:
    """The states between ``stretches`` on the best way from ``start`` to ``end``."""
    if len(stretches) < 2:
        return []
    middle = len(stretches) // 2
    ahead = reduce(_joined, stretches[:middle])[start]
    behind = [row[end] for row in reduce(_joined, stretches[middle:])]
    best = min(STATES, key=lambda s: (ahead[s][0] + behind[s][0], ahead[s][1], behind[s][1]))
    return [*crossings(stretches[:middle], start, best), best, *crossings(stretches[middle:], best, end)]


def numbered(messages: DataFrame) -> DataFrame:
    """Rows of ``messages(conv_id, turn, role, text)`` in order, with their first fault.

    ``(conv_id, number, turn, role, text, fault)``; ``number`` counts from 0 by turn (nulls
    first), then role and text. A row is ``blank`` without a character that isn't white
    space, else ``duplicate`` if its role and text came before, else ``truncated`` if it
    doesn't end in ``.``, ``!`` or ``?``. Null roles and texts count as empty.
    """
    filled = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order, alike = Window.partitionBy("conv_id").orderBy("turn", "role", "text"), Window.partitionBy("conv_id", "role", "text").orderBy("number")
    fault = (F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][ \t-\r]*+\z"), "truncated"))
    return filled.withColumn("number", F.row_number().over(in_order).cast("long") - 1).withColumn("fault", fault).select("conv_id", "number", "turn", "role", "text", "fault")


@F.pandas_udf(_NUMBERS)
def _summary(kinds: pd.Series) -> pd.Series:
    return pd.Series([[x for row in reduce(_joined, map(_row, k)) for pair in row for x in pair] for k in kinds])


@F.pandas_udf(_NUMBERS)
def _block_states(summaries: pd.Series) -> pd.Series:
    """The state before each block of a conversation, and the one that it ends in."""
    def states(numbers: Sequence[Sequence[int]]) -> list[int]:
        blocks = [tuple(tuple((int(b[8 * s + 2 * t]), int(b[8 * s + 2 * t + 1])) for t in STATES) for s in STATES) for b in numbers]
        return [0, *crossings([*blocks, _END], 0, 0)]

    return pd.Series([states(s) for s in summaries])


@F.pandas_udf(_EDITS)
def _block_edits(kinds: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    def edits(own: str, first: int, last: int) -> list[dict]:
        at = [first, *crossings([_row(k) for k in own], first, last), last]
        return [dict(zip(("letters", "initials"), row_edits(k)[way][1:])) for k, way in zip(own, zip(at, at[1:]))]

    return pd.Series([edits(*block) for block in zip(kinds, start, end)])


def _kind(rows: DataFrame) -> Column:
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)


def repair(rows: DataFrame) -> DataFrame:
    """The edits that repair the conversations of ``rows`` (see ``numbered``), in order of ``number`` and ``place``.

    ``(conv_id, number, place, edit, role, text, cost)``: ``edit`` is K (kept), R (given
    another role), D (deleted) or I (inserted before row ``number``, with an empty text).
    ``role`` is the new one. Without the deleted rows this is the repaired conversation.
    ``rows`` is read several times. No rows give no edits.
    """
    block = F.floor(F.col("number") / BLOCK_ROWS).cast("int").alias("block")
    kinds = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", _kind(rows).alias("kind")))), lambda r: r.kind), "")
    blocks = freeze(rows.groupBy("conv_id", block).agg(kinds.alias("kinds")))
    summaries = blocks.select("conv_id", F.struct("block", _summary("kinds").alias("summary")).alias("b")).groupBy("conv_id").agg(F.array_sort(F.collect_list("b")).alias("b"))
    states = summaries.select("conv_id", _block_states(F.transform("b", lambda b: b.summary)).alias("states"))
    ends = states.select("conv_id", "states", F.posexplode("states").alias("block", "start")).withColumn("end", F.get("states", F.col("block") + 1))
    solved = blocks.join(ends.filter("end IS NOT NULL").drop("states"), ["conv_id", "block"])
    edits = solved.select("conv_id", "block", F.posexplode(_block_edits("kinds", "start", "end")).alias("i", "e")).select(
        "conv_id", (F.col("block") * F.lit(BLOCK_ROWS).cast("long") + F.col("i")).alias("number"), "e.letters", "e.initials")

    # The turns that complete a conversation stand after its last row.
    ending = F.element_at(F.array(*map(F.lit, _ENDINGS)), F.element_at("states", -1) + 1)
    last = rows.groupBy("conv_id").agg((F.max("number") + 1).alias("number"))
    added = states.select("conv_id", ending.alias("initials")).filter("initials <> ''").join(last, "conv_id").select(
        "conv_id", "number", F.translate("initials", "ua", INSERT * 2).alias("letters"), "initials")

    every = edits.union(added).join(rows.select("conv_id", "number", F.col("role").alias("own_role"), "text", "fault"), ["conv_id", "number"], "left")
    letter = every.select("*", F.posexplode(F.split("letters", "")).alias("place", "edit")).filter("edit <> ''")
    inserted, new = F.col("edit") == INSERT, F.substring("initials", F.col("place") + 1, F.lit(1))
    named = F.when(new == "u", _ROLES["u"]).otherwise(_ROLES["a"])
    extra = F.when(F.col("edit").isin(KEEP, REROLE) & (F.coalesce("fault", F.lit("")) == "truncated"), TRUNCATED_COST).otherwise(0)
    cost = sum((F.when(F.col("edit") == e, c).otherwise(0) for e, c in COSTS.items()), extra)
    return letter.select("conv_id", "number", "place", "edit", F.when(F.col("edit").isin(INSERT, REROLE), named).otherwise(F.col("own_role")).alias("role"),
                         F.when(inserted, "").otherwise(F.col("text")).alias("text"), cost.cast("long").alias("cost"))


def _told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads conversations row by row, so that none has to fit in memory but for its edit letters."""
    conv_id, cost, letters, digest, empty = None, 0, [], hashlib.sha256(), True
    for batch in batches:
        done = []
        for own, edit, role, text, price in zip(batch.conv_id, batch.edit, batch.role, batch.text, batch.cost):
            if own != conv_id:
                if conv_id is not None:
                    done.append((conv_id, cost, "".join(letters), digest.hexdigest()))
                conv_id, cost, letters, digest, empty = own, 0, [], hashlib.sha256(), True
            cost += price
            letters.append(edit)
            if edit != DELETE:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                empty = False
        yield pd.DataFrame(done, columns=["conv_id", "cost", "audit", "repaired_sha256"])
    if conv_id is not None:
        yield pd.DataFrame([(conv_id, cost, "".join(letters), digest.hexdigest())], columns=["conv_id", "cost", "audit", "repaired_sha256"])


def audits(edits: DataFrame) -> DataFrame:
    """``(conv_id, cost, audit, repaired_sha256)``: each repair's cost, its edit letters, and a digest of ``role:text`` lines."""
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "number", "place")
            .mapInPandas(_told, "conv_id long, cost long, audit string, repaired_sha256 string"))


def structure(rows: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal)`` of the rows before repair (see ``numbered``).

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbouring rows whose roles can't follow each other.
    """
    before = F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy("number"))
    legal = F.concat(before, F.substring("role", 1, 1)).isin("su", "ua", "au")
    distinct = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    counts = rows.withColumn("legal", legal).groupBy("conv_id").agg(
        *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in FAULTS], F.count(F.when(~F.col("legal"), 1)).alias("illegal"))
    return distinct.join(counts, "conv_id")
