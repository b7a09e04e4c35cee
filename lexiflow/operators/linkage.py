"""Records under different ids that are likely the same person or thing.

Each pair is weighed as in probabilistic record linkage: agreeing on a value that few
records hold speaks for a match, differing speaks against one, and a missing value says
nothing. How often true matches agree is learned from the pairs themselves by
expectation maximisation, so no labelled pairs are needed.

Pairs are found without comparing all of them. The ``information`` of a value is the
log of (records / records that hold it). For a match to be likelier than not, the shared
values need at least ``log(records)`` of it together, as long as a record has no more than
one other on average. So records meet under the smallest combinations of their values that
reach this sum, and no likely pair is missed. Common values reach it only along with others,
which keeps the groups small: of ``n`` records, at most ``sqrt(n)`` share a combination of two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.session import freeze

#: A value is common if at least one in so many ids holds it. There are at most this many times the values of an id.
COMMON = 10_000

_COMBINATION = "array<struct<information: double, least: double, key: bigint>>"


@dataclass
class MatchModel:
    """What tells matches from chance: ``agreement`` is each field's share of agreeing matches,
    ``chance`` that of unrelated pairs, and ``prior`` the share of matches among all pairs."""

    fields: list[str]
    agreement: np.ndarray
    chance: np.ndarray
    prior: float

    def log_odds(self, evidence: Sequence[Column]) -> Column:
        """Log odds of a match from each field's evidence, as in ``compared``."""
        total = F.lit(float(np.log(self.prior)))
        for e, m, u in zip(evidence, self.agreement, self.chance):
            differs = float(np.log((1 - m) / (1 - u)))
            total = total + F.when(e.isNull(), 0.0).when(e < 0, differs).otherwise(e + float(np.log(m)))
        return total


def informed_values(records: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, int, np.ndarray]:
    """``(id, values)`` with the information of each value, the number of ids, and each field's chance of agreement."""
    field_values = F.explode(F.array(*[F.struct(F.lit(i).alias("field"), F.col(f).alias("held")) for i, f in enumerate(fields)]))
    each = records.select("id", field_values.alias("v")).select("id", "v.field", F.explode("v.held").alias("value"))
    each = freeze(each.filter(F.col("value").isNotNull()).distinct())
    size = each.select("id").distinct().count()
    holders = freeze(each.groupBy("field", "value").agg(F.count("*").alias("n")))
    chance = np.zeros(len(fields))
    for field, share in holders.groupBy("field").agg(F.sum((F.col("n") / max(size, 1)) ** 2)).collect():
        chance[field] = min(share, 0.99)
    value = F.struct("field", F.log(size / F.col("n")).alias("information"), "value")
    # Values of many ids would be hot keys. They are few, whatever the number of ids, so they are broadcast.
    common = F.col("n") * COMMON >= size
    met = each.join(F.broadcast(holders.filter(common)), ["field", "value"], "left")
    rare = met.filter("n IS NULL").drop("n").join(holders.filter(~common), ["field", "value"])
    found = met.filter("n IS NOT NULL").unionByName(rare).groupBy("id").agg(F.sort_array(F.collect_list(value)).alias("values"))
    return freeze(found), size, chance


def _of_field(values: str, field: int) -> Column:
    return F.filter(values, lambda v: v.field == field)


def _combinations(fields: int, needed: float) -> Column:
    """Keys of the smallest combinations of ``values``, one of a field at most, with the needed information."""
    of_field = F.array(*[_of_field("values", i) for i in range(fields)])
    start = F.array(F.struct(F.lit(0.0).alias("information"), F.lit(float("inf")).alias("least"), F.lit(0).cast("long").alias("key")))
    extended = lambda c, v: F.struct(
        (c.information + v.information).alias("information"), F.least(c.least, v.information).alias("least"),
        F.xxhash64(c.key, v.field, v.value).alias("key"))
    # What reaches the sum already is not extended: more values would not make it smaller.
    grown = lambda found, values: F.concat(found, F.flatten(F.transform(
        F.filter(found, lambda c: c.information < needed), lambda c: F.transform(values, lambda v: extended(c, v)))))
    reached = F.filter(F.aggregate(of_field, start.cast(_COMBINATION), grown), lambda c: (c.information >= needed) & (c.information - c.least < needed))
    return F.array_distinct(F.transform(reached, lambda c: c.key))


def compared(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(id, other_id)`` and each field's evidence for ``pairs(id, other_id, values, other_values)``.

    Evidence is the information of the rarest shared value, -1 if the records share none,
    and null if one of them has no value.
    """
    def evidence(i: int) -> Column:
        own, other = _of_field("values", i), _of_field("other_values", i)
        shared = F.array_max(F.transform(F.array_intersect(own, other), lambda v: v.information))
        return F.when((F.size(own) > 0) & (F.size(other) > 0), F.coalesce(shared, F.lit(-1.0)))

    return pairs.select("id", "other_id", *[evidence(i).alias(f) for i, f in enumerate(fields)])


def likely_pairs(records: DataFrame, size: int, fields: Sequence[str]) -> DataFrame:
    """Every pair of ``records(id, values)`` that can be a match, with its evidence.

    Records with equal values are each paired with the one of smallest id only, and
    this one alone is compared with others.
    """
    needed = float(np.log(max(size, 2))) - 1e-9
    signed = records.withColumn("same", F.md5(F.to_json("values")))
    firsts = freeze(signed.groupBy("same").agg(F.min("id").alias("first_id"), F.first("values").alias("values")))
    copies = signed.select("id", "same").join(firsts, "same").filter("id > first_id").select(
        F.col("first_id").alias("id"), F.col("id").alias("other_id"), "values", F.col("values").alias("other_values"))

    keys = firsts.select(F.col("first_id").alias("id"), F.explode(_combinations(len(fields), needed)).alias("key"))
    others = keys.select(F.col("id").alias("other_id"), "key")
    met = keys.join(others, "key").filter("id < other_id").select("id", "other_id").distinct()
    own = firsts.select(F.col("first_id").alias("id"), "values")
    pairs = met.join(own, "id").join(own.select(F.col("id").alias("other_id"), F.col("values").alias("other_values")), "other_id")
    total = sum(F.greatest(F.coalesce(F.col(f), F.lit(0.0)), F.lit(0.0)) for f in fields)
    return compared(pairs.select(copies.columns).union(copies), fields).withColumn("information", total).filter(F.col("information") >= needed)


def learn(pairs: DataFrame, size: int, fields: Sequence[str], chance: np.ndarray) -> MatchModel:
    """Fits a ``MatchModel`` to ``pairs`` as ``likely_pairs`` gives them.

    The driver gets counts of pairs by pattern of agreement and rounded information, whose
    number does not grow with the data. A field's agreement is learned only where the
    other fields would have made the pair a likely one; elsewhere it had to agree.
    """
    needed, k = float(np.log(max(size, 2))), len(fields)
    state = [F.when(F.col(f).isNull(), 0).when(F.col(f) < 0, -1).otherwise(1).alias(f"s{i}") for i, f in enumerate(fields)]
    free = [(F.col("information") - F.greatest(F.coalesce(F.col(f), F.lit(0.0)), F.lit(0.0)) >= needed).alias(f"f{i}") for i, f in enumerate(fields)]
    counts: pd.DataFrame = pairs.groupBy(*state, *free, F.round("information", 1).alias("information")).count().toPandas()
    states, open_ = counts[[f"s{i}" for i in range(k)]].to_numpy(), counts[[f"f{i}" for i in range(k)]].to_numpy(bool)
    weight, information = counts["count"].to_numpy(float), counts["information"].to_numpy(float)
    agreement, others = np.full(k, 0.9), 0.1
    for _ in range(500):
        odds = np.log(others / max(size - 1, 1)) + information + np.where(
            states > 0, np.log(agreement), np.where(states < 0, np.log((1 - agreement) / (1 - chance)), 0)).sum(axis=1)
        matches = weight / (1 + np.exp(-odds))
        told = matches[:, None] * (open_ & (states != 0))
        # Ten invented matches, nine of which agree, keep a field that few pairs tell about near its start.
        now = ((told * (states > 0)).sum(axis=0) + 9) / (told.sum(axis=0) + 10)
        now, others_now = np.clip(now, 0.01, 0.999), min(1.0, (2 * matches.sum() + 1) / max(size, 1))
        moved = max(np.abs(now - agreement).max(), abs(others_now - others))
        agreement, others = now, others_now
        if moved < 1e-7:
            break
    return MatchModel(list(fields), agreement, chance, others / max(size - 1, 1))


def record_links(records: DataFrame, fields: Sequence[str], least: float = 0.9) -> DataFrame:
    """``(id, other_id, probability, agreed)`` for pairs of ids that are one with probability ``least`` or more.

    ``records`` has an ``id`` and an array of strings for each of ``fields``; rows with one
    id are taken together, and nulls, empty arrays and null ids say nothing. ``least`` must be 0.5 or more.
    ``agreed`` names the fields with a shared value. ``id`` is the smaller one. Ids whose
    values are all equal are linked to the smallest of them, which stands for them in
    links to others.
    """
    if least < 0.5:
        raise ValueError("pairs below a probability of 0.5 are not all searched for")
    valued, size, chance = informed_values(records.filter("id IS NOT NULL"), fields)
    pairs = freeze(likely_pairs(valued, size, fields))
    odds = learn(pairs, size, fields, chance).log_odds([F.col(f) for f in fields])
    agreed = F.array_compact(F.array(*[F.when(F.col(f) >= 0, F.lit(f)) for f in fields]))
    return pairs.select("id", "other_id", (1 / (1 + F.exp(-odds))).alias("probability"), agreed.alias("agreed")).filter(F.col("probability") >= least)
