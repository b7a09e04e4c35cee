"""Lasting ids for lines of text files, which come without any.

A file system promises neither an order of files nor how they are cut into tasks, so a
position says nothing lasting about a line. A line is known by its text and by which
occurrence of that text it is. A registry holds the ids given so far, as runs: occurrences
``first`` to ``last`` of ``value`` have the ids from ``first_id`` on. Every later
numbering matches lines with the registry and adds runs for what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.operators.ordering import running_totals
from lexiflow.sources.versions import read_newest, replace_table

#: Occurrences in one run at most, so that no row stands for an unbounded number of lines.
RUN_LINES = 1 << 16

REGISTRY = T.StructType([T.StructField("value", T.StringType()), *[T.StructField(n, T.LongType()) for n in ("first", "last", "first_id")]])


def number_lines(lines: DataFrame, registry: str) -> DataFrame:
    """``line_id, value`` for every row of ``lines(value)``, repeats included.

    A line that was numbered with the same ``registry`` before keeps its id, whatever was
    added, moved between files or cut differently. Of repeats that became fewer, those
    numbered first remain. Ids count from 1. The registry is replaced as a whole, so of two
    numberings at the same time only one may be kept: run them one after the other.
    """
    spark = lines.sparkSession
    known = read_newest(spark, registry, REGISTRY)
    counts = lines.groupBy("value").agg(F.count(F.lit(1)).alias("lines"))
    seen = known.groupBy("value").agg(F.max("last").alias("seen"))
    fresh = counts.join(seen, "value", "left").withColumn("seen", F.coalesce("seen", F.lit(0))).filter("lines > seen")
    runs = fresh.select("value", "lines", F.explode(F.sequence(F.col("seen") + 1, F.col("lines"), F.lit(RUN_LINES))).alias("first"))
    runs = runs.select("value", "first", F.least("lines", F.col("first") + RUN_LINES - 1).alias("last")).withColumn("size", F.col("last") - F.col("first") + 1)

    taken = known.agg(F.coalesce(F.max(F.col("first_id") + F.col("last") - F.col("first")), F.lit(0))).first()[0]
    placed = running_totals(runs, [F.asc("value"), F.asc("first")], ["size"])
    added = placed.select("value", "first", "last", (taken + F.col("size_cum") - F.col("size") + 1).alias("first_id"))
    every = replace_table(known.union(added), registry, REGISTRY)

    here = every.join(counts, "value").filter("first <= lines")
    occurrence = F.explode(F.sequence(F.col("first"), F.least("last", "lines"))).alias("occurrence")
    return here.select("value", "first", "first_id", occurrence).select((F.col("first_id") + F.col("occurrence") - F.col("first")).alias("line_id"), "value")
