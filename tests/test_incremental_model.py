"""The spam model learned from a stream equals one trained on all lines at once."""

import random
from math import exp, log

import pytest

from lexiflow import schemas
from lexiflow.plans import spam
from lexiflow.streaming import learning

from helpers import rows_of


def write(spark, folder, *files):
    for lines in files:
        spark.createDataFrame(lines, schemas.SMS_LINES).coalesce(1).write.mode("append").parquet(folder)


# Made-up messages with odd lines among them.
LINES = [(1, "ham,See you  at noon"), (2, "spam,WIN a prize"), (3, "ham,noon"), (4, "Spam spam,a label of its own"),
         (5, "spam"), (6, "spam,win win"), (7, "no label"), (8, "ham,"), (9, "")]


def expected(lines):
    rows = [(v.split(",", 1)[0], v.split(",", 1)[1].lower().split(" ")) for v in lines.values() if "," in v and (v.startswith("ham") or "spam" in v)]
    vocabulary = {t for _, tokens in rows for t in tokens}
    out = {}
    for c, label in enumerate(("ham", "spam")):
        own = [tokens for name, tokens in rows if name == label]
        classified = sum(name in ("ham", "spam") for name, _ in rows)
        size = sum(map(len, own))
        for t in vocabulary:
            n = sum(tokens.count(t) for tokens in own)
            out[float(c), t] = (log((len(own) + 1) / (classified + 2)), log((n + 1) / (size + len(vocabulary))))
    return out


def test_a_retried_batch_counts_once(spark, scratch):
    sink, lines = learning.SpamModelSink(scratch), spark.createDataFrame(LINES, schemas.SMS_LINES)
    sink(lines.filter("line_id < 4"), 0)
    sink(lines.filter("line_id >= 4"), 1)
    once = rows_of(learning.saved_model(spark, scratch))
    sink(lines.filter("line_id >= 4"), 1)
    assert rows_of(learning.saved_model(spark, scratch)) == once
