"""Alignment within a band against the full table of edits, and items in documents without an id. All texts are made up."""

import random

import numpy as np

from lexiflow.llm import decontamination as D


def plain_edits(item, region):
    """The fewest edits that turn ``item`` into some part of ``region``."""
    row = [0] * (len(region) + 1)
    for i, c in enumerate(item, 1):
        above, row = row, [i]
        for j, d in enumerate(region, 1):
            row.append(min(above[j - 1] + (c != d), above[j] + 1, row[-1] + 1))
    return min(row)


def test_alignment_finds_what_the_full_table_finds():
    r = random.Random(4)
    letters = lambda n: [r.randrange(97, 101) for _ in range(n)]
    found = 0
    for _ in range(800):
        item, budget = letters(r.randrange(1, 40)), r.randrange(5)
        changed = [c for c in item if r.random() > 0.05] + letters(r.randrange(3))
        region = letters(r.randrange(12)) + changed + letters(r.randrange(12))
        edits, hit = plain_edits(item, region), D.aligned(np.array(item, np.uint32), np.array(region, np.uint32), budget)
        assert (hit is not None) == (edits <= budget)
        if hit:
            found += 1
            assert hit[0] == edits and plain_edits(item, region[hit[1] : hit[2]]) == edits
    assert 200 < found < 800


def test_every_occurrence_within_budget_is_found():
    r = random.Random(11)
    word = lambda n: "".join(r.choice("abcdefghijklmnop") for _ in range(n))
    for n in [*range(D.Q, 64), 100, 199, 200, 400]:
        for _ in range(6):
            item = word(n)
            budget, changed = int(D.EDIT_SHARE * n), list(item)
            for i in range(budget):  # as far apart as can be, so the pieces between them are shortest
                at = (2 * i + 1) * n // (2 * budget) if r.random() < 0.5 else (i + 1) * n // (budget + 1)
                changed[at] = r.choice(["", "x", changed[at] + "y"])
            before = word(r.randrange(50))
            hits = D.Index([(5, item)]).search(f"{before} {''.join(changed)} {word(30)}")
            assert hits and all(i == 5 and edits <= budget for i, _, _, edits in hits), (n, item, changed)
            assert any(abs(start - len(before) - 1) <= budget for _, start, _, _ in hits)
        assert D.Index([(5, item)]).search(word(300)) == []


def test_documents_without_an_id(spark):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    docs = spark.createDataFrame([(None, f"so {item}"), ((1 << 60) + 1, item), (None, None), (3, "clean")], "doc_id long, text string")
    rows = D.find_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.item_id, r.start, r.edits) for r in rows) == [(str((1 << 60) + 1), 7, 0, 0), ("None", 7, 3, 0)]
