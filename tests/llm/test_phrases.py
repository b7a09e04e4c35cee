"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from lexiflow.llm import phrases as P


def plain_collocations(docs, least, covered_percent, top):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang, lower = lang or "und", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in wanted.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= covered_percent * a and p in [q[i : i + len(p)] for i in range(len(q))] for q, b in wanted.items())
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _docs():
    """Invented texts of few words, so that phrases repeat and overlap."""
    r = random.Random(3)
    vocabulary = ["New", "york", "new", "city", "a", "a", "b", "é", "ÉT", "x y", "中", "¡", "."] + [f"w{i}" for i in range(12)]
    make = lambda n: "".join(r.choice(vocabulary) + r.choice([" ", " ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for _ in range(n))
    docs = [(r.choice(["en", "fr", None]), make(r.randrange(80))) for _ in range(900)]
    return docs + [("en", None), ("en", ""), ("de", " . "), ("fr", "New York City " * 400), (None, "ab " * 30)]


@pytest.mark.parametrize("block,named,letters", [(P.BLOCK_BYTES, P.NAMED, len(P._LETTERS)), (200, 8, 3)])
def test_matches_plain_count(spark, monkeypatch, block, named, letters):
    monkeypatch.setattr(P, "NAMED", named)
    monkeypatch.setattr(P, "_LETTERS", P._LETTERS[:letters])
    monkeypatch.setattr(P, "BLOCK_BYTES", block)
    docs = _docs()
    frame = spark.createDataFrame([(*d, "kept out") for d in docs], "lang string, text string, phrase string")
    got = P.collocations(frame, 10, 50, 25).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(docs, 10, 50, 25)
    assert len(got) > 50


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 9_000_000_001
    got = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(P.cut_score("a", "l", "r")).first()[0]
    assert got == 1_000_000 * a * a // (left * right)


def test_no_texts(spark):
    assert P.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
