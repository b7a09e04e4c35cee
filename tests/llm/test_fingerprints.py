"""Order MinHash against a plain version of its definition, and what it promises about texts."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from lexiflow.llm import fingerprints as P

MASK = (1 << 64) - 1


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def _hash(*values):
    seed = 42
    for v in values:
        seed = xxhash.xxh64(v.encode() if isinstance(v, str) else (v & MASK).to_bytes(8, "little"), seed=seed).intdigest()
    return _signed(seed)


def plain_fingerprint(text):
    """Numbers every k-mer, orders them at random, and hashes the smallest of each bin in text order."""
    if not text:
        return ""
    words = [_hash(w) for w in text.split(" ")]
    kmers = [_hash(*words[i : i + P.KMER]) >> P.PLACE_BITS for i in range(max(1, len(words) - P.KMER + 1))]
    seen, order = {}, []
    for place, k in enumerate(kmers):
        n = seen[k] = seen.get(k, -1) + 1
        order.append(((_hash(k, n) >> P.PLACE_BITS) if n else k, place))
    bins = 64 - P.PLACE_BITS - P.BIN_BITS
    out = []
    for b, group in itertools.groupby(sorted(order), lambda e: e[0] >> bins):
        chosen = sorted(list(group)[: P.TUPLE], key=lambda e: e[1])
        out.append(f"{b + (1 << P.BIN_BITS - 1):02X}{_hash(*[k << P.PLACE_BITS for k, _ in chosen]) & 0xFFFF:04X}")
    return " ".join(out)


def _prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", P.fingerprint(F.col("text")).alias("f")).collect()
    return [f for _, f in sorted(rows)]


def _likeness(spark, a, b):
    f = _prints(spark, [a, b])
    return spark.createDataFrame([tuple(f)], "a string, b string").select(P.likeness(F.col("a"), F.col("b"))).first()[0]


def _words(n, seed, vocabulary=2000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def test_matches_plain_version(spark):
    texts = [None, "", " ", "one", "two words", "a a a a a a a a", "x  y\nz \t q", " ".join(_words(700, 1)), " ".join(_words(900, 2, vocabulary=3)), "tail " * 50]
    assert _prints(spark, texts) == [plain_fingerprint(t) for t in texts]


def test_equal_texts_and_empty_ones(spark):
    text = " ".join(_words(300, 3))
    assert _likeness(spark, text, text) == 1.0
    assert _likeness(spark, "", None) == 1.0
    assert _likeness(spark, "", text) == 0.0


def test_follows_edit_distance(spark):
    words, other = _words(2000, 4), _words(2000, 5)
    one_edit = words[:900] + ["changed"] + words[901:]
    half, moved = words[:1000] + other[:1000], words[1000:] + words[:1000]
    near, mixed, swapped, far = (_likeness(spark, " ".join(words), " ".join(w)) for w in (one_edit, half, moved, other))
    assert near > 0.9 > mixed > far
    # The same k-mers in another order: a set of them would hardly change.
    assert swapped < 0.75
    assert far == pytest.approx(0, abs=0.03)


def test_scripts_without_spaces_count_by_the_character(spark):
    text = "今日はとても良い天気ですから公園まで歩いて行きましょう" * 4
    assert 0.3 < _likeness(spark, text, text.replace("公園", "学校", 1)) < 1


def test_very_long_text(spark):
    assert len(_prints(spark, [" ".join(_words(400_000, 6))])[0].split()) == 1 << P.BIN_BITS
