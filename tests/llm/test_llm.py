"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

Texts, conversations, personal data and urls in these tests are made up.
"""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiflow.llm import chat, decontamination, language, minhash, packing, personal_data, text, token_counts, toxicity, urls, vectors

pytest.importorskip("tokenizers")
ODD_TEXTS = ["", None, " ", " a\t b  c\n\n d \t\n e", "x<|endoftext|> y  z", " lead", "trail  ", "a b 　 c", "I'll 12\x1c5 \x85", "word\n\n\nfoo  bar", "one", "one two",
             "again and again the same words", "again and again the same words", "w" * 50_000, "long text of many words " * 5_000]
WORDS = [a + b for a in ("ka", "lo", "mi", "tre", "sun") for b in ("ra", "ne", "vo", "pit", "sel", "du")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns that operators use for themselves."""
    return spark.createDataFrame([(i, t, "mine", -1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, tasks string, length long")


def direct(name, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in encoder.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_equal_direct_encoding(docs):
    for frequent in (3, 100_000):
        rows = token_counts.count_tokens(docs, text.tokenizer_json("word_bpe_49k.json"), frequent).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: len(t) for i, t in enumerate(direct("word_bpe_49k.json", ODD_TEXTS))}
        assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(ODD_TEXTS)}
    assert token_counts.count_tokens(docs.limit(0), text.tokenizer_json("word_bpe_49k.json")).count() == 0


def test_packed_pieces_restore_every_document(docs):
    rows = packing.pack(docs, text.tokenizer_json("byte_bpe_50k.json"), window=64).collect()
    whole, windows = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.ids_crc32 == zlib.crc32(r.ids)
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert whole == {i: ids + [0] for i, ids in enumerate(direct("byte_bpe_50k.json", ODD_TEXTS))}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert sum(n < 64 for n in windows.values()) <= 1 and max(windows.values()) == 64
    assert packing.pack(docs.limit(0), text.tokenizer_json("byte_bpe_50k.json")).count() == 0


def test_plan_fills_windows_when_all_lengths_are_equal():
    runs = packing.plan({700: 1000}, 1024)
    windows = (runs.sequence.max() + 1)
    assert windows == -(-700 * 1000 // 1024)


def components(n, linked):
    best = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(best[i], best[j])
            changed |= best[i] != low or best[j] != low
            best[i] = best[j] = low
    return best


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(3)
    texts = list(ODD_TEXTS[:14])
    for _ in range(6):
        base = random.choices(WORDS, k=120)
        for _ in range(8):
            copy = list(base)
            for _ in range(random.randrange(8)):
                copy[random.randrange(len(copy))] = random.choice(WORDS)
            texts.append(" ".join(copy))
    words = [(t or "").lower().encode().split() for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in words]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = minhash.near_duplicates(docs, 3, 85, 16).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == components(len(texts), linked)
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    random_numbers = np.random.default_rng(1)
    base = random_numbers.normal(size=(12, 16))
    rows = np.repeat(base, 6, axis=0) + random_numbers.normal(scale=0.12, size=(72, 16))
    rows[5] = rows[4]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(100 + i, r) for i, r in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in vectors.near_vectors(frame).collect()}
    assert [got[i].n_links for i in range(72)] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(72)] == components(72, list(zip(*np.nonzero(near))))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 106))
    assert vectors.near_vectors(frame.limit(0)).count() == 0


def test_benchmark_items_are_found_with_edits_and_clean_texts_left(spark):
    random.seed(4)
    item = " ".join(random.choices(WORDS, k=30))
    edited = item.replace(" ", ", ", 3)[:-20] + "x" + item[-20:]
    texts = ["pre " * 40 + item.upper() + " post", "a " + edited, " ".join(random.choices(WORDS, k=400)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "ab")], "item_id long, text string")
    rows = decontamination.find_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 1), (1, 1)}
    hit = next(r for r in rows if r.doc_id == 0)
    assert texts[0][hit.start : hit.end] == item.upper() and hit.edits == 0
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_strict_spans_and_redaction(spark):
    line = "mail a.b@c.example, call +1 (555) 010-7713, from 10.0.0.1 or 999.1.1.1, card 4242 4242 4242 4242"
    assert [(k, line[a:b]) for k, a, b in personal_data.strict_spans(line)] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4242 4242 4242 4242"), ("phone", "+1 (555) 010-7713")]
    docs = spark.createDataFrame([(1, line), (2, None), (3, ""), (4, "no data, 12 eggs"), (5, "call (017) 555-7713 now")], "doc_id long, text string")
    marked = personal_data.mark(docs, personal_data.train())
    got = {r.doc_id: r.t for r in marked.select("doc_id", personal_data.redacted(F.col("text"), F.col("personal_data")).alias("t")).collect()}
    assert got[1] == "mail <email>, call <phone>, from <ip> or 999.1.1.1, card <card>" or "4242" not in got[1]
    assert (got[2], got[3], got[4], got[5]) == (None, "", "no data, 12 eggs", "call <phone> now")


def test_toxicity_reaches_misspellings():
    random.seed(5)
    clean = [" ".join(random.choices(WORDS, k=60)) for _ in range(300)]
    toxic = [" ".join(random.choices(WORDS, k=30) + ["horribleman"] * 2 + random.choices(WORDS, k=30)) for _ in range(60)]
    model = toxicity.train(clean + toxic, [0] * 300 + [1] * 60)
    scores = toxicity.Scorer(model)([clean[0], toxic[0], " ".join(WORDS[:12] + ["horriblemen", "horribelman"]), "", None])
    assert scores[0] < 0.5 < scores[1] and scores[2] > scores[0] and all(0 <= s <= 1 for s in scores)


def test_toxicity_learns_from_whole_texts_and_nothing_without_labels(spark):
    chosen = random.Random(6)
    late = lambda word: " ".join([*chosen.choices(WORDS, k=1500), *[word] * 4])
    docs = spark.createDataFrame([(i, late("horribleman") if i < 40 else late("kane")) for i in range(160)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("toxic"))
    asked = spark.createDataFrame([("such a horribleman here",), (" ".join(WORDS[:8]),)], "text string")
    assert [r.predicted for r in toxicity.score(asked, toxicity.fit(docs, labels)).collect()] == [1, 0]
    assert {r.predicted for r in toxicity.score(asked, toxicity.fit(docs, labels.limit(0))).collect()} == {0}


def test_languages_and_spans(spark):
    lines = [("the house and the river with that thing", "en"), ("das haus und der fluss mit einem schönen ding", "de"), ("дом и река с этой вещью", "ru")]
    docs = spark.createDataFrame([(*line,) for line in lines * 5] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.fit(docs)
    mixed = " ".join([lines[0][0]] * 4 + [lines[1][0]] * 3)
    asked = spark.createDataFrame([(mixed,), ("река",), ("12 !",), (None,), ("",), ("m² km²",)], "text string")
    rows = language.identify(asked, model).collect()
    assert [r.lang_pred for r in rows[:5]] == ["en", "ru", "und", "und", "und"] and rows[5].lang_pred in ("en", "de")
    assert [s.lang for s in rows[0].lang_spans] == ["en", "de"]
    assert language.identify(asked, language.fit(docs.limit(0))).first().lang_pred == "und"


def test_spans_are_the_best_of_all_labellings():
    random_numbers = np.random.default_rng(7)
    halves = np.array([[0, -8, -3], [0, -8, -3], [-8, 0, -3], [-8, 0, -3]], float)
    assert language.spans(halves) == [(0, 2, 0), (2, 4, 1)]
    paths = np.array(list(itertools.product(range(3), repeat=6)))
    switches = (paths[:, 1:] != paths[:, :-1]).sum(axis=1)
    for _ in range(500):
        scores = -random_numbers.uniform(0, language.SWITCH, (6, 3)) * (random_numbers.random((6, 3)) < 0.7)
        found = language.spans(scores)
        value = sum(scores[a:b, k].sum() for a, b, k in found) - language.SWITCH * (len(found) - 1)
        assert value == pytest.approx((scores[np.arange(6), paths].sum(axis=1) - language.SWITCH * switches).max())


def test_chats_are_read_back_whatever_they_say(spark):
    bits, rows, random_bits = ["</turn>", "### ", "\\", ": ", "x", "\n", "###", ":"], [], random.Random(6)
    for c in range(300):
        said = ["".join(random_bits.choices(bits, k=random_bits.randrange(6))) for _ in range(3)]
        rows += [(c, 0, said[0], said[1]), (c, 1, "assistant", said[2]), (c, 2, None, None)]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = formatted.select("conv_id", chat.parse(F.col("formatted")).alias("turns"), chat.text_under(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    for r in got:
        want = [(role or "", text or "") for c, _, role, text in rows[3 * r.conv_id : 3 * r.conv_id + 3]]
        assert [tuple(t) for t in r.turns] == want
        assert r.loss == "".join(text for role, text in want if role == "assistant")


def test_control_strings_stand_only_where_turns_begin_and_end(spark):
    said = ["a </turn> b", "a ### b", "\\### Assistant: </turn> ok", "</turn>", "### ", "#### x", "plain"]
    rows = [(c, t, role, text) for c, text in enumerate(said) for t, role in enumerate(("user", "assistant"))]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = formatted.select("conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns")).collect()
    assert len(got) == len(said)
    for r in got:
        assert r.formatted.count("</turn>") == r.formatted.count("### ") == 2
        assert [tuple(t) for t in r.turns] == [("user", said[r.conv_id]), ("assistant", said[r.conv_id])]


def test_url_rules_and_reputation(spark):
    pages = [(i, f"http://bad.example/{i}") for i in range(40)] + [(100 + i, f"http://Good.example/{i}") for i in range(40)]
    pages += [(200, "https://a.b.com/en/x?y"), (201, None), (202, "no scheme"), (203, "http://xb.com")]
    outcomes = [(i, int(i >= 100)) for i, _ in pages[:80]] + [(201, None)]
    rules = [("allow", "com", "/"), ("block", "b.com", "/en/")]
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, good int"), rules)
    got = {r.page_id: r for r in judged.collect()}
    assert len(got) == len(pages) and {got[i].verdict for i in range(40)} == {"block"} and {got[100 + i].verdict for i in range(40)} == {"allow"}
    assert (got[200].rule, got[200].verdict, got[200].path) == ("b.com/en/", "block", "/en/x")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (201, 202, 203)] == [("", "", None), ("", "", None), ("xb.com", "", None)]


def test_hosts_without_labels_are_judged_by_the_levels_above(spark):
    labelled = [(f"http://h{i % 8}.bad.net/{i}", 0) for i in range(80)] + [(f"http://h{i % 8}.good.org/{i}", 1) for i in range(120)] + [(f"http://s{i}.low/", 0) for i in range(60)]
    asked = {"http://new.bad.net/": "block", "http://new.good.org/": "allow", "http://other.low/": "block", "http://a.b.unseen/": "allow"}
    pages = spark.createDataFrame(list(enumerate([u for u, _ in labelled] + list(asked))), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, good) for i, (_, good) in enumerate(labelled)], "page_id long, good int")
    got = {r.page_id: r for r in urls.judge_urls(pages, outcomes, []).collect()}
    assert [got[len(labelled) + i].verdict for i in range(len(asked))] == list(asked.values())
    assert len(got) == len(labelled) + len(asked) and all(r.good_share is not None for r in got.values())
    # Mostly bad labels overall: a suffix never seen is judged by them.
    few = {r.page_id: r.verdict for r in urls.judge_urls(pages, outcomes.filter("good = 0"), []).collect()}
    assert few[len(labelled) + 3] == "block"
    assert {(r.verdict, r.good_share) for r in urls.judge_urls(pages, outcomes.limit(0), []).collect()} == {("allow", None)}
