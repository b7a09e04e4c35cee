"""Line ids that outlast changes of the files, and training on such lines. All lines are made up."""

import os
from collections import Counter

from lexiflow.plans import spam
from lexiflow.sources.numbering import number_lines


def _write(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def _ids(spark, folder, registry):
    rows = [(r.value, r.line_id) for r in number_lines(spark.read.text(folder), registry).collect()]
    assert len({i for _, i in rows}) == len(rows)
    return rows


def test_ids_outlast_other_files_and_other_cuts(spark, scratch):
    registry = f"{scratch}/ids"
    first = _ids(spark, _write(f"{scratch}/1", {"a": "x\r\ny\rx\n\nspäm,é\n", "b": "y\nx\nz"}), registry)
    assert Counter(v for v, _ in first) == {"x": 3, "y": 2, "": 1, "späm,é": 1, "z": 1}
    # The same lines cut elsewhere, and new ones that sort before, between and after them.
    second = _ids(spark, _write(f"{scratch}/2", {"0": "a\nx\nz\ny\n", "c": "x\ny\nmm\nx\nx\n", "d": "späm,é\n\nzz\n"}), registry)
    assert set(first) < set(second)
    assert Counter(v for v, _ in second) - Counter(v for v, _ in first) == {"a": 1, "x": 1, "mm": 1, "zz": 1}
    # Lines that are gone for a while come back under their ids.
    third = _ids(spark, _write(f"{scratch}/3", {"e": "x\nzz\n"}), registry)
    assert set(third) < set(second)
    assert set(_ids(spark, f"{scratch}/2", registry)) == set(second)


def test_many_repeats_are_cut_into_runs(spark, scratch, monkeypatch):
    monkeypatch.setattr("lexiflow.sources.numbering.RUN_LINES", 7)
    first = _ids(spark, _write(f"{scratch}/1", {"a": "same\n" * 50}), f"{scratch}/ids")
    second = _ids(spark, _write(f"{scratch}/2", {"a": "same\n" * 70 + "other\n"}), f"{scratch}/ids")
    assert len(first) == 50 and len(second) == 71 and set(first) < set(second)


def test_training_keeps_ids_and_sides(spark, scratch):
    line = lambda i: f"spam,WIN cash prize {i % 7} now, call" if i % 4 == 0 else f"ham,see you at home {i % 9}, ok"
    lines = [line(i) for i in range(240)] + ["label,message", "spam", "Ham,not this one", "ham no comma"]
    _write(f"{scratch}/1", {"a": "\n".join(lines)})
    _write(f"{scratch}/2", {"a": "\r\n".join(lines[100:]), "b": "\n".join([*lines[:100], "spam,WIN again", "ham,home again"])})
    runs = []
    for n in (1, 2):
        scored, metrics = spam.train_on_text_files(spark, f"{scratch}/{n}", f"{scratch}/model", f"{scratch}/ids", grid=[0.5, 1.0])
        runs.append({r.line_id: r for r in scored.collect()})
        assert metrics["test_area"] > 0.8 and metrics["train_rows"] + metrics["test_rows"] == len(runs[-1]) == 238 + 2 * n
    assert Counter((r.label, r.text) for r in runs[0].values()) == Counter(tuple(v.split(",", 1)) for v in lines[:240])
    for i, r in runs[0].items():
        assert (runs[1][i].label, runs[1][i].text, runs[1][i].split) == (r.label, r.text, r.split)
        assert r.prediction == (r.label == "spam")
    assert 0.45 < sum(r.split == "train" for r in runs[0].values()) / 240 < 0.75


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbered_lines_are_joined_once_and_not_folded(spark, scratch):
    lines = [f"spam,WIN prize {i}" if i % 3 == 0 else f"ham,at home {i}" for i in range(60)]
    folder = _write(f"{scratch}/1", {"a": "\n".join(lines)})
    scored, _ = spam.train_on_text_files(spark, folder, f"{scratch}/model", f"{scratch}/ids", grid=[1.0])
    assert "Join" not in _plan(scored) and scored.count() == 60
    corpus = spam.SpamCorpus(spark, folder, labelled=scored.select("line_id", "label", "text"))
    assert "Exchange" not in _plan(corpus.folded) and corpus.folded.filter("copies = 1").count() == 60
    corpus.close()
