import random

from pyspark.sql import functions as F

from lexiflow.operators.ordering import global_rank, running_totals


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), i, rnd.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k int, v long").repartition(7)
    out = running_totals(df, [F.desc("k")], ["v"], ["g"], with_totals=True).collect()
    got = {(r["g"], r["k"]): (r["v_cum"], r["v_total"]) for r in out}
    for g in "abc":
        mine = sorted((k, v) for gg, k, v in rows if gg == g)[::-1]
        acc, total = 0, sum(v for _, v in mine)
        for k, v in mine:
            acc += v
            assert got[(g, k)] == (acc, total)
    assert len(got) == len(rows)


def test_running_totals_without_groups(spark):
    df = spark.createDataFrame([(i, 1) for i in range(1000)], "k int, v long").repartition(5)
    out = running_totals(df, [F.asc("k")], ["v"], with_totals=True).collect()
    assert sorted((r["k"], r["v_cum"]) for r in out) == [(i, i + 1) for i in range(1000)]
    assert {r["v_total"] for r in out} == {1000}


def test_global_rank_is_a_permutation(spark):
    rnd = random.Random(5)
    rows = [(f"w{i}", rnd.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, frequency long")
    out = global_rank(df, [F.desc("frequency"), F.asc("word")]).collect()
    by_rank = sorted(out, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["word"], r["frequency"]) for r in by_rank] == expected
