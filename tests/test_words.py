import pytest
from pyspark.sql import functions as F

from lexiflow.operators import frequency as ops
from lexiflow.plans import words

from helpers import duck, duck_rows, rows_of


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_batch_of_fish(spark):
    df = lines(spark, ["Red fish, blue fish.", " red FISH!", "", ",."])
    got = ops.top_k(ops.word_frequencies(df), 10).collect()
    assert [(r["word"], r["frequency"]) for r in got] == [
        ("", 2), ("fish", 2), ("red", 2), ("blue", 1), ("fish!", 1)
    ]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]


def test_empty_word_can_be_dropped(spark):
    df = lines(spark, ["", " a", "a"])
    got = {r["word"]: r["frequency"] for r in ops.word_frequencies(df, drop_empty=True).collect()}
    assert got == {"a": 2}


def test_explode_keeps_positions(spark):
    df = lines(spark, [" A b.", "c"])
    got = sorted(tuple(r) for r in ops.explode_words(df).collect())
    assert got == [(0, 0, ""), (0, 1, "A"), (0, 2, "b"), (1, 0, "c")]


def test_frequencies_add_up_to_word_count(spark):
    df = lines(spark, ["a b a", "B, c.", "", "a"])
    freq = ops.word_frequencies(df)
    assert freq.agg(F.sum("frequency")).first()[0] == ops.explode_words(df).count()


def test_top_k_per_group(spark):
    rows = [("x", "a", 3), ("x", "b", 3), ("x", "c", 1), ("y", "d", 2)]
    df = spark.createDataFrame(rows, "g string, word string, frequency long")
    got = sorted(tuple(r) for r in ops.top_k(df, 2, keys=["g"]).collect())
    assert got == [("x", 1, "a", 3), ("x", 2, "b", 3), ("y", 1, "d", 2)]


def test_top_k_plan_is_bounded(spark):
    df = lines(spark, ["a b", "b"])
    plan = ops.top_k(ops.word_frequencies(df), 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job,sql",
    [
        (words.explode_words, words.STREAM_WORDS_SQL),
        (words.lowercase_words, words.LOWERCASE_WORDS_SQL),
        (words.keyed_frequency, words.WORD_FREQUENCY_SQL),
        (words.top_k_words, words.TOP_WORDS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_word_jobs_match_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert rows_of(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


def test_frequency_sort_laws(spark, sf0001):
    ranked = sorted(words.frequency_sort(spark, sf0001).collect(), key=lambda r: r["rank"])
    freq = {r["word"]: r["frequency"] for r in words.keyed_frequency(spark, sf0001).collect()}
    assert [r["rank"] for r in ranked] == list(range(1, len(freq) + 1))
    assert all(a["frequency"] >= b["frequency"] for a, b in zip(ranked, ranked[1:]))
    assert {r["word"]: r["frequency"] for r in ranked} == freq
