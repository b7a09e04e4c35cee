import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiflow.functions.text import WHITESPACE, java_split, prefix_values, split_words

from helpers import JAVA_SPACE, java_split as py_split

WORD_RE = f"(?:{JAVA_SPACE}|[,.])+"


def split_of(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["s"] for r in df.select("i", expr(F.col("v")).alias("s")).collect()}
    return [got[i] for i in range(len(values))]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("A.", ["A"]),
        (" A", ["", "A"]),
        ("", [""]),
        (",.", []),
        ("a  b", ["a", "b"]),
        ("Red fish, blue fish.", ["Red", "fish", "blue", "fish"]),
        ("a\x0bb\fc\rd", ["a", "b", "c", "d"]),
        ("a b", ["a b"]),
    ],
)
def test_word_split_follows_java(spark, text, expected):
    assert split_of(spark, [text], split_words) == [expected]


def test_whitespace_split_keeps_inner_empties(spark):
    got = split_of(spark, ["a  b", " a", "   ", "a. ", ""], lambda c: java_split(c, WHITESPACE))
    assert got == [["a", "", "b"], ["", "a"], [], ["a."], [""]]


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(split_words("v").alias("s")).first()["s"] is None


alphabet = st.sampled_from(list("ab ,.\t\n\x0b\f\r Σ"))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=20))
def test_word_split_matches_java_rules(spark, texts):
    assert split_of(spark, texts, split_words) == [py_split(t, WORD_RE) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=20))
def test_whitespace_split_matches_java_rules(spark, texts):
    got = split_of(spark, texts, lambda c: java_split(c, WHITESPACE))
    assert got == [py_split(t, JAVA_SPACE) for t in texts]


def test_lower_uses_full_unicode_mapping(spark):
    df = spark.createDataFrame([("FISH!",), ("İlora",), ("ΔΡΟΜΟΣ",), ("ΣΑ",)], "w string")
    got = [r[0] for r in df.select(F.lower("w")).collect()]
    assert got == ["fish!", "i̇lora", "δρομος", "σα"]


def test_prefix_values(spark):
    df = spark.createDataFrame([(1,), (10,), (-3,), (None,)], "value bigint")
    got = [r[0] for r in df.select(prefix_values("value", "number")).collect()]
    assert got == ["number1", "number10", "number-3", None]
