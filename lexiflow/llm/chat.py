"""Chat formatting with a grammar that is read back before the text is released.

A conversation is rendered as turns ``### role: text</turn>`` and a line feed. Control
strings inside roles and texts would break that grammar, so rendering is checked:
a parser with no knowledge of the source reads the rendered text, and where its turns
differ from the source the conversation is rendered again with its control strings
broken by a backslash each. Only SQL expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>"

#: Control strings in two parts, between which escaping puts one more backslash. A text
#: must not hold a turn's opening or end, a role also not what ends the role.
_IN_TEXT = (("<", "/turn>"), ("#", "## "))
_IN_ROLE = (*_IN_TEXT, (":", " "))


def _escape(text: Column, controls: tuple) -> Column:
    for first, rest in controls:
        text = F.regexp_replace(text, rf"{first}(\\*){rest}", rf"{first}\\$1{rest}")
    return text


def _unescape(text: Column, controls: tuple) -> Column:
    for first, rest in reversed(controls):
        text = F.regexp_replace(text, rf"{first}\\(\\*){rest}", f"{first}$1{rest}")
    return text


def _render(turns: Column, escaped: bool) -> Column:
    put = _escape if escaped else lambda text, _: text
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), put(t.role, _IN_ROLE), F.lit(AFTER_ROLE), put(t.text, _IN_TEXT), F.lit(CLOSE + "\n"))), "")


def _raw_turns(formatted: Column) -> Column:
    """Turns as they stand in the formatted text: ``struct(role, text, start)``, still escaped.

    ``start`` is the number of characters before the turn's text. Every end and opening
    counts, wherever it stands, so a text that holds one unescaped is not read back whole.
    """
    bodies = F.filter(F.split(formatted, f"{CLOSE}\n?|(?={OPEN})"), lambda b: b != "")
    cut = lambda body: F.split(F.substr(body, F.lit(len(OPEN) + 1)), AFTER_ROLE, 2)
    turns = F.transform(bodies, lambda b: F.struct(cut(b)[0].alias("role"), F.coalesce(F.get(cut(b), F.lit(1)), F.lit("")).alias("text")))
    role_and_marks = lambda t: F.length(t.role) + len(OPEN) + len(AFTER_ROLE)
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<role: string, text: string, start: int>>").alias("turns")),
        lambda done, t: F.struct(
            (done.at + role_and_marks(t) + F.length(t.text) + len(CLOSE) + 1).alias("at"),
            F.concat(done.turns, F.array(F.struct(t.role.alias("role"), t.text.alias("text"), (done.at + role_and_marks(t)).alias("start")))).alias("turns")),
        lambda done: done.turns)


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``."""
    return F.transform(_raw_turns(formatted), lambda t: F.struct(_unescape(t.role, _IN_ROLE).alias("role"), _unescape(t.text, _IN_TEXT).alias("text")))


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where the texts of ``role`` lie: ``array<struct<start, length>>`` in characters, counted from 0."""
    own = F.filter(_raw_turns(formatted), lambda t: _unescape(t.role, _IN_ROLE) == role)
    return F.transform(own, lambda t: F.struct(t.start.alias("start"), F.length(t.text).alias("length")))


def text_under(formatted: Column, spans: Column) -> Column:
    """The texts at ``spans`` of a formatted conversation, unescaped, with nothing between them."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substr(formatted, s.start + 1, s.length), _IN_TEXT)), "")


def format_chats(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for each conversation of ``messages(conv_id, turn, role, text)``.

    Turns are ordered by ``turn`` (nulls first), then role and text, so repeated turn
    numbers have one order. Null roles and texts count as empty. Fails if a rendered
    conversation can't be read back. Further columns are ignored. A conversation is
    one row, so it must fit in a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    chats = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select("conv_id", source.alias("turns"))
    plain = chats.withColumn("plain", _render(F.col("turns"), escaped=False))
    tried = plain.select("conv_id", "turns", F.when(parse(F.col("plain")) == F.col("turns"), F.col("plain"))
                         .otherwise(_render(F.col("turns"), escaped=True)).alias("formatted"))
    checked = F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.col("conv_id").cast("string"))))
    return tried.select("conv_id", checked.alias("formatted")).withColumn("loss_spans", loss_spans(F.col("formatted")))
