"""Text expressions with the splitting rules of ``java.lang.String.split``.

``F.split`` keeps trailing empty strings; the split used by the word count and by
the tokenizer drops them while keeping a leading one, and turns an empty string
into one empty token. ``java_split`` restores that rule with array functions, so
it stays a native expression (no Python UDF) and works in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators of the word count: runs of white space, commas and full stops.
# ``\s`` is the Java class: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SEPARATORS = r"[\s,.]+"

# The tokenizer's separator: every single white-space character.
WHITESPACE = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, pattern: str) -> Column:
    """Split ``text`` at ``pattern`` as Java's ``String.split(pattern)`` does.

    Leading empty pieces are kept, trailing empty pieces are dropped, and the empty
    string gives ``[""]``. A null text gives null.
    """
    text = _col(text)
    parts = F.split(text, pattern, -1)
    # 1-based position, counted from the end, of the last non-empty piece; 0 if none.
    last_from_end = F.array_position(F.transform(F.reverse(parts), lambda p: p != F.lit("")), True)
    keep = F.when(last_from_end == 0, F.lit(0)).otherwise(F.size(parts) - last_from_end + 1)
    trimmed = F.when(
        last_from_end == 1, parts
    ).otherwise(F.slice(parts, F.lit(1), keep))
    return F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(trimmed)


def split_words(text: Column | str) -> Column:
    """Words of a line: pieces between runs of white space, commas and full stops."""
    return java_split(text, WORD_SEPARATORS)


def prefix_values(value: Column | str, prefix: str) -> Column:
    """``prefix`` followed directly by the decimal form of ``value``; null stays null."""
    return F.concat(F.lit(prefix), _col(value).cast("string"))
