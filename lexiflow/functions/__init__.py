"""Column expressions shared by the jobs; all run inside the JVM."""

from lexiflow.functions.text import (
    WHITESPACE,
    WORD_SEPARATORS,
    java_split,
    prefix_values,
    split_words,
)

__all__ = ["WHITESPACE", "WORD_SEPARATORS", "java_split", "prefix_values", "split_words"]
