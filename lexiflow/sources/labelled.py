"""Labelled message lines: ``label,text`` rows as a message file delivers them.

The loose label test and the split at the first comma are kept exactly: no CSV
unquoting, no trimming, and a line that passes the test without holding a comma
is set aside instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow import schemas
from lexiflow.sources.tables import read_table

# The label test: a line passes if it starts with "ham" or contains "spam" anywhere
# (case-sensitive, on the exact characters).
LABEL_PATTERN = "^ham|spam"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of numbered lines, ``line_id bigint, value string``."""
    return read_table(spark, path, schemas.SMS_LINES)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as lines, numbering them with unique (not consecutive) ids.

    The scan is split across tasks like any text source; there is no driver-side read.
    """
    return spark.read.text(path, wholetext=False).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value")
    )


def passes_label_test(value: Column, pattern: str = LABEL_PATTERN) -> Column:
    return value.rlike(pattern)


def regex_filter(lines: DataFrame, pattern: str = LABEL_PATTERN, col: str = "value") -> DataFrame:
    """Keep the lines in which ``pattern`` finds a match (anywhere, unless anchored)."""
    return lines.filter(F.col(col).rlike(pattern))


def _has_comma(col: str) -> Column:
    return F.instr(F.col(col), ",") > 0


def split_label_text(lines: DataFrame, col: str = "value", id_col: str = "line_id") -> DataFrame:
    """Split each line at its first comma into ``label`` and ``text``.

    Lines without a comma give no row; either part may be empty.
    """
    parts = F.split(F.col(col), ",", 2)
    return lines.filter(_has_comma(col)).select(
        F.col(id_col), parts.getItem(0).alias("label"), parts.getItem(1).alias("text")
    )


def labelled_text_scan(
    lines: DataFrame,
    pattern: str = LABEL_PATTERN,
    col: str = "value",
    id_col: str = "line_id",
    on_malformed: str = "drop",
) -> DataFrame:
    """Lines that pass the label test and hold a comma, as ``line_id, label, text``.

    ``on_malformed="error"`` makes a passing line without a comma fail the job
    instead of being left out; ``malformed_lines`` returns those lines.
    """
    passing = regex_filter(lines, pattern, col)
    if on_malformed == "error":
        passing = passing.withColumn(
            col,
            F.when(
                ~_has_comma(col),
                F.raise_error(F.concat(F.lit("labelled line without a comma: "), F.col(col))),
            ).otherwise(F.col(col)),
        )
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'error'")
    return split_label_text(passing, col, id_col)


def malformed_lines(
    lines: DataFrame, pattern: str = LABEL_PATTERN, col: str = "value"
) -> DataFrame:
    """Lines that pass the label test but hold no comma, unchanged."""
    return regex_filter(lines, pattern, col).filter(~_has_comma(col))
