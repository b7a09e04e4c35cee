"""Word counts over all stream lines, read as a table.

Words are split at runs of white space, commas and full stops (leading empty
word kept, trailing ones dropped), then lower-cased; the empty word is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow import schemas
from lexiflow.operators import frequency as freq_ops
from lexiflow.session import table_path
from lexiflow.sources.tables import read_table


def stream_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "stream_lines"), schemas.STREAM_LINES)


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, word``: every word of every stream line, case kept."""
    return freq_ops.explode_words(stream_lines_table(spark, data_dir).select("line_id", "value"))


def lowercase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, word``: the words lower-cased."""
    return freq_ops.lowercase_words(explode_words(spark, data_dir))


def keyed_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, frequency`` over all stream lines, repeated rows counted."""
    return freq_ops.word_frequencies(stream_lines_table(spark, data_dir).select("value"))


def frequency_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, word, frequency`` for every word, rank 1 the most frequent."""
    return freq_ops.frequency_sort(keyed_frequency(spark, data_dir))


def top_k_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent words over all stream lines."""
    return freq_ops.top_k(keyed_frequency(spark, data_dir), k)


# Reference SQL (DuckDB dialect) over a view ``stream_lines``.
# DuckDB's regex ``\s`` lacks the vertical tab, so the class is spelt out; its
# ``lower`` maps the dotted capital I to a plain i and ignores the final sigma,
# so both are rewritten before lower-casing.
STREAM_WORDS_SQL = r"""
WITH split AS (
  SELECT line_id, value, string_split_regex(value, '[\t\n\v\f\r ,.]+') AS p
  FROM stream_lines
), words AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN p[-1] = '' AND len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              WHEN p[-1] = '' THEN p[1:len(p) - 1]
              ELSE p END AS w
  FROM split
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, w[i] AS word
FROM words, range(1, len(w) + 1) t(i)
"""

LOWER_WORD_SQL = r"lower(regexp_replace(replace(word, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL*)$', '\1ς\2'))"

LOWERCASE_WORDS_SQL = f"""
SELECT line_id, position, {LOWER_WORD_SQL} AS word FROM ({STREAM_WORDS_SQL})
"""

WORD_FREQUENCY_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS frequency FROM ({LOWERCASE_WORDS_SQL}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS BIGINT) AS rank, word, frequency
FROM ({WORD_FREQUENCY_SQL}) ORDER BY frequency DESC, word LIMIT 10
"""

FREQUENCY_RANK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS BIGINT) AS rank, word, frequency
FROM ({WORD_FREQUENCY_SQL})
"""


def relay_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``host, rank, word, frequency``: the ten most frequent words of each relay.

    One relay delivers a large share of the lines, many of them the same canned
    text; the per-(host, word) count is folded map-side before the shuffle, and the
    per-host top ten is a window group limit, so the hot relay costs no more than
    the others after the first aggregation.
    """
    lines = stream_lines_table(spark, data_dir).select("host", "value")
    counts = freq_ops.keyed_frequency(freq_ops.line_words(lines, "value", keep=["host"]), keys=["host"])
    return freq_ops.top_k(counts, k, keys=["host"])


RELAY_TOP_WORDS_SQL = f"""
WITH words AS (
  SELECT s.host, {LOWER_WORD_SQL} AS word
  FROM ({STREAM_WORDS_SQL}) w JOIN (SELECT DISTINCT line_id, host FROM stream_lines) s USING (line_id)
), counts AS (
  SELECT host, word, CAST(count(*) AS BIGINT) AS frequency FROM words GROUP BY ALL
)
SELECT host, rank, word, frequency FROM (
  SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY frequency DESC, word) AS BIGINT) AS rank,
         word, frequency FROM counts) WHERE rank <= 10
"""


def relay_lateness(spark: SparkSession, data_dir: str, late_seconds: int = 60) -> DataFrame:
    """``host, lines, late_share, skew_share, missing_share`` per relay.

    A line is late when it was sent more than ``late_seconds`` before it arrived,
    skewed when its send time lies after its arrival (the producer's clock runs
    ahead), and missing when it has no send time. Every delivered row counts; the
    per-host aggregation is folded map-side, so the hot relay costs no extra shuffle.
    """
    lines = stream_lines_table(spark, data_dir).select("host", "sent_at", "received_at")
    gap = F.unix_micros("received_at") - F.unix_micros("sent_at")
    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    counts = lines.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        flag(gap > late_seconds * 1_000_000).alias("late"),
        flag(gap < 0).alias("skewed"),
        flag(F.col("sent_at").isNull()).alias("missing"),
    )
    return counts.select(
        "host",
        "lines",
        (F.col("late") / F.col("lines")).alias("late_share"),
        (F.col("skewed") / F.col("lines")).alias("skew_share"),
        (F.col("missing") / F.col("lines")).alias("missing_share"),
    )


RELAY_LATENESS_SQL = """
SELECT host, CAST(count(*) AS BIGINT) AS lines,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 60000000) / count(*) AS late_share,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) < 0) / count(*) AS skew_share,
       count(*) FILTER (WHERE sent_at IS NULL) / count(*) AS missing_share
FROM stream_lines GROUP BY host
"""
