"""Labelled message lines: the label test, the split into label and text, label
statistics, tokens and the term vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.classify import encoding
from lexiflow.operators import frequency as freq_ops
from lexiflow.operators import records
from lexiflow.session import fresh_path, table_path
from lexiflow.sources import labelled as labelled_src


def sms_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines, read with their declared schema."""
    return labelled_src.read_lines(spark, table_path(data_dir, "sms_lines"))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, text`` of the lines that pass the label test and hold a comma."""
    return labelled_src.labelled_text_scan(sms_lines(spark, data_dir))


def regex_filter(spark: SparkSession, data_dir: str, pattern: str = labelled_src.LABEL_PATTERN) -> DataFrame:
    """Raw lines that start with ``ham`` or contain ``spam``: ``line_id, value``."""
    return labelled_src.regex_filter(sms_lines(spark, data_dir), pattern)


def split_label_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with a comma split at its first comma, without the label test."""
    return labelled_src.split_label_text(sms_lines(spark, data_dir))


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Lines that pass the label test but hold no comma, written apart and returned.

    ``output`` must not exist yet; without it each call writes a folder of its own.
    """
    output = output or fresh_path(spark, "quarantine", data_dir)
    labelled_src.malformed_lines(sms_lines(spark, data_dir)).write.parquet(output)
    return spark.read.parquet(output)


def labelled_text_scan(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The labelled rows; lines that cannot be split are quarantined on the way."""
    malformed_line_quarantine(spark, data_dir, quarantine)
    return labelled_rows(spark, data_dir)


def label_filter(spark: SparkSession, data_dir: str, label: str = "spam") -> DataFrame:
    """Labelled rows whose label is exactly ``label``."""
    return records.label_filter(labelled_rows(spark, data_dir), label)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, rows``: labelled rows per distinct label."""
    return labelled_rows(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ham rows followed by the spam rows, duplicates kept."""
    rows = labelled_rows(spark, data_dir)
    return records.union_all(records.label_filter(rows, "ham"), records.label_filter(rows, "spam"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, rows, indexedLabel``: labels numbered by descending frequency."""
    return encoding.label_index(labelled_rows(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, token`` of every labelled row's text."""
    return encoding.tokenize(labelled_rows(spark, data_dir))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, total, rows`` of the whole labelled corpus, at most 262,144 terms."""
    return encoding.term_vocabulary(labelled_rows(spark, data_dir))


def spam_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of spam texts, split and lower-cased as the word count does."""
    spam = records.label_filter(labelled_rows(spark, data_dir), "spam")
    return freq_ops.top_k(freq_ops.word_frequencies(spam, "text"), k)


def spam_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``text, lines, first_line_id, last_line_id``: spam texts (compared after
    lower-casing) sent under at least two distinct line ids.

    One campaign may carry a large share of all lines; the grouping folds it
    map-side before the shuffle, and lines delivered twice (same line id) count once.
    """
    spam = records.label_filter(labelled_rows(spark, data_dir), "spam")
    grouped = spam.groupBy(F.lower("text").alias("text")).agg(
        F.countDistinct("line_id").alias("lines"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return grouped.filter(F.col("lines") >= 2)


# Reference SQL (DuckDB dialect) over a view ``sms_lines``.
REGEX_FILTER_SQL = "SELECT line_id, value FROM sms_lines WHERE regexp_matches(value, '^ham|spam')"

SPLIT_LABEL_TEXT_SQL = """
SELECT line_id, substr(value, 1, strpos(value, ',') - 1) AS label, substr(value, strpos(value, ',') + 1) AS text
FROM sms_lines WHERE strpos(value, ',') > 0
"""

LABELLED_ROWS_SQL = """
SELECT line_id, substr(value, 1, strpos(value, ',') - 1) AS label, substr(value, strpos(value, ',') + 1) AS text
FROM sms_lines WHERE regexp_matches(value, '^ham|spam') AND strpos(value, ',') > 0
"""

MALFORMED_LINES_SQL = """
SELECT line_id, value FROM sms_lines WHERE regexp_matches(value, '^ham|spam') AND strpos(value, ',') = 0
"""

SPAM_ROWS_SQL = f"SELECT * FROM ({LABELLED_ROWS_SQL}) WHERE label = 'spam'"

HAM_AND_SPAM_ROWS_SQL = f"SELECT * FROM ({LABELLED_ROWS_SQL}) WHERE label IN ('ham', 'spam')"

LABEL_COUNTS_SQL = f"SELECT label, CAST(count(*) AS BIGINT) AS rows FROM ({LABELLED_ROWS_SQL}) GROUP BY label"

LABEL_INDEX_SQL = f"""
SELECT label, rows, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS indexedLabel
FROM ({LABEL_COUNTS_SQL})
"""

# Tokens: lower-case, split at single white-space characters, trailing empty tokens
# dropped. DuckDB maps the dotted capital I to a plain i and ignores the final
# sigma, so both are rewritten before lower-casing (a capital sigma after a letter
# is final unless case-ignorable marks and then a letter follow).
def tokens_sql(source: str) -> str:
    """Tokens of the rows of ``source`` (a SQL relation with ``line_id`` and ``text``)."""
    return rf"""
WITH lowered AS (
  SELECT line_id, text,
         lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                              '(\pL)Σ([.:''’\p{{Mn}}]*)([^\pL.:''’\p{{Mn}}]|$)', '\1ς\2\3', 'g')) AS t
  FROM ({source})
), split AS (
  SELECT line_id, t, string_split_regex(t, '[\t\n\v\f\r ]') AS p FROM lowered
), trimmed AS (
  SELECT line_id,
         CASE WHEN t = '' THEN ['']
              ELSE p[1:len(p) - coalesce(list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) - 1, len(p))]
         END AS w
  FROM split
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, w[i] AS token
FROM trimmed, range(1, len(w) + 1) t(i)
"""


TOKENS_SQL = tokens_sql(LABELLED_ROWS_SQL)

DISTINCT_LINES_SQL = f"SELECT line_id, label, text, count(*) AS copies FROM ({LABELLED_ROWS_SQL}) GROUP BY ALL"

TERM_STATISTICS_SQL = f"""
WITH lines AS ({DISTINCT_LINES_SQL}),
tok AS ({tokens_sql("SELECT line_id, text FROM lines")}),
per_row AS (
  SELECT t.line_id, l.copies, t.token, count(*) AS c
  FROM tok t JOIN lines l USING (line_id) GROUP BY ALL
)
SELECT token AS term, CAST(sum(c * copies) AS BIGINT) AS total, CAST(sum(copies) AS BIGINT) AS rows
FROM per_row GROUP BY token
ORDER BY total DESC, term LIMIT 262144
"""


def _spam_words_sql() -> str:
    from lexiflow.plans.words import LOWER_WORD_SQL

    words = f"""
WITH split AS (
  SELECT line_id, text AS value, string_split_regex(text, '[\\t\\n\\v\\f\\r ,.]+') AS p
  FROM ({LABELLED_ROWS_SQL}) WHERE label = 'spam'
), words AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN p[-1] = '' AND len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              WHEN p[-1] = '' THEN p[1:len(p) - 1]
              ELSE p END AS w
  FROM split
), flat AS (SELECT unnest(w) AS word FROM words)
SELECT {LOWER_WORD_SQL} AS word, count(*) AS frequency FROM flat GROUP BY 1
"""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS BIGINT) AS rank, word,
       CAST(frequency AS BIGINT) AS frequency
FROM ({words}) ORDER BY frequency DESC, word LIMIT 10
"""


SPAM_TOP_WORDS_SQL = _spam_words_sql()


SPAM_CAMPAIGNS_SQL = f"""
SELECT lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                            '(\\pL)Σ([.:''’\\p{{Mn}}]*)([^\\pL.:''’\\p{{Mn}}]|$)', '\\1ς\\2\\3', 'g')) AS text,
       CAST(count(DISTINCT line_id) AS BIGINT) AS lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM ({SPAM_ROWS_SQL}) GROUP BY 1 HAVING count(DISTINCT line_id) >= 2
"""
