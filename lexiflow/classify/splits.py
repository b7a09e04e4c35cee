"""Train/test splits and cross-validation folds by a hash of the row key.

``randomSplit`` draws from the position of a row in its partition, so a seed
does not fix the split: a re-run task, or another partitioning, can move rows
between the sides. A hash of the key is a function of the row alone, so every
re-computation agrees. Copies of one line share their key and therefore a side.
The hash is the first eight hex digits of ``md5("<salt>:<key>")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash(key: Column, salt: str) -> Column:
    """A uniform integer in [0, 2^32) derived from ``salt`` and the key."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def split_column(key: Column, train_percent: int = 60, seed: int = 7) -> Column:
    """``'train'`` for about ``train_percent`` percent of keys, otherwise ``'test'``."""
    return F.when(key_hash(key, str(seed)) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def stratified_split(
    rows: DataFrame, key: str = "line_id", train_percent: int = 60, seed: int = 7
) -> DataFrame:
    """Add ``split``. Each class gets about ``train_percent`` percent of its rows in
    expectation, because the hash does not depend on the class."""
    return rows.withColumn("split", split_column(F.col(key), train_percent, seed))


def fold_column(key: Column, folds: int = 3, salt: str = "fold") -> Column:
    return (key_hash(key, salt) % folds).cast("int")


def assign_folds(rows: DataFrame, key: str = "line_id", folds: int = 3, salt: str = "fold") -> DataFrame:
    """Add ``fold`` in ``0 .. folds-1``, each with probability ``1/folds``."""
    return rows.withColumn("fold", fold_column(F.col(key), folds, salt))


# Reference SQL expressions (DuckDB dialect) for the same hashes of a ``line_id`` column.
SPLIT_HASH_SQL = "CAST(('0x' || substr(md5('7:' || CAST(line_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100"
FOLD_HASH_SQL = "CAST(('0x' || substr(md5('fold:' || CAST(line_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 3"
