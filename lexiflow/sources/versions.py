"""Tables that are replaced as a whole while others read them.

Each write is a version in a folder of its own. A marker, written last, makes it the
newest; readers take the newest marked one, so they never see half a table, and what was
read from an earlier version stays readable. Only Spark's readers and writers are used, so
a table may lie in any store that Spark reaches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.sources.tables import read_table


def new_version() -> str:
    """A name for the next version; later names sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return what was written."""
    spark, version = df.sparkSession, new_version()
    df.write.parquet(f"{path}/data/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(f"{path}/versions/{version}")
    return read_table(spark, f"{path}/data/{version}", schema or df.schema)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version of the table at ``path``; None if there is none."""
    try:
        return spark.read.text(f"{path}/versions/*").agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of the table at ``path``; no rows if nothing was written yet."""
    version = newest_version(spark, path)
    return read_table(spark, f"{path}/data/{version}", schema) if version else spark.createDataFrame([], schema)
