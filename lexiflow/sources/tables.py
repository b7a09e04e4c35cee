"""Table sources: Parquet scans with declared schemas, literal records and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every top-level field nullable.

    File sources never promise non-null columns, so scans use this form and
    required fields are checked separately (see ``operators.records.conform``).
    """
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema.

    Only the declared columns are read; filters and projections applied later
    are pushed into the scan by the optimizer.
    """
    return spark.read.schema(nullable(schema)).parquet(path)


def records_source(
    spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType
) -> DataFrame:
    """A small table from literal records, keeping nulls, typed by ``schema``.

    Meant for lookup tables and small test inputs; large inputs arrive as files.
    """
    return spark.createDataFrame(list(rows), schema=schema)


def range_source(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Integers ``start`` to ``end``, both included, as one ``value int`` column.

    Generated on the executors by ``spark.range``, so the size never passes
    through the driver.
    """
    return spark.range(start, end + 1).select(F.col("id").cast("int").alias("value"))
