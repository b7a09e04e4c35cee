from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow import schemas
from lexiflow.functions.text import prefix_values
from lexiflow.sources.tables import range_source, read_table, records_source


def test_records_source_keeps_nulls(spark):
    df = records_source(spark, [(1, None, "Reyes"), (2, "Bo", None)], schemas.PERSON_NAMES)
    assert df.schema == schemas.PERSON_NAMES
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, None, "Reyes"), (2, "Bo", None)]


def test_range_source_includes_both_ends(spark):
    df = range_source(spark, 1, 10)
    assert df.schema == T.StructType([T.StructField("value", T.IntegerType(), False)])
    got = [r[0] for r in df.select(prefix_values(F.col("value"), "number")).collect()]
    assert sorted(got) == sorted(f"number{i}" for i in range(1, 11))


def test_read_table_prunes_to_the_declared_columns(spark, scratch):
    path = f"{scratch}/names"
    spark.createDataFrame([(1, "a", "b", "extra")], "id bigint, first string, last string, other string").write.parquet(path)
    df = read_table(spark, path, schemas.PERSON_NAMES)
    assert df.columns == ["id", "first", "last"]
    assert "ReadSchema: struct<id:bigint,first:string,last:string>" in df._jdf.queryExecution().executedPlan().toString()
