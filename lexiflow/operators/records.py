"""Record-level operators: projections to a record shape, schema checks,
null and label filters, unions and previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_defaults(
    df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Reshape ``df`` to ``schema``: present columns are cast, missing ones take a default.

    The default of a missing field is null unless ``defaults`` names another value.
    """
    defaults = dict(defaults or {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class SchemaMismatch(ValueError):
    """A table does not carry the columns or types a record declares."""


# Integral types from narrowest to widest, and the widest integral type each
# floating type holds exactly.
_INTEGRAL = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
_EXACT_IN_FLOAT = {T.FloatType: 1, T.DoubleType: 2}


def widens(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` converts to ``dst`` without loss."""
    if src == dst or isinstance(src, T.NullType):
        return True
    if type(src) in _INTEGRAL and type(dst) in _INTEGRAL:
        return _INTEGRAL.index(type(src)) <= _INTEGRAL.index(type(dst))
    if type(src) in _INTEGRAL and type(dst) in _EXACT_IN_FLOAT:
        return _INTEGRAL.index(type(src)) <= _EXACT_IN_FLOAT[type(dst)]
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    if type(src) in _INTEGRAL and isinstance(dst, T.DecimalType):
        digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}[type(src)]
        return dst.precision - dst.scale >= digits
    if isinstance(src, T.DateType) and isinstance(dst, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return widens(src.elementType, dst.elementType)
    if isinstance(src, T.MapType) and isinstance(dst, T.MapType):
        return widens(src.keyType, dst.keyType) and widens(src.valueType, dst.valueType)
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        have = {f.name: f.dataType for f in src.fields}
        return all(f.name in have and widens(have[f.name], f.dataType) for f in dst.fields)
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` in exactly the shape of ``schema``, or fail.

    * a declared column that is missing raises ``SchemaMismatch`` at once;
    * a column that cannot be cast to its declared type without loss raises at once
      (only widening casts are accepted, see ``widens``);
    * a null in a non-nullable column fails the job when the rows are computed.

    Columns the schema does not declare are dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    have = {f.name: f.dataType for f in df.schema.fields}
    lossy = [
        f"{f.name} ({have[f.name].simpleString()} -> {f.dataType.simpleString()})"
        for f in schema.fields
        if not widens(have[f.name], f.dataType)
    ]
    if lossy:
        raise SchemaMismatch(f"columns that cannot be cast without loss: {', '.join(lossy)}")
    # A filter is never pruned, so the check holds for any action on the result.
    for f in schema.fields:
        if not f.nullable:
            missing = F.raise_error(F.lit(f"null in required column {f.name}")).cast("boolean")
            df = df.filter(F.when(F.col(f.name).isNull(), missing).otherwise(True))
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def not_null_filter(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not null; empty strings are values and stay."""
    return df.filter(F.col(col).isNotNull())


def label_filter(df: DataFrame, label: str, col: str = "label") -> DataFrame:
    """Rows whose ``col`` equals ``label`` exactly (case and white space matter)."""
    return df.filter(F.col(col) == F.lit(label))


def union_all(*tables: DataFrame) -> DataFrame:
    """Concatenate tables of one schema by column name, keeping duplicates."""
    if not tables:
        raise ValueError("union_all needs at least one table")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two versions of a table hold a different number of times, with ``copies_before`` and ``copies_after``.

    Null equals null and nothing else. The versions need the same columns and types.
    """
    count = lambda df, was, now: df.withColumns({"copies_before": F.lit(was), "copies_after": F.lit(now)})
    both = count(before, 1, 0).unionByName(count(after, 0, 1))
    totals = both.groupBy(*before.columns).agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
    return totals.filter("copies_before <> copies_after")


def preview(df: DataFrame, n: int = 6, show: bool = True) -> DataFrame:
    """Print ``n`` rows with cells untruncated and return those rows as a table."""
    head = df.limit(n)
    if show:
        head.show(n, truncate=False)
    return head
