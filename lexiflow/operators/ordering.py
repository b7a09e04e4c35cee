"""Running totals and ranks over a global order, without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned and sorted instead, the per-partition
totals (one row per partition) give each partition its offset, and a window
confined to one range partition adds the rows before it. The sorted table is
checkpointed first, so partition ids stay fixed if a task has to be re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import freeze

_PART = "__range_part"


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    values: Sequence[str],
    partition_by: Sequence[str] = (),
    suffix: str = "_cum",
    with_totals: bool = False,
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over all rows up to and including
    this one, in ``order_by`` order, restarting for each ``partition_by`` group.

    With ``with_totals`` also add ``<value>_total``, the sum over the row's group,
    taken from the per-partition totals (no second pass over the rows).

    Rows that tie on ``order_by`` are summed in an arbitrary but fixed order; give a
    unique order (or aggregate ties first) when that matters.
    """
    group = [F.col(c) for c in partition_by]
    # Range partitioning samples its input before the shuffle; keeping the input
    # until the checkpoint is written avoids computing it twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = source.repartitionByRange(*group, *order_by).sortWithinPartitions(*group, *order_by)
    frozen = freeze(ordered.withColumn(_PART, F.spark_partition_id()))
    source.unpersist()

    within = Window.partitionBy(_PART, *partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = frozen.select("*", *[F.sum(v).over(within).alias(f"__run_{v}") for v in values])

    totals = frozen.groupBy(_PART, *partition_by).agg(*[F.sum(v).alias(f"__tot_{v}") for v in values])
    before = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        *partition_by,
        *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in values],
    )
    extra = []
    if with_totals:
        group_totals = totals.groupBy(*partition_by).agg(
            *[F.sum(f"__tot_{v}").alias(f"{v}_total") for v in values]
        )
        if partition_by:
            offsets = offsets.join(group_totals, list(partition_by))
            extra = [F.col(f"{v}_total") for v in values]
        else:
            # One row summed from one row per range partition: read it as constants.
            row = group_totals.first()
            extra = [F.lit(row[f"{v}_total"]).alias(f"{v}_total") for v in values]
    # Without groups the offsets hold one row per range partition: a bounded broadcast.
    if not partition_by:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, [_PART, *partition_by])
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__run_{v}") + F.col(f"__off_{v}")).alias(f"{v}{suffix}") for v in values],
        *extra,
    )


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order (per ``partition_by`` group).

    Every rank is used once; ties get consecutive ranks in an arbitrary order.
    """
    counted = running_totals(df.withColumn("__one", F.lit(1).cast("long")), order_by, ["__one"], partition_by)
    return counted.withColumnRenamed("__one_cum", name).drop("__one")
