"""Area under the precision-recall curve, per group, as DataFrame aggregations.

Rows are scored; class ``positive`` is positive. For each distinct score ``s`` in
descending order, the rows scoring at least ``s`` give one point (recall,
precision). The point (0, precision of the first point) is prepended and the area
is the trapezoid sum along recall, as MLlib's ``BinaryClassificationMetrics``
computes it without binning.

A point needs the counts of all rows scoring at least ``s``: a running total in
score order. ``operators.ordering.running_totals`` takes it over range partitions, so no
curve is ever gathered into one task. Scores can be rounded (``digits``) before grouping,
so that scores which differ only by floating-point noise form one point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.ordering import running_totals


def rounded(score: Column, digits: int | None) -> Column:
    if digits is None:
        return score
    finite = ~(F.isnan(score) | score.isin(float("inf"), float("-inf")))
    return F.when(finite, F.round(score, digits)).otherwise(score)


def curve_counts(
    scored: DataFrame,
    score_col: str,
    label_col: str = "indexedLabel",
    positive: float = 1.0,
    weight_col: str | None = None,
    group_by: Sequence[str] = (),
    digits: int | None = None,
) -> DataFrame:
    """``group..., score, tp, n``: positives and rows per distinct score."""
    w = F.lit(1.0) if weight_col is None else F.col(weight_col).cast("double")
    pos = F.when(F.col(label_col) == F.lit(positive), w).otherwise(F.lit(0.0))
    points = scored.select(*group_by, rounded(F.col(score_col), digits).alias("score"), pos.alias("tp"), w.alias("n"))
    return points.groupBy(*group_by, "score").agg(F.sum("tp").alias("tp"), F.sum("n").alias("n"))


def _cumulative(points: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Points with ``tp_cum, n_cum`` (running, by descending score) and ``P`` per group.

    The sums run over range partitions, so a curve of any length is split over tasks.
    """
    cum = running_totals(points, [F.desc("score")], ["tp", "n"], group_by, with_totals=True)
    return cum.withColumnRenamed("tp_total", "P")


def _area_from_points(points: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Trapezoid area from per-point counts ``tp, n`` in descending score order."""
    cum = _cumulative(points, group_by)
    recall = F.col("tp_cum") / F.col("P")
    precision = F.col("tp_cum") / F.col("n_cum")
    prev_tp = F.col("tp_cum") - F.col("tp")
    prev_n = F.col("n_cum") - F.col("n")
    prev_recall = prev_tp / F.col("P")
    prev_precision = F.when(prev_n > 0, prev_tp / prev_n).otherwise(precision)
    piece = (recall - prev_recall) * (precision + prev_precision) / 2.0
    return cum.groupBy(*group_by).agg(F.sum(piece).alias("area"))


def area_under_pr(
    scored: DataFrame,
    score_col: str = "raw_1",
    label_col: str = "indexedLabel",
    positive: float = 1.0,
    weight_col: str | None = None,
    group_by: Sequence[str] = (),
    digits: int | None = None,
) -> DataFrame:
    """``group..., area``: the exact area under the PR curve of each group."""
    return _area_from_points(curve_counts(scored, score_col, label_col, positive, weight_col, group_by, digits), group_by)


def area_under_pr_binned(
    scored: DataFrame,
    score_col: str = "raw_1",
    label_col: str = "indexedLabel",
    positive: float = 1.0,
    weight_col: str | None = None,
    num_bins: int = 1000,
    digits: int | None = None,
) -> DataFrame:
    """``area, points``: the area over a curve cut down to about ``num_bins`` points.

    Consecutive distinct scores are merged into bins of equal numbers of distinct
    scores (as MLlib does with ``numBins``); each bin gives one point. For very
    large scored sets this bounds the curve, not the input: every row is counted.
    """
    points = curve_counts(scored, score_col, label_col, positive, weight_col, (), digits)
    distinct = points.count()
    size = max(1, distinct // num_bins) if distinct > num_bins else 1
    indexed = running_totals(points.withColumn("one", F.lit(1).cast("long")), [F.desc("score")], ["one"])
    binned = (
        indexed.withColumn("bin", F.floor((F.col("one_cum") - 1) / size))
        .groupBy("bin")
        .agg(F.min("score").alias("score"), F.sum("tp").alias("tp"), F.sum("n").alias("n"))
        .drop("bin")
    )
    area = _area_from_points(binned, ())
    return area.select("area", F.lit(min(distinct, -(-distinct // size))).cast("long").alias("points"))
