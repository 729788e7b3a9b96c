"""Evaluation metrics over a scored table ``(label, prediction)`` or ``(label, score)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import running_totals


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction"
             ) -> DataFrame:
    """Row count, share of right predictions and test error, in one row."""
    right = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(right).alias("accuracy")).select(
        "n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"))


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction"
              ) -> DataFrame:
    """Rows per (actual, predicted) class pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")
                          ).agg(F.count(F.lit(1)).alias("n"))


def by_threshold(scored: DataFrame, label: str = "label", score: str = "score",
                 positive: float = 1.0) -> DataFrame:
    """Precision and recall of ``score >= t`` at every distinct score ``t``.

    Rows are first counted per distinct score (partial aggregation), then cumulative
    counts in descending score order come from partitioned running totals. ``rank``
    numbers the distinct scores from the highest.
    """
    is_pos = (F.col(label) == F.lit(positive)).cast("long")
    per_score = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(is_pos).alias("pos"), F.sum(F.lit(1) - is_pos).alias("neg"),
        F.lit(1).cast("long").alias("one"))
    out = running_totals(per_score, [F.col("threshold").desc()], ["pos", "neg", "one"],
                         grand_prefix="_all_")
    return out.select(
        "threshold",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(F.col("_all_pos") > 0, F.col("cum_pos") / F.col("_all_pos"))
        .otherwise(F.lit(0.0)).alias("recall"),
        F.col("cum_one").cast("int").alias("rank"))


def pr_curve(thresholds: DataFrame) -> DataFrame:
    """(recall, precision) points in descending threshold order, after a leading point.

    Point ``k`` (from 1) is the k-th highest distinct score; point 0 has recall 0 and
    the precision of point 1.
    """
    points = thresholds.select(F.col("rank").alias("point"), "recall", "precision")
    first = points.where(F.col("point") == 1).select(
        F.lit(0).alias("point"), F.lit(0.0).alias("recall"), "precision")
    return points.unionByName(first).select(F.col("point").cast("int"), "recall", "precision")
