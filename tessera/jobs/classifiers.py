"""Shared steps of the classifier jobs: read LIBSVM points, split, score, report."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import metrics as Me
from tessera.operators import ml as L
from tessera.sources.sinks import write_csv

NUM_FEATURES = 692
SEED = 11


def load_split(spark: SparkSession, path: str, test_fraction: float
               ) -> tuple[DataFrame, DataFrame]:
    """LIBSVM points split by a seeded hash of each point's label and features."""
    points = L.read_libsvm(spark, path, NUM_FEATURES)
    return L.keyed_split(points, test_fraction, ["label", "features"], SEED)


def report_accuracy(scored: DataFrame, output: str, mode: str = "errorifexists") -> None:
    """Print test accuracy and write it as CSV."""
    acc = Me.accuracy(scored)
    row = acc.collect()[0]
    print(f"test rows {row['n']}, accuracy {row['accuracy']:.4f}, error {row['error']:.4f}")
    write_csv(acc, f"{output}/evaluation", mode=mode)


def report_confusion(scored: DataFrame, output: str, mode: str = "errorifexists") -> None:
    """Confusion counts with ``label`` as the actual and ``prediction`` as the predicted class."""
    conf = Me.confusion(scored)
    conf.orderBy("label", "prediction").show(truncate=False)
    write_csv(conf, f"{output}/confusion", mode=mode)


def report_thresholds(scored: DataFrame, output: str, mode: str = "errorifexists") -> None:
    """Precision and recall by threshold of the positive-class probability."""
    scores = scored.select("label", vector_to_array("probability")[1].alias("score"))
    metrics = Me.by_threshold(scores)
    write_csv(metrics.select("threshold", "precision", "recall"), f"{output}/thresholds",
              mode=mode)
    write_csv(Me.pr_curve(metrics), f"{output}/pr_curve", mode=mode)
