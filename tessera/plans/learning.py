"""Classification, clustering and metric reports.

Points come from ``libsvm_lines`` (labelled sparse vectors, 692 features); patient
measurements from ``health_records`` (8 measurement columns and an ``outcome`` label).
Models are trained with ``pyspark.ml``; evaluation and clustering cost are plain
aggregations so they are exact and independent of the model library.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as Me
from tessera.operators import ml as L
from tessera.operators.relational import combine_single_rows
from tessera.session import scratch_path
from tessera.sources.tables import read_table

NUM_FEATURES = 692
SEED = 11
MEASUREMENTS = ("pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin",
                "bmi", "pedigree", "age")
# The fixed screening rule scored by the metric reports: glucose of 140 or more.
GLUCOSE_CUTOFF = 140.0


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points from ``libsvm_lines`` with their original line."""
    return L.libsvm_points(read_table(spark, tables_dir, "libsvm_lines"), NUM_FEATURES)


def scan_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each LIBSVM line with its label, 0-based indices, values and vector size."""
    return L.parse_libsvm(read_table(spark, tables_dir, "libsvm_lines"), NUM_FEATURES)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its side of a seeded 70/30 split."""
    lines = read_table(spark, tables_dir, "libsvm_lines")
    return L.with_split_side(lines, ["line"], 0.3, SEED)


def split_points(spark: SparkSession, tables_dir: str, test_fraction: float
                 ) -> tuple[DataFrame, DataFrame]:
    """Points split by a seeded hash of the line into (train, test)."""
    lines = read_table(spark, tables_dir, "libsvm_lines")
    train, test = L.keyed_split(lines, test_fraction, ["line"], SEED)
    return L.libsvm_points(train, NUM_FEATURES), L.libsvm_points(test, NUM_FEATURES)


def fit(estimator, train: DataFrame) -> Model:
    """Fit on a persisted training set, released afterwards."""
    train = train.persist()
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def evaluation_row(train: DataFrame, scored: DataFrame) -> DataFrame:
    """One row: training and test sizes, test accuracy and error."""
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    acc = Me.accuracy(scored).select(F.col("n").alias("n_test"), "accuracy", "error")
    row = combine_single_rows(n_train, acc)
    return row.select(F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
                      F.col("accuracy").cast("double"), F.col("error").cast("double"))


def _classifier_job(spark: SparkSession, tables_dir: str, estimator, test_fraction: float,
                    num_classes: int | None = None) -> DataFrame:
    train, test = split_points(spark, tables_dir, test_fraction)
    if num_classes:
        train = L.with_num_classes(train, "label", num_classes)
    model = fit(estimator, train)
    return evaluation_row(train, model.transform(test))


def naive_bayes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on 60%, accuracy on the other 40%."""
    return _classifier_job(spark, tables_dir, L.naive_bayes(1.0), 0.4)


def decision_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini tree, depth 5, 32 bins, on 70%; accuracy on 30%."""
    return _classifier_job(spark, tables_dir, L.decision_tree(5, 32, SEED), 0.3)


def random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three Gini trees, depth 4, square-root feature subsets, on 70%; accuracy on 30%."""
    return _classifier_job(spark, tables_dir, L.random_forest(3, 4, 32, SEED), 0.3)


def logistic_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-class multinomial logistic regression by L-BFGS on 60%; accuracy on 40%."""
    return _classifier_job(spark, tables_dir, L.logistic_regression(100), 0.4,
                           num_classes=10)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes saved, reloaded, and both copies' predictions on every test row."""
    train, test = split_points(spark, tables_dir, 0.4)
    model = fit(L.naive_bayes(1.0), train)
    path = scratch_path(spark, "naive-bayes-model")
    model.write().save(path)
    loaded = NaiveBayesModel.load(path)
    first = model.transform(test).select("line", "label", "features", "prediction")
    loaded.setPredictionCol("reloaded_prediction").setRawPredictionCol(
        "reloaded_raw").setProbabilityCol("reloaded_probability")
    both = loaded.transform(first)
    return both.select("line", "label", "prediction", "reloaded_prediction")


def _health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "health_records")


def fit_health_kmeans(spark: SparkSession, tables_dir: str):
    """Two-means model of the 8 measurements (every row counts), at most 20 rounds."""
    features = L.assemble(_health(spark, tables_dir), MEASUREMENTS)
    return fit(L.kmeans(2, 20, SEED), features)


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: size, centre and the total clustering cost."""
    model = fit_health_kmeans(spark, tables_dir)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return L.clustering_summary(_health(spark, tables_dir), MEASUREMENTS, centres)


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost against the two outcome-group mean vectors as fixed centres."""
    health = _health(spark, tables_dir)
    centres = L.group_means(health, "outcome", MEASUREMENTS, max_groups=2)
    return L.clustering_cost(health, MEASUREMENTS, centres)


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved two-means model's centres read back from storage as rows."""
    model = fit_health_kmeans(spark, tables_dir)
    path = scratch_path(spark, "kmeans-model")
    model.write().save(path)
    return L.kmeans_centres_table(spark, path)


def _screened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with label = outcome, the glucose rule's prediction, and its score."""
    h = _health(spark, tables_dir)
    return h.select(F.col("outcome").alias("label"),
                    F.when(F.col("glucose") >= GLUCOSE_CUTOFF, F.lit(1)).otherwise(F.lit(0))
                    .cast("bigint").alias("prediction"),
                    F.col("glucose").cast("double").alias("score"))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and error of the glucose screening rule over every record."""
    return Me.accuracy(_screened(spark, tables_dir)).select(
        F.col("n").cast("bigint"), "accuracy", "error")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (actual outcome, rule prediction) pair that occurs."""
    return Me.confusion(_screened(spark, tables_dir)).select(
        F.col("label").cast("bigint"), F.col("prediction").cast("bigint"), "n")


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of ``glucose >= t`` at every distinct glucose value."""
    return Me.by_threshold(_screened(spark, tables_dir)).select(
        "threshold", "precision", "recall")


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The precision-recall curve of glucose as a score, after a point at recall 0."""
    return Me.pr_curve(Me.by_threshold(_screened(spark, tables_dir)))


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

_SCREENED = f"""screened AS (
  SELECT outcome AS label, CASE WHEN glucose >= {GLUCOSE_CUTOFF} THEN 1 ELSE 0 END AS prediction,
         glucose::DOUBLE AS score
  FROM health_records)"""
_THRESHOLDS = f"""{_SCREENED},
per AS (SELECT score AS threshold, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
               sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
        FROM screened GROUP BY score),
cum AS (SELECT threshold,
               sum(pos) OVER (ORDER BY threshold DESC) AS tp,
               sum(neg) OVER (ORDER BY threshold DESC) AS fp,
               row_number() OVER (ORDER BY threshold DESC) AS k,
               (SELECT sum(pos) FROM per) AS p
        FROM per)"""

SCAN_LIBSVM_SQL = f"""
SELECT line, split_part(trim(line), ' ', 1)::DOUBLE AS label,
       list_transform(p, lambda x: split_part(x, ':', 1)::INT - 1) AS indices,
       list_transform(p, lambda x: split_part(x, ':', 2)::DOUBLE) AS values,
       {NUM_FEATURES} AS num_features
FROM (SELECT line, list_filter(string_split(trim(line), ' ')[2:], lambda x: x <> '') AS p
      FROM libsvm_lines)"""

ACCURACY_SQL = f"""
WITH {_SCREENED}
SELECT count(*)::BIGINT AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error
FROM screened"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCREENED}
SELECT label::BIGINT AS label, prediction::BIGINT AS prediction, count(*)::BIGINT AS n
FROM screened GROUP BY 1, 2"""

THRESHOLD_METRICS_SQL = f"""
WITH {_THRESHOLDS}
SELECT threshold, tp / (tp + fp) AS precision,
       CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall
FROM cum"""

PR_CURVE_SQL = f"""
WITH {_THRESHOLDS},
pts AS (SELECT k::INT AS point, CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall,
               tp / (tp + fp) AS precision FROM cum)
SELECT point, recall, precision FROM pts
UNION ALL
SELECT 0, 0.0, precision FROM pts WHERE point = 1"""



def _distance_sql(centre: str) -> str:
    return " + ".join(f"(h.{m}::DOUBLE - {centre}.{m}) * (h.{m}::DOUBLE - {centre}.{m})"
                      for m in MEASUREMENTS)


def _centre_sql(outcome: int) -> str:
    cols = ", ".join(f"avg({m}::DOUBLE) AS {m}" for m in MEASUREMENTS)
    return f"SELECT {cols} FROM health_records WHERE outcome = {outcome}"


KMEANS_COST_SQL = f"""
WITH c0 AS ({_centre_sql(0)}), c1 AS ({_centre_sql(1)})
SELECT sum(least({_distance_sql("c0")}, {_distance_sql("c1")})) AS cost
FROM health_records h, c0, c1"""
