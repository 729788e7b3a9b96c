"""Learning operators: LIBSVM parsing, keyed splits, classifiers, k-means, model tables.

Models are ``pyspark.ml`` estimators; training runs as Spark jobs over the cached
training set. Splits are keyed by a hash of the row's content, so the same seed
gives the same sides on every rerun and after any repartitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import repeat_rows

DEFAULT_SEED = 11
_HASH_RANGE = 1 << 52


def parse_libsvm(lines: DataFrame, num_features: int, col: str = "line") -> DataFrame:
    """``label index:value ...`` lines to label, 0-based indices, values and size.

    Indices in the text count from 1; the arrays count from 0.
    """
    pieces = F.filter(F.split(F.trim(F.col(col)), r"[ \t]+", -1), lambda p: p != "")
    pairs = F.transform(F.slice(pieces, 2, 1 << 30), lambda p: F.split(p, ":", 2))
    return lines.select(
        F.col(col).alias("line"),
        F.get(pieces, 0).cast("double").alias("label"),
        F.transform(pairs, lambda kv: (F.get(kv, 0).cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda kv: F.get(kv, 1).cast("double")).alias("values"),
        F.lit(num_features).cast("int").alias("num_features"))


def dense_from_sparse(indices: Column, values: Column, size: int) -> Column:
    """A dense ``array<double>`` of ``size`` from ascending sparse indices and values.

    Built in one pass: each stored value is preceded by the zeros of the gap since the
    previous index, then the tail is padded.
    """
    # The index before each stored one (-1 before the first), same length as indices.
    prev = F.slice(F.concat(F.array(F.lit(-1)), indices), 1, F.size(indices))
    zipped = F.arrays_zip(prev.alias("p"), indices.alias("i"), values.alias("v"))
    chunks = F.transform(zipped, lambda z: F.concat(
        F.array_repeat(F.lit(0.0), F.greatest(z["i"] - z["p"] - 1, F.lit(0))),
        F.array(z["v"])))
    last = F.coalesce(F.try_element_at(indices, F.lit(-1)), F.lit(-1))
    tail = F.array_repeat(F.lit(0.0), F.greatest(F.lit(size) - last - 1, F.lit(0)))
    return F.concat(F.flatten(chunks), tail)


def libsvm_points(lines: DataFrame, num_features: int, col: str = "line") -> DataFrame:
    """``(line, label, features)`` with ``features`` a vector of ``num_features``."""
    parsed = parse_libsvm(lines, num_features, col)
    return parsed.select("line", "label", array_to_vector(
        dense_from_sparse(F.col("indices"), F.col("values"), num_features)).alias("features"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM files into ``(label, features)`` with sparse vectors."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def with_split_side(df: DataFrame, key_cols: Sequence[str], test_fraction: float,
                    seed: int = DEFAULT_SEED, out: str = "side") -> DataFrame:
    """The key columns of all rows, with ``test`` or ``train`` in ``out``.

    Of ``n`` rows with equal keys, ``floor(n * test_fraction + u)`` are test rows, ``u`` being a
    seeded hash of the key in [0, 1). So the share also holds when one key makes up most rows,
    and the sides don't depend on how the rows are partitioned.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(_HASH_RANGE)) / F.lit(float(_HASH_RANGE))
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    n_test = F.floor(F.col("_n") * test_fraction + u).cast("bigint")
    sides = F.array(F.struct(F.lit("test").alias(out), n_test.alias("_rows")),
                    F.struct(F.lit("train").alias(out), (F.col("_n") - n_test).alias("_rows")))
    sided = counts.select(*key_cols, F.inline(sides))
    return repeat_rows(sided, "_rows", "_index").drop("_rows", "_index")


def keyed_split(df: DataFrame, test_fraction: float, key_cols: Sequence[str],
                seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the key columns: disjoint, complete and stable under repartitioning."""
    sided = with_split_side(df, key_cols, test_fraction, seed, "_side")
    train = sided.where(F.col("_side") == "train").drop("_side")
    test = sided.where(F.col("_side") == "test").drop("_side")
    return train, test


def with_num_classes(df: DataFrame, label_col: str, num_classes: int) -> DataFrame:
    """Declare the label as nominal with ``num_classes`` values for the estimators."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": label_col}}
    return df.withMetadata(label_col, meta)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes with additive smoothing."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = DEFAULT_SEED
                  ) -> DecisionTreeClassifier:
    """Binary classification tree: Gini impurity, continuous features."""
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                  seed=seed)


def random_forest(num_trees: int = 3, max_depth: int = 4, max_bins: int = 32,
                  seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    """Random forest of Gini trees on automatically sized feature subsets."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                  impurity="gini", featureSubsetStrategy="auto", seed=seed)


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Multinomial logistic regression without intercept, fitted by L-BFGS."""
    return LogisticRegression(maxIter=max_iter, family="multinomial", fitIntercept=False,
                              regParam=0.0)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns (as doubles) into one feature vector column."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return VectorAssembler(inputCols=list(cols), outputCol=out,
                           handleInvalid="keep").transform(casted)


def kmeans(k: int = 2, max_iter: int = 20, seed: int = DEFAULT_SEED) -> KMeans:
    """k-means with k-means|| initialisation and a fixed seed."""
    return KMeans(k=k, maxIter=max_iter, seed=seed)


def squared_distance(features: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of feature columns to a fixed centre."""
    terms = [(f - F.lit(float(c))) * (f - F.lit(float(c))) for f, c in zip(features, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(features: Sequence[Column], centres: Sequence[Sequence[float]]
                   ) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it); ties go to the lower index.

    Centres are few (k) and already on the driver, so they are inlined as literals.
    """
    dists = [squared_distance(features, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = F.lit(len(dists) - 1)
    for i in range(len(dists) - 2, -1, -1):
        idx = F.when(dists[i] == best, F.lit(i)).otherwise(idx)
    return idx.cast("int"), best


def clustering_summary(df: DataFrame, cols: Sequence[str],
                       centres: Sequence[Sequence[float]]) -> DataFrame:
    """Per cluster: size, centre and the total cost over all rows (same on each row)."""
    feats = [F.col(c).cast("double") for c in cols]
    idx, dist = nearest_centre(feats, centres)
    assigned = df.select(idx.alias("cluster"), dist.alias("d"))
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                          F.sum("d").alias("cost_part"))
    spark = df.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)],
        "cluster int, centre array<double>")
    joined = centre_rows.join(per, "cluster", "left")
    # One row per cluster (k rows), so a window over all of them is tiny.
    total = F.sum(F.coalesce(F.col("cost_part"), F.lit(0.0))).over(Window.partitionBy())
    return joined.select("cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                         "centre", total.cast("double").alias("cost"))


def clustering_cost(df: DataFrame, cols: Sequence[str],
                    centres: Sequence[Sequence[float]]) -> DataFrame:
    """Sum over all rows of the squared distance to the nearest of ``centres``."""
    feats = [F.col(c).cast("double") for c in cols]
    _, dist = nearest_centre(feats, centres)
    return df.agg(F.sum(dist).cast("double").alias("cost"))


def group_means(df: DataFrame, group: str, cols: Sequence[str],
                max_groups: int = 1000) -> list[list[float]]:
    """Mean vector per group value, ordered by group; the group count is checked."""
    means = df.groupBy(group).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])
    rows = means.orderBy(group).limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(f"more than {max_groups} groups in {group}")
    return [[float(r[c]) for c in cols] for r in rows]


def kmeans_centres_table(spark: SparkSession, model_path: str) -> DataFrame:
    """A saved k-means model's centres as ``(cluster, dim, value)`` rows."""
    data = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    arr = data.select(F.col("clusterIdx").cast("int").alias("cluster"),
                      vector_to_array("clusterCenter").alias("c"))
    return arr.select("cluster", F.posexplode("c").alias("dim", "value")).select(
        "cluster", F.col("dim").cast("int"), F.col("value").cast("double"))


def load_kmeans(path: str) -> KMeansModel:
    """Load a saved k-means model."""
    return KMeansModel.load(path)


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """A saved decision tree's or forest's nodes as rows, in place of a printed dump.

    One row per node: its tree (0 for a single tree), id, prediction, impurity, gain,
    children (-1 for a leaf) and split feature and threshold.
    """
    data = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    if "treeID" in data.columns:
        tree = F.col("treeID").cast("int")
        node = F.col("nodeData")
    else:
        tree = F.lit(0)
        node = F.struct(*[F.col(c) for c in data.columns])
    flat = data.select(tree.alias("tree"), node.alias("n"))
    return flat.select(
        "tree", F.col("n.id").alias("id"), F.col("n.prediction").alias("prediction"),
        F.col("n.impurity").alias("impurity"), F.col("n.gain").alias("gain"),
        F.col("n.leftChild").alias("left"), F.col("n.rightChild").alias("right"),
        F.col("n.split.featureIndex").alias("feature"),
        F.get(F.col("n.split.leftCategoriesOrThreshold"), 0).alias("threshold"))


def load_model(spark: SparkSession, path: str):
    """Load a saved classifier or clustering model of any of the supported kinds.

    The model class is read from the one-line metadata the model writer saved.
    """
    from pyspark.ml.classification import (DecisionTreeClassificationModel,
                                           LogisticRegressionModel, NaiveBayesModel,
                                           RandomForestClassificationModel)
    kinds = {
        "NaiveBayesModel": NaiveBayesModel,
        "DecisionTreeClassificationModel": DecisionTreeClassificationModel,
        "RandomForestClassificationModel": RandomForestClassificationModel,
        "LogisticRegressionModel": LogisticRegressionModel,
        "KMeansModel": KMeansModel,
    }
    meta = spark.read.json(f"{path.rstrip('/')}/metadata").select("class").first()
    name = meta["class"].rsplit(".", 1)[-1]
    if name not in kinds:
        raise ValueError(f"unsupported model class {meta['class']}")
    return kinds[name].load(path)
