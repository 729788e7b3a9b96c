"""A text quality classifier: a linear support vector machine over naive Bayes features.

Each text is the set of its byte n-grams (1 to 4 bytes), hashed into a fixed number of
features, and of the n-grams (2 to 12 words) that repeat one word. A feature's value is its
log-count ratio between the two classes, and a linear model with hinge loss is fitted to these
values by dual coordinate descent. Margins become probabilities by a logistic curve fitted to
labelled texts that the model was not fitted on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, quoted, unused_name
from tessera.llm.hashing import keys, word_hashes
from tessera.sources.tables import read_table

FEATURE_BITS = 16
LONGEST_GRAM = 4
LONGEST_REPEAT = 12
MAX_TRAINING_TEXTS = 8_000
EPOCHS = 12
COST = 0.1
THRESHOLD = 0.3
FACTORS = keys(LONGEST_GRAM, 9) | np.uint64(1)


def features(text: bytes) -> np.ndarray:
    """The distinct feature numbers of a text's n-grams, ascending."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    present = np.zeros(1 << FEATURE_BITS, bool)
    total = np.zeros(len(data), np.uint64)
    for n in range(min(LONGEST_GRAM, len(data))):
        total = total[:len(data) - n] + data[n:] * FACTORS[n]
        present[(total * FACTORS[0]) >> np.uint64(64 - FEATURE_BITS)] = True
    # These numbers stand for repeated words; the few n-grams that hash to them are left out.
    present[:LONGEST_REPEAT + 1] = False
    words = word_hashes(text)
    pairs = run = words[1:] == words[:-1]
    for n in range(2, LONGEST_REPEAT + 1):
        if not run.any():
            break
        present[n] = True
        run = run[:-1] & pairs[n - 1:]
    return np.flatnonzero(present).astype(np.uint16)


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature number, and the logistic curve from margin to probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        """The decision value, by the features' Euclidean length so that long texts compare."""
        return float(self.weights[found].sum() / np.sqrt(len(found) + 1))

    def score(self, text: bytes) -> float:
        """The probability of label 1."""
        value = self.slope * self.margin(features(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share in class 1 to that in class 0."""
    size = 1 << FEATURE_BITS
    counts = np.ones((2, size))
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    shares = counts / (np.bincount(labels, minlength=2)[:, None] + 2)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent, classes weighted equally.

    Row ``i`` has value ``values[j] / sqrt(len(row) + 1)`` at each of its features ``j``.
    """
    weights = np.zeros(len(values))
    dual = np.zeros(len(rows))
    scale = [1 / np.sqrt(len(r) + 1) for r in rows]
    square = [max(float((values[r] ** 2).sum()) * s * s, 1e-9) for r, s in zip(rows, scale)]
    share = {s: (signs == s).mean() for s in (-1, 1)}
    limit = [COST / max(2 * share[s], 1e-9) for s in signs]
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            row, sign = rows[i], signs[i]
            gap = 1 - sign * float((weights[row] * values[row]).sum()) * scale[i]
            new = min(max(dual[i] + gap / square[i], 0.0), limit[i])
            if new != dual[i]:
                weights[row] += (new - dual[i]) * sign * scale[i] * values[row]
                dual[i] = new
    return weights


def fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and offset of the probability of label 1 given the margin."""
    slope, offset = 1.0, 0.0
    # Two made-up texts, one of each label at margin 0, keep separable data finite.
    x, y = np.append(margins, [0.0, 0.0]), np.append(labels, [0, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = p * (1 - p)
        hessian = np.array([[(w * x * x).sum(), (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.linalg.solve(hessian + 1e-3 * np.eye(2),
                               [((p - y) * x).sum() + 1e-3 * slope, (p - y).sum()])
        slope, offset = slope - float(np.clip(step[0], -2, 2)), offset - float(np.clip(step[1], -2, 2))
    return max(slope, 0.0), offset


def fit_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text",
                label_column: str = "quality", id_column: str = "doc_id",
                max_texts: int = MAX_TRAINING_TEXTS) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` marks 0 or 1 (other labels are left out).

    At most ``max_texts`` ids are used, those with the smallest hash, so the model is the same
    however the rows are laid out. They are chosen before any text is read. An id that ``docs``
    repeats counts once. Every fifth text only fits the probability curve. Without labelled rows
    of both classes all scores are the share of label 1, or 0.5.
    """
    known = labels.select(F.col(quoted(id_column)).alias("id"),
                          F.col(quoted(label_column)).cast("int").alias("label"))
    present = docs.select(F.col(quoted(id_column)).alias("id"))
    picked = (known.where(F.col("label").isin(0, 1)).join(present, "id", "left_semi")
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_texts))
    texts = docs.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(text_column)).alias("text"))
    # Few rows by now, which may lie together.
    chosen = texts.join(F.broadcast(picked), "id").repartition("id")
    found = map_texts(chosen, "text", lambda: lambda t: (features(t).tobytes(),),
                      "found binary", ["id", "label"])
    found = found.groupBy("id", "label").agg(F.min("found").alias("found"))
    table = sorted((int(r["label"]), bytes(r["found"])) for r in found.select("label", "found")
                   .toLocalIterator())
    labels = np.array([t[0] for t in table], int)
    texts = [np.frombuffer(t[1], np.uint16) for t in table]
    order = np.random.default_rng(1).permutation(len(texts))
    curve, model = order[::5], np.delete(order, np.s_[::5])
    if len(set(labels[model])) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, float(np.log(share / (1 - share))))
    known = [texts[i] for i in model]
    values = log_count_ratios(known, labels[model])
    weights = (fit_hinge(known, 2 * labels[model] - 1, values) * values).astype(np.float32)
    draft = QualityModel(weights, 1.0, 0.0)
    slope, offset = fit_logistic(np.array([draft.margin(texts[i]) for i in curve]), labels[curve])
    return QualityModel(weights, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text",
                  keep: Sequence[str] = ("doc_id",), score_column: str = "score") -> DataFrame:
    """The kept columns of every row and ``score_column``, the probability that its text has label 1.

    Null texts count as empty, and an empty text has the score of a text without features.
    Repeated rows each get their score; an empty table gives an empty result.
    """
    # Plain values, since executors may not have this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.offset))

    def build() -> Callable[[bytes], tuple]:
        own = QualityModel(*shared.value)
        return lambda text: (own.score(text),)

    return map_texts(docs, text_column, build, f"{score_column} double", keep)


def reject_low_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD,
                       text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores ``threshold`` or more."""
    score = unused_name(docs, "score")
    scored = score_quality(docs, model, text_column, docs.columns, score)
    return scored.where(F.col(score) >= threshold).select(*map(quoted, docs.columns))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth of ids that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fifth."""
    return labels.where(~held_out())


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, the model fitted outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
