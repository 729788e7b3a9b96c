"""Near-duplicate embeddings by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and a vector lies in the cell of a
grid that its two nearest codewords name. From any vector the cells are visited in order of
distance by the multi-sequence traversal: a heap joins the two sorted lists of codewords. How
many cells a vector visits follows from a target recall, measured on the codebooks' sample with
its own neighbours and with partners that differ from it as the sampled vectors do.
All pairs that meet in a cell are verified by their cosine in double precision.

Of two vectors in different cells only the one in the lower cell visits the other's, so every
pair is met at most once and links can be counted where they are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import quoted, sorted_groups
from tessera.llm.components import Forest, connected_components
from tessera.sources.tables import read_table

LEAST_COSINE = 0.93
TARGET_RECALL = 0.98
# Codebooks are fitted on the vectors with the smallest hash of their id.
SAMPLE_VECTORS = 10_000
TEST_VECTORS = 1_000
BLOCK_VECTORS = 2_048
# In large tables a cell holds about so many vectors, as far as the sample can tell cells apart.
CELL_VECTORS, SAMPLE_PER_CODEWORD = 1_000, 20


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Between all rows of ``x`` and all ``centres``."""
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(1), 0)


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of a k-means clustering of ``x``; the same for the same rows."""
    rng = np.random.default_rng(0)
    centres = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest_cells(first: np.ndarray, second: np.ndarray, visits: int) -> list[int]:
    """The ``visits`` cells with the smallest sums of a ``first`` and a ``second`` distance."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y, width = first[a].tolist(), second[b].tolist(), len(second)
    heap, found = [(x[0] + y[0], 0, 0)], []
    while heap and len(found) < visits:
        _, i, j = heapq.heappop(heap)
        found.append(int(a[i]) * width + int(b[j]))
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
    return found


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and how many cells are visited from each vector."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def cells(self, x: np.ndarray, visits: int) -> list[list[int]]:
        """The cells nearest to each unit vector, its own first."""
        half = self.first.shape[1]
        return [nearest_cells(a, b, visits) for a, b in zip(
            squared_distances(x[:, :half], self.first), squared_distances(x[:, half:], self.second))]


def visits_needed(index: MultiIndex, x: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """How many cells each of ``x`` visits until it comes to its partner's."""
    half = index.first.shape[1]
    firsts, seconds = squared_distances(x[:, :half], index.first), squared_distances(x[:, half:], index.second)
    ranks = []
    for a, b, (own,) in zip(firsts, seconds, index.cells(partners, 1)):
        i, j = divmod(own, len(b))
        # Cells whose sum of distances is smaller come first.
        ranks.append(np.searchsorted(np.sort(b), a[i] + b[j] - a + 1e-12).sum())
    return np.array(ranks)


def made_up_partners(x: np.ndarray, noise: np.ndarray, least_cosine: float) -> np.ndarray:
    """Unit vectors off ``x`` in the direction of ``noise``, cosines spread from the least to 1."""
    side = noise - (noise * x).sum(1)[:, None] * x
    side /= np.maximum(np.linalg.norm(side, axis=1), 1e-12)[:, None]
    cosines = np.linspace(least_cosine, 1, len(x))[:, None]
    return cosines * x + np.sqrt(1 - cosines ** 2) * side


def fit_index(sample: np.ndarray, codewords: int, least_cosine: float,
              target_recall: float) -> MultiIndex:
    """Codebooks of the sample's halves, and the visits that reach the target recall.

    Each of three kinds of pairs must reach it: sampled vectors that link with each other, made-up
    partners with noise in all directions, and such with noise in the directions in which the
    sample itself varies, where cells lie closer together.
    """
    half = sample.shape[1] // 2
    index = MultiIndex(codebook(sample[:, :half], codewords), codebook(sample[:, half:], codewords), 1)
    rng = np.random.default_rng(1)
    x = sample[:TEST_VECTORS]
    varied = rng.normal(size=(len(x), len(sample))) @ (sample - sample.mean(0))
    near = np.argwhere(np.triu(x @ x.T >= least_cosine, 1))
    kinds = [(x, made_up_partners(x, rng.normal(size=x.shape), least_cosine)),
             (x, made_up_partners(x, varied, least_cosine)), (x[near[:, 0]], x[near[:, 1]])]
    visits = 1
    for ours, partners in kinds:
        if len(ours):
            ranks = np.sort(visits_needed(index, ours, partners))
            visits = max(visits, int(ranks[int(np.ceil(target_recall * len(ranks))) - 1]))
    return MultiIndex(index.first, index.second, visits)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(column), -1)
    x = x / np.abs(x).max(1)[:, None]  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1)[:, None]


def place_vectors(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """One row per vector and cell: its own (``member``) and the higher ones that it visits."""
    # Plain values, since executors may not have this package.
    shared = vectors.sparkSession.sparkContext.broadcast((index.first, index.second, index.visits))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = MultiIndex(*shared.value)
        for batch in batches:
            if batch.num_rows:
                found = own.cells(unit_vectors(batch.column(3)), own.visits)
                cells = [[c[0], *[x for x in c[1:] if x > c[0]]] for c in found]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                    [*batch.schema.names, "cells"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", cells array<int>"
    return (vectors.mapInArrow(run, schema)
            .select(*vectors.columns, F.posexplode("cells").alias("place", "cell"))
            .withColumn("member", F.col("place") == 0).drop("place"))


def linked_vectors(blocks: DataFrame, least_cosine: float) -> DataFrame:
    """Per block and vector the copies it links with, and links that connect the block's rows.

    ``blocks`` has label, cell, left, right, part, node, copies, member and vector.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, 4):
            n = block.num_rows
            left, right, part = (block.column(i).to_numpy() for i in (2, 3, 4))
            node, copies = block.column(5).to_numpy(), block.column(6).to_numpy()
            member = block.column(7).to_numpy()
            if n < 2 or not member.any():
                continue
            x = unit_vectors(block.column(8).combine_chunks())
            close = x @ x.T >= least_cosine
            close &= member[:, None] | member[None, :]
            if left[0] != right[0]:
                close &= part[:, None] != part[None, :]
            np.fill_diagonal(close, False)
            forest = Forest(n)
            links = [(int(node[i]), int(node[j])) for i, j in np.argwhere(np.triu(close)).tolist()
                     if forest.merge(i, j)]
            counts = close @ copies
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([node[some], np.array([a for a, _ in links], np.int64)])),
                 pa.array(np.concatenate([counts[some], np.zeros(len(links), np.int64)])),
                 pa.array([None] * len(some) + [b for _, b in links], pa.int64())],
                ["node", "n", "other"])

    keys = ["label", "cell", "left", "right"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "node bigint, n bigint, other bigint")


def find_links(distinct: DataFrame, least_cosine: float, target_recall: float) -> DataFrame:
    """The links of ``(node, copies, label, vector)`` rows whose vectors have one length."""
    sample = (distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS)
              .select("vector").toArrow().column(0).combine_chunks())
    size = distinct.count()
    codewords = max(4, int(np.ceil(size ** 0.25)), min(
        int(np.sqrt(size / CELL_VECTORS)), SAMPLE_VECTORS // SAMPLE_PER_CODEWORD))
    index = fit_index(unit_vectors(sample), codewords, least_cosine, target_recall)
    placed = place_vectors(distinct, index)
    parts = placed.groupBy("label", "cell").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"),
        F.max("member").alias("used"), F.count("*").alias("n")).where("used and n > 1")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = (placed.join(parts.drop("used", "n"), ["label", "cell"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("label", "cell", F.least("part", "other").alias("left"),
                      F.greatest("part", "other").alias("right"), "part", "node", "copies", "member",
                      "vector"))
    return linked_vectors(blocks, least_cosine).checkpoint()


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE,
                    target_recall: float = TARGET_RECALL, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Per row: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and their cosine is at least ``least_cosine``;
    the index finds about ``target_recall`` of such pairs and never a false one. Equal vectors
    are compared once and always link. ``component_id`` is the smallest id reachable by links,
    the row's own included, and ``kept`` marks the row that has it. Rows with a null label and
    vectors that are null, zero, or hold null or non-finite parts link with nothing. Vectors of
    different lengths don't link; each length has an index of its own. Ids are unique integers
    (rows with a null id have a null component). Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(quoted(id_column)).cast("bigint").alias("id"),
                          F.col(quoted(label_column)).cast("string").alias("label"),
                          F.col(quoted(vector_column)).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    usable = (F.col("label").isNotNull() & F.col("id").isNotNull()
              & F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False)))
    lengths = [r["n"] for r in rows.where(usable).select(F.size("vector").alias("n")).distinct().collect()]
    if not lengths:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    keys = [F.when(usable, F.xxhash64(*columns)).alias(name) for name, columns in (
        ("key1", ("label", "vector")), ("key2", ("vector", "label")))]
    keyed = rows.select("id", "label", "vector", *keys)
    groups = (keyed.where(F.col("key1").isNotNull()).groupBy("key1", "key2")
              .agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint())
    distinct = (keyed.join(groups.select("node", "copies"), F.col("id") == F.col("node"))
                .select("node", "copies", "label", "vector"))
    found = reduce(DataFrame.unionByName, [
        find_links(distinct.where(F.size("vector") == n), least_cosine, target_recall) for n in sorted(lengths)])
    counts = found.groupBy("node").agg(F.sum("n").alias("others"))
    components = connected_components(found.where("other is not null").select("node", "other"))
    classes = (groups.join(counts, "node", "left").join(components, "node", "left")
               .select("key1", "key2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "id")
    return (keyed.drop("vector").join(classes, ["key1", "key2"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")))


def vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
