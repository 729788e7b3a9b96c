"""Joining documents whose sets of word shingles have a high Jaccard similarity, exactly.

The overlap counts of all pairs are the product of the document-by-shingle incidence matrix
with its transpose. Most of it is never computed:

* Documents with equal sets are one row of the matrix.
* The first column block holds the ``SAMPLED`` shingles of each document with the smallest
  hashes. Two documents that link share most of these, so each offers only the ``OFFERED``
  rarest of them, and the shared ones that both offer name the candidates. The chance that two
  such documents offer no common shingle is below one in a billion, as they would have to
  differ in two thirds of a random sample although they differ in a fifth of their shingles at
  most. Short documents offer what the bound of their sizes calls for, which is certain.
* Each offered shingle belongs to the smallest document that holds it, and the documents of one
  such leader form a row block. Overlap counts are accumulated over all columns inside the
  block, and pairs below the bound that follows from their sizes are discarded. A block with
  many shingles is divided, and each pair of its parts is a block.

Only as many links leave a block as connect its rows, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, quoted, sent_if_small, sorted_groups, unused_name
from tessera.llm.components import Forest, connected_components
from tessera.llm.hashing import shingle_hashes, word_hashes
from tessera.llm.scratch import scratch_table
from tessera.sources.tables import read_table

WORDS, PERCENT = 4, 85
LEAST_PERCENT = 50
SAMPLED, OFFERED = 48, 32
BLOCK_SHINGLES = 4_000_000
# At most so many candidate documents (16 bytes each) are sent to all tasks to pick their sets.
MAX_SENT_CANDIDATES = 4_000_000


def shingle_set(text: bytes, words: int) -> tuple[int, int, int, list[int], bytes]:
    """Size, a 128-bit key, the first hashes and all sorted hashes of a text's shingle set."""
    import xxhash

    found = np.unique(shingle_hashes(word_hashes(text), words))
    key = xxhash.xxh3_128_digest(found.tobytes())
    return (len(found), int.from_bytes(key[:8], "little", signed=True),
            int.from_bytes(key[8:], "little", signed=True),
            found[:SAMPLED].view(np.int64).tolist(), found.tobytes())


def connecting_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between rows whose sets are similar enough, as many as connect them."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(columns, kind="stable")
    holders = rows[order]
    starts = np.searchsorted(columns[order], np.arange(columns.max() + 2))
    ends = np.cumsum(sizes)
    forest = Forest(len(sets))
    for i in range(1, len(sets)):
        own = columns[ends[i - 1]:ends[i]]
        lengths = starts[own + 1] - starts[own]
        shift = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        overlap = np.bincount(holders[np.arange(lengths.sum()) + shift], minlength=len(sets))
        union = sizes + sizes[i] - overlap
        for j in np.flatnonzero(100 * overlap[:i] >= percent * union[:i]):
            if forest.merge(i, int(j)):
                yield i, int(j)


def block_links(blocks: DataFrame, percent: int) -> DataFrame:
    """Links inside blocks; ``blocks`` has leader, left, right, node and found."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for block in sorted_groups(batches, 3):
            nodes = block.column(3).to_pylist()
            sets = [np.frombuffer(x, np.uint64) for x in block.column(4).to_pylist()]
            for i, j in connecting_links(sets, percent) if len(sets) > 1 else ():
                a.append(nodes[i])
                b.append(nodes[j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (blocks.repartition("leader", "left", "right")
            .sortWithinPartitions("leader", "left", "right").mapInArrow(run, "a bigint, b bigint"))


def candidate_blocks(sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Which documents meet in which block: leader, left, right and node."""
    places = (sets.select(F.col("id").alias("node"), "size", "firsts").join(nodes.select("node"), "node")
              .select("node", "size", F.explode("firsts").alias("shingle")).repartition("shingle"))
    holders = (places.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("leader"))
               .where("n > 1"))
    of_node = Window.partitionBy("node")  # at most SAMPLED rows
    sampled = F.least("size", F.lit(SAMPLED))
    certain = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    offered = F.when(F.col("size") <= SAMPLED * percent // 100, certain).otherwise(OFFERED)
    # Shingles that nobody else holds are the rarest; they take their places without being listed.
    left_for_shared = offered - (sampled - F.count("*").over(of_node))
    members = (places.join(holders, "shingle")
               .withColumn("rank", F.row_number().over(of_node.orderBy("n", "shingle")))
               .withColumn("most", left_for_shared).where("rank <= most")
               .groupBy("leader", "node").agg(F.max("size").alias("size")).checkpoint())
    parts = members.groupBy("leader").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"),
        F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (members.join(parts, "leader").select("leader", "node", own.alias("own"), others.alias("other"))
            .select("leader", F.least("own", "other").alias("left"),
                    F.greatest("own", "other").alias("right"), "node"))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when ``100 * intersection >= percent * union`` of their sets of
    ``words``-word shingles. Words are split at ASCII white space, A-Z in lower case; a text
    with fewer words is one shingle. Null, empty and blank texts have no shingles and link
    with nothing. Ids are integers; rows that repeat an id count as linked, and a null id has
    a null component unless it shares its set with others. Other columns are ignored; an
    empty table gives an empty result. ``percent`` is at least ``LEAST_PERCENT``, below which the
    sampled shingles of similar documents could miss each other.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}")
    spark = docs.sparkSession
    source = docs.select(F.col(quoted(id_column)).cast("bigint").alias("id"),
                         F.col(quoted(text_column)).alias("text"))
    hashed = map_texts(source, "text", lambda: lambda text: shingle_set(text, words),
                       "size bigint, key1 bigint, key2 bigint, firsts array<bigint>, found binary", ["id"])
    with scratch_table(spark, hashed, "shingles") as sets:
        nodes = (sets.where("size > 0").groupBy("key1", "key2").agg(F.min("id").alias("node"))
                 .checkpoint())
        blocks = candidate_blocks(sets, nodes, percent)
        filled = (sets.select(F.col("id").alias("node"), "found")
                  .join(sent_if_small(blocks, MAX_SENT_CANDIDATES), "node")
                  .select("leader", "left", "right", "node", "found"))
        components = connected_components(block_links(filled, percent))
        return (sets.select("id", "size", "key1", "key2").join(nodes, ["key1", "key2"], "left")
                .join(components, "node", "left")
                .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                        F.coalesce("component", "node", "id").alias("component_id")).checkpoint())


def drop_near_duplicates(docs: DataFrame, words: int, percent: int, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of similar ones.

    All columns stay as they are, and documents without words stay. Of rows that repeat an id one
    stays. A row with a null id is named by its text, so of equal texts without id one stays too.
    """
    node = unused_name(docs, "node")
    text = F.coalesce(F.col(quoted(text_column)), F.lit(""))
    named = docs.withColumn(node, F.coalesce(F.col(quoted(id_column)).cast("bigint"), F.xxhash64(text)))
    classes = similar_documents(named, words, percent, node, text_column)
    kept = named.join(classes.where(F.col("component_id") < F.col(node)).select(node), node, "left_anti")
    repeated = classes.groupBy(node).count().where("count > 1").select(node).checkpoint()
    if not repeated.isEmpty():
        kept = kept.join(repeated, node, "left_anti").unionByName(
            kept.join(repeated, node, "left_semi").dropDuplicates([node]))
    return kept.select(*map(quoted, docs.columns))


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
