"""Graph operators over an edge DataFrame ``(src, dst)`` and a vertex DataFrame ``(id, ...)``.

Degrees, routes and motif counts are aggregations with map-side partial aggregation,
so a hub vertex costs one partial count per task. Traversals (breadth-first levels,
reachability, forest preorder) are frontier loops: each round joins the frontier to
the edges, removes what was already seen, and cuts the lineage with a reliable
checkpoint so a lost executor never forces a replay of earlier rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.operators.overlaps import BOTH, FIRST, SECOND, shared_entries
from tessera.operators.relational import top_k, top_k_per_group, with_global_position
from tessera.session import checkpoint_root

# Tasks in which blocks of people meet; with more meetings than this, a task takes several in turn.
MOST_MEETING_TASKS = 500


def graph(vertices: DataFrame, edges: DataFrame, id_col: str, src_col: str,
          dst_col: str) -> tuple[DataFrame, DataFrame]:
    """Distinct vertex rows with ``id_col`` renamed ``id``; edges renamed ``src``, ``dst``.

    Edge attributes, parallel edges and self-loops stay.
    """
    v = vertices.distinct().withColumnRenamed(id_col, "id")
    e = edges.withColumnsRenamed({src_col: "src", dst_col: "dst"})
    return v, e


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per non-null ``dst``."""
    return (edges.where(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("id"))
            .agg(F.count(F.lit(1)).alias("in_degree")))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per ``src``, edges with a null end included."""
    return (edges.where(F.col("src").isNotNull()).groupBy(F.col("src").alias("id"))
            .agg(F.count(F.lit(1)).alias("out_degree")))


def degrees(edges: DataFrame) -> DataFrame:
    """In plus out degree; a self-loop counts twice, a null end counts nowhere."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).where(
        F.col("id").isNotNull())
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def degree_table(edges: DataFrame) -> DataFrame:
    """Long table ``(kind, id, degree)`` for kinds ``in``, ``out`` and ``total``.

    One pass over the edges emits each end once with its kind; totals are summed from
    the (much smaller) per-kind counts.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.lit("out").alias("kind"), F.col("src").alias("id")),
        F.struct(F.lit("in").alias("kind"), F.col("dst").alias("id")))).alias("e")).select("e.*")
    per_kind = (ends.where(F.col("id").isNotNull()).groupBy("kind", "id")
                .agg(F.count(F.lit(1)).alias("degree")))
    totals = per_kind.groupBy("id").agg(F.sum("degree").alias("degree")).select(
        F.lit("total").alias("kind"), "id", "degree")
    return per_kind.unionByName(totals)


def top_degrees(edges: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` ids per degree kind, ties by id ascending."""
    ranked = top_k_per_group(degree_table(edges), ["kind"], k,
                             [F.col("degree").desc(), F.col("id").asc()])
    return ranked.select("kind", "rank", "id", "degree")


def routes(edges: DataFrame) -> DataFrame:
    """Edge counts per ``(src, dst)``, ignoring edges with a null end."""
    return (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def top_routes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ``(src, dst)`` routes, ties by src then dst, ranked from 1."""
    ranked = top_k(routes(edges), k, [F.col("n").desc(), F.col("src").asc(), F.col("dst").asc()])
    return ranked.select("rank", "src", "dst", "n")


def reciprocal_pairs(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Round-trip motif ``(a)->(b), (b)->(a)`` counted per ordered vertex pair.

    Routes are aggregated before the self-join, so the join sees one row per distinct
    (src, dst) instead of one per edge; ``matches`` multiplies the edge counts each way
    with the number of vertex rows holding each id.
    """
    r = routes(edges)
    ab = r.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("n_ab"))
    ba = r.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("n_ba"))
    vcount = vertices.groupBy("id").agg(F.count(F.lit(1)).alias("nv"))
    va = vcount.select(F.col("id").alias("a"), F.col("nv").alias("va"))
    vb = vcount.select(F.col("id").alias("b"), F.col("nv").alias("vb"))
    pairs = ab.join(ba, ["a", "b"]).join(va, "a").join(vb, "b")
    return pairs.select("a", "b", "n_ab", "n_ba",
                        (F.col("n_ab") * F.col("n_ba") * F.col("va") * F.col("vb"))
                        .alias("matches"))


def degree_ratios(edges: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` ids by in-degree over out-degree, among ids having both."""
    both = in_degrees(edges).join(out_degrees(edges), "id").withColumn(
        "ratio", F.col("in_degree").cast("double") / F.col("out_degree").cast("double"))
    ranked = top_k(both, k, [F.col("ratio").desc(), F.col("id").asc()])
    return ranked.select("rank", "id", "in_degree", "out_degree", "ratio")


def edges_from_cells(cells: DataFrame) -> DataFrame:
    """Adjacency cells ``(i, j, v)`` to directed edges: one per cell whose sum is non-zero."""
    summed = cells.groupBy("i", "j").agg(F.sum("v").alias("v"), F.sum(F.abs("v")).alias("size"))
    # Parts that cancel may leave a rounding error, far below the parts themselves.
    return summed.where(F.abs("v") > 1e-12 * F.col("size")).select(F.col("i").alias("src"), F.col("j").alias("dst"))


def edges_from_flat_matrix(flat: DataFrame, values_col: str, n: int) -> DataFrame:
    """Edges from a row-major flattened matrix: cell ``p`` is ``(p div n, p mod n)``."""
    cells = flat.select(F.posexplode(values_col).alias("p", "v")).where(F.col("v") != 0)
    return cells.select((F.col("p") / n).cast("bigint").alias("src"),
                        F.pmod(F.col("p"), F.lit(n)).cast("bigint").alias("dst")).distinct()


def edges_from_tokens(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct directed edges from ``SRC:DST`` tokens separated by runs of whitespace.

    Malformed tokens (``123:``, text) are ignored; ids are 64-bit integers.
    """
    tokens = lines.select(F.explode(F.split(F.col(col), r"[ \t\n\x0B\f\r]+", -1)).alias("t"))
    pairs = tokens.where(F.col("t").rlike(r"\A[0-9]+:[0-9]+\z"))
    parts = F.split(F.col("t"), ":")
    edges = pairs.select(parts.getItem(0).try_cast("bigint").alias("src"),
                         parts.getItem(1).try_cast("bigint").alias("dst"))
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def edges_from_pairs(lines: DataFrame, sep: str | None = None, col: str = "line") -> DataFrame:
    """Distinct directed edges from whitespace-separated pair tokens.

    Without ``sep`` each token is two characters ``XY`` (the edge X -> Y); with ``sep``
    ids on either side may be any length (``SRC<sep>DST``). Other tokens are ignored.
    """
    tokens = lines.select(F.explode(F.split(F.col(col), r"[ \t\n\x0B\f\r]+", -1)).alias("t"))
    if sep is None:
        pairs = tokens.where(F.length("t") == 2).select(
            F.substring("t", 1, 1).alias("src"), F.substring("t", 2, 1).alias("dst"))
    else:
        parts = F.split(F.col("t"), _escape(sep), 2)
        pairs = tokens.where(F.size(parts) == 2).select(
            F.get(parts, 0).alias("src"), F.get(parts, 1).alias("dst"))
        pairs = pairs.where((F.col("src") != "") & (F.col("dst") != ""))
    return pairs.distinct()


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def adjacency(edges: DataFrame) -> DataFrame:
    """Ascending distinct out-neighbour list per source vertex."""
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.array_sort(F.collect_set("dst")).alias("neighbours"))


def common_neighbours(edges: DataFrame, block_size: int = 2_000_000) -> DataFrame:
    """Shared out-neighbours of every pair ``a < b`` that has at least one.

    People are dealt into blocks of about ``block_size`` edges, and every two blocks meet in one
    task, which compares the lists of their people and gives finished pairs. So what is shuffled are
    the lists, once per block, and not each neighbour of each pair, of which there are far more.
    There are at least enough blocks to keep all cores busy. The edges are counted at once.
    """
    spark = edges.sparkSession
    blocks = max(math.ceil(edges.count() / block_size),
                 math.ceil(math.sqrt(8 * spark.sparkContext.defaultParallelism)))
    meetings = blocks * (blocks + 1) // 2
    own, other = F.col("own"), F.col("other")
    low, high = F.least(own, other), F.greatest(own, other)
    side = F.when(own == other, BOTH).when(own < other, FIRST).otherwise(SECOND)
    lists = adjacency(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    met = (lists.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(blocks)))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
           .select((F.floor(high * (high + 1) / 2) + low).cast("int").alias("meeting"),
                   side.alias("side"), "id", "neighbours"))
    dealt = met.repartitionById(min(meetings, MOST_MEETING_TASKS), "meeting").sortWithinPartitions("meeting")
    person = lists.schema["id"].dataType
    return dealt.mapInArrow(shared_entries, StructType([
        StructField("a", person), StructField("b", person),
        StructField("common", lists.schema["neighbours"].dataType)]))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def held_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` once and kept on the executors for the joins of a loop.

    Spark knows how the kept rows are partitioned and sorted, so a join on all ``keys`` moves and
    sorts only its other side. What a lost executor held is computed again. The caller unpersists the result.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = df.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    held.count()
    return held


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def bfs_levels(edges: DataFrame, start: int, max_depth: int | None = None) -> DataFrame:
    """Hop distance from ``start`` along directed edges; unreachable ids are absent.

    Each level is checkpointed once and kept; the visited set is the union of the
    checkpointed levels, so no round rewrites earlier ones.
    """
    spark = edges.sparkSession
    e = held_by(edges.select("src", "dst").distinct(), "src")
    frontier = spark.createDataFrame([(start,)], "id bigint")
    levels = [frontier.select("id", F.lit(0).alias("level"))]
    level = 0
    while max_depth is None or level < max_depth:
        level += 1
        visited = _union_all(levels).select("id")
        step = (frontier.join(e, frontier["id"] == e["src"]).select(F.col("dst").alias("id"))
                .distinct().join(visited, "id", "left_anti"))
        step = _cut(step)
        if step.isEmpty():
            break
        levels.append(step.select("id", F.lit(level).alias("level")))
        frontier = step
    e.unpersist()
    return _union_all(levels).select(F.col("id").cast("bigint"), F.col("level").cast("int"))


def reachable(edges: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Every ``(seed, id)`` with a directed path of zero or more edges from seed to id."""
    spark = edges.sparkSession
    e = held_by(edges.select("src", "dst").distinct(), "src")
    frontier = spark.createDataFrame([(s, s) for s in dict.fromkeys(seeds)],
                                     "seed bigint, id bigint")
    parts = [frontier]
    while True:
        seen = _union_all(parts)
        step = (frontier.join(e, frontier["id"] == e["src"])
                .select("seed", F.col("dst").alias("id")).distinct()
                .join(seen, ["seed", "id"], "left_anti"))
        step = _cut(step)
        if step.isEmpty():
            break
        parts.append(step)
        frontier = step
    e.unpersist()
    return _union_all(parts).select("seed", "id")


def forest_preorder(nodes: DataFrame, parent: Column) -> DataFrame:
    """Flatten a forest into depth-first preorder.

    ``nodes`` has one row per distinct ``id``; ``parent`` computes each node's candidate
    parent, which counts only when it is itself a node (otherwise the node is a root).
    Paths are built one level per round; ordering rows by path is preorder with
    children ascending, and ``seq`` is the global 1-based position in that order.
    """
    with_parent = nodes.select("id", parent.alias("parent"))
    linked = with_parent.join(
        nodes.select(F.col("id").alias("parent"), F.lit(True).alias("_is_node")), "parent",
        "left")
    # A node that would be its own parent (such as 0 under ``div``) is a root.
    own = F.col("_is_node") & (F.col("parent") != F.col("id"))
    linked = _cut(linked.select("id", F.when(own, F.col("parent")).alias("parent")))
    frontier = linked.where(F.col("parent").isNull()).select(
        "id", F.col("id").alias("root"), F.lit(0).alias("depth"), F.array("id").alias("path"))
    frontier = _cut(frontier)
    levels = [frontier]
    children = held_by(linked.where(F.col("parent").isNotNull()), "parent")
    depth = 0
    while True:
        depth += 1
        nxt = (children.join(frontier.select(F.col("id").alias("parent"), "root", "path"),
                             "parent")
               .select("id", "root", F.lit(depth).alias("depth"),
                       F.concat("path", F.array("id")).alias("path")))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    children.unpersist()
    return with_global_position(_union_all(levels), [F.col("path").asc()], "seq").select(
        F.col("id").cast("bigint"), F.col("root").cast("bigint"), F.col("depth").cast("int"),
        F.col("path").cast("array<bigint>"), F.col("seq").cast("bigint"))
