"""Who matters in a directed graph, and whom to meet: link scores and two-step suggestions.

``edges`` are distinct ``(src, dst)`` pairs, as the parsers of ``tessera.operators.graph`` give
them. People with very many links are dealt into blocks, so none of them fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import held_by
from tessera.operators.relational import top_k_per_group
from tessera.session import checkpoint_root

BASE, PASSED_ON = 0.15, 0.85
BLOCK = 10_000
# Two-step paths that one task gets, about.
PATHS = 3_000_000


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))


def link_scores(edges: DataFrame, tolerance: float = 0.001, block: int = BLOCK) -> DataFrame:
    """``(id, score)``: 0.15 plus 0.85 of what each listing person shares out among their links.

    Every score lies within ``tolerance`` of the equations' solution, relative. In one round,
    scores x become T(x). If no score changes by more than ``tolerance * 0.15``, the error
    x* - x is at most that bound carried through all later rounds, and a constant 0.15 carried
    through them adds up to x* itself; so the error is at most ``tolerance * x*`` for everyone.
    """
    checkpoint_root(edges.sparkSession)
    sent = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    everyone = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    people = everyone.join(sent, "id", "left").select(
        "id", "links", F.ceil(F.col("links") / block).cast("bigint").alias("blocks"))
    people = held_by(people, "id")
    # A person's links lie in as many blocks as their number needs; each gets the person's share.
    dealt = edges.join(people.select(F.col("id").alias("src"), "blocks"), "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("blocks")).alias("block"), "dst")
    dealt = held_by(dealt, "src", "block")
    state = people.select("id", "links", "blocks", F.lit(1.0).alias("score"))
    while True:
        shares = state.where(F.col("links") > 0).select(
            F.col("id").alias("src"), _every(F.col("blocks")).alias("block"),
            (F.col("score") / F.col("links")).alias("share"))
        received = dealt.join(shares, ["src", "block"]).groupBy(F.col("dst").alias("id")).agg(
            F.sum("share").alias("received"))
        after = state.join(received, "id", "left").select(
            "id", "links", "blocks",
            (BASE + PASSED_ON * F.coalesce("received", F.lit(0.0))).alias("score"),
            F.col("score").alias("before"))
        after = after.checkpoint()
        moved = after.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
        state = after.drop("before")
        if moved is None or moved <= tolerance * BASE:
            people.unpersist()
            dealt.unpersist()
            return state.select("id", "score")


def suggest_links(edges: DataFrame, k: int = 10, block: int = BLOCK, most: int = PATHS) -> DataFrame:
    """``(id, rank, suggested, n)``: whom ``n`` of a person's links list, but not the person.

    Per person the ``k`` most listed, ties by id ascending. Two-step paths meet at the person in
    the middle, whose followers are dealt into blocks. There are far more paths than links, so the
    number of tasks follows that of the paths, about ``most`` each; so do the blocks, and the parts
    into which the candidates of a person with very many paths are dealt. A person's other paths
    are counted in one place; the links that exist already travel with them as marks.
    """
    followers = edges.groupBy(F.col("dst").alias("middle")).agg(F.count(F.lit(1)).alias("followers"))
    links = edges.groupBy(F.col("src").alias("middle")).agg(F.count(F.lit(1)).alias("links"))
    through = F.col("followers") * F.col("links")
    middles = followers.join(links, "middle").select("middle", "links", through.alias("paths"), F.greatest(
        F.ceil(F.col("followers") / block), F.ceil(through / most)).cast("bigint").alias("blocks"))
    total = middles.agg(F.sum("paths")).first()[0] or 0
    tasks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // most))
    first = edges.select(F.col("src").alias("id"), F.col("dst").alias("middle")).join(middles, "middle")
    # At most one person for every ``most`` paths, so these are few.
    busy = first.groupBy("id").agg(F.ceil(F.sum("links") / most).cast("bigint").alias("parts")).where("parts > 1")
    first = first.select("id", "middle", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
    second = edges.select(F.col("src").alias("middle"), F.col("dst").alias("suggested")).join(
        middles, "middle").select("middle", "suggested", _every(F.col("blocks")).alias("block"))
    paths = first.repartition(tasks, "middle", "block").join(second, ["middle", "block"]).where(
        F.col("id") != F.col("suggested")).select("id", "suggested", F.lit(1).alias("n"), F.lit(False).alias("listed"))
    known = edges.select(F.col("src").alias("id"), F.col("dst").alias("suggested"),
                         F.lit(0).alias("n"), F.lit(True).alias("listed"))
    part = F.pmod(F.xxhash64("suggested"), F.coalesce("parts", F.lit(1))).alias("part")
    dealt = paths.unionByName(known).join(F.broadcast(busy), "id", "left").select(
        "id", part, "suggested", "n", "listed").repartition(tasks, "id", "part")
    counts = dealt.groupBy("id", "part", "suggested").agg(
        F.sum("n").alias("n"), F.max("listed").alias("listed"))
    ranked = top_k_per_group(counts.where(~F.col("listed")), ["id"], k,
                             [F.col("n").desc(), F.col("suggested").asc()])
    return ranked.select("id", "rank", "suggested", "n")
