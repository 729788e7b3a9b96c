"""Finding benchmark passages in training texts, also with some words replaced.

Spaced seeds are fixed masks over a run of words: the words at the mask's ones are hashed and
those at its zeros ignored, so a replaced word under a zero does no harm. The hashes of every
place of every text are joined with those of the benchmark. Each hit puts the item alongside
the text, word by word; the whole overlap or its best stretch decides.

An item too short for the masks is found by a run of equal words instead, as long as its
replaced words must leave one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import quoted, sent_if_small
from tessera.sources.tables import read_table

MASKS = ("1101011", "1110010111")
# From so many words on, the masks find an item wherever its replaced words stand.
MASKED_WORDS = 10
# An item is a leak if at most this percentage of its words is replaced, rounded down.
REPLACED_PERCENT = 15
# So is a long part of an item: an equal word counts 1 and a replaced one takes off REPLACED, and
# a stretch of the overlap must reach LEAST_SCORE.
REPLACED = 2
LEAST_SCORE = 12
# Texts are searched in pieces of so many places.
PIECE = 500
# Benchmarks with at most so many seeds (of about 50 bytes in memory) are sent to all tasks.
MAX_SENT_SEEDS = 2_000_000


def word_list(text: Column) -> Column:
    """The lower-case words of a text: runs of letters and digits of any script."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seed(words: Column, at: Column, mask: str) -> Column:
    """The hash of the words that ``mask`` selects from place ``at``; null past the end."""
    places = [i for i, bit in enumerate(mask) if bit == "1"]
    inside = at + len(mask) <= F.size(words)
    return F.when(inside, F.xxhash64(F.lit(int(mask, 2)), *[F.get(words, at + i) for i in places]))


def in_pieces(texts: DataFrame, masks: Sequence[str], longest: int) -> DataFrame:
    """``(id, words, skipped, first, last)``: the texts in pieces of at most ``PIECE`` places.

    Every hit of a seed carries the words around it, so these must not be a long text's whole list.
    ``words`` are those that an item of up to ``longest`` words can touch from the piece's places,
    ``skipped`` is the number of words before them, and the places are ``first`` to ``last`` in them.
    """
    shortest, reach = min(map(len, masks)), max(longest, *map(len, masks))
    starts = F.sequence(F.lit(0), F.size("words") - shortest, F.lit(PIECE))

    def piece(start: Column) -> Column:
        skipped = F.greatest(F.lit(0), start - reach)
        last = F.least(start + PIECE - 1, F.size("words") - shortest)
        return F.struct(F.slice("words", skipped + 1, last + reach - skipped).alias("words"),
                        skipped.alias("skipped"), (start - skipped).alias("first"),
                        (last - skipped).alias("last"))

    return texts.where(F.size("words") >= shortest).select("id", F.inline(F.transform(starts, piece)))


def with_seeds(df: DataFrame, masks: Sequence[str], places: Column | None = None) -> DataFrame:
    """One row per place ``at`` in ``words`` (or of ``places``) and mask, with its ``seed``."""
    shortest = min(map(len, masks))
    if places is None:
        places = F.sequence(F.lit(0), F.size("words") - shortest)
    at = df.where(F.size("words") >= shortest).withColumn("at", F.explode(places))
    seeds = F.array(*[seed(F.col("words"), F.col("at"), m) for m in masks])
    return at.withColumn("seed", F.explode(seeds)).where(F.col("seed").isNotNull())


def replaceable(n_words: Column) -> Column:
    """How many words of an item may be replaced."""
    return F.floor(n_words * REPLACED_PERCENT / 100)


def item_seeds(items: DataFrame) -> tuple[DataFrame, list[str]]:
    """The seeds of the items, and the masks that the texts need to meet them."""
    n, spare = F.size("words"), replaceable(F.size("words"))
    # The equal words lie in one run more than there are replaced ones; this is the longest's least.
    run = F.ceil((n - spare) / (spare + 1)).cast("int")
    short = items.where((n > 0) & (n < MASKED_WORDS)).withColumn("run", run)
    runs = sorted(r.run for r in short.select("run").distinct().collect())
    seeds = with_seeds(items.where(n >= MASKED_WORDS), MASKS)
    for length in runs:
        part = short.where(F.col("run") == length).drop("run")
        seeds = seeds.unionByName(with_seeds(part, ["1" * length]))
    return seeds, [*MASKS, *["1" * length for length in runs]]


def overlap(words: Column, start: Column, item: Column) -> Column:
    """Whether ``item`` laid on ``words`` from ``start`` is a leak, and its best stretch's score."""
    equal = F.transform(item, lambda w, i: F.coalesce(F.get(words, start + i) == w, F.lit(False)))
    zero = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"), F.lit(0).alias("replaced"))

    def extend(so_far: Column, same: Column) -> Column:
        now = F.greatest(F.lit(0), so_far["now"] + F.when(same, 1).otherwise(-REPLACED))
        return F.struct(now.alias("now"), F.greatest(so_far["best"], now).alias("best"),
                        (so_far["replaced"] + F.when(same, 0).otherwise(1)).alias("replaced"))

    def judge(end: Column) -> Column:
        leak = (end["best"] >= LEAST_SCORE) | (end["replaced"] <= replaceable(F.size(item)))
        return F.struct(leak.alias("leak"), end["best"].alias("score"))

    return F.aggregate(equal, zero, extend, judge)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """One row per text and benchmark item found in it.

    Columns: both ids, ``score`` (of the best stretch), ``item_words`` and ``first_word``, the
    place in the text where the item's first word lies or would lie. Null and empty texts
    hold nothing and are found nowhere. An item of one common word is found in every text with it.
    Repeated rows of one id give one row; rows with a null id count as one text. Other columns
    are ignored, and an empty table on either side gives an empty result.
    """
    items = benchmark.select(F.col(quoted(item_column)).alias("item"),
                             word_list(F.col(quoted(item_text_column))).alias("words"))
    seeds, masks = item_seeds(items)
    seeds = (seeds.groupBy("seed", "item", F.col("at").alias("item_at"))
             .agg(F.first("words").alias("item_list")))
    texts = docs.select(F.col(quoted(id_column)).alias("id"),
                        word_list(F.col(quoted(text_column))).alias("words"))
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    pieces = in_pieces(texts, masks, longest)
    start = F.col("at") - F.col("item_at")
    found = (with_seeds(pieces, masks, F.sequence("first", "last"))
             .join(sent_if_small(seeds, MAX_SENT_SEEDS), "seed")
             .select("id", "item", F.size("item_list").alias("item_words"),
                     (F.col("skipped") + start).alias("first_word"),
                     overlap(F.col("words"), start, F.col("item_list")).alias("found")))
    best = F.max(F.struct("found", (-F.col("first_word")).alias("place"), "item_words"))
    # The condition stands after the aggregation: as a condition of the join it would take the
    # join out of generated code, which copies a text's words for every place in it.
    return (found.groupBy("id", "item").agg(best.alias("best")).where("best.found.leak")
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column),
                    F.col("best.found.score").cast("bigint").alias("score"),
                    F.col("best.item_words").cast("bigint").alias("item_words"),
                    (-F.col("best.place")).cast("bigint").alias("first_word")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns as they are.

    Rows with a null id can't be told apart and stay.
    """
    leaks = find_leaks(docs, benchmark, id_column, text_column).select(quoted(id_column)).distinct()
    return docs.join(leaks, id_column, "left_anti").select(*map(quoted, docs.columns))


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark"))
