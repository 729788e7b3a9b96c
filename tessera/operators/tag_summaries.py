"""Hashtag counts for any span of days, from small daily summaries.

A day's summary holds the exact counts of its ``SUMMARY_TAGS`` most used tags, so it stays small
however many rare tags occur. A tag left out has at most that day's occurrences divided by
``SUMMARY_TAGS``. Summaries are added up for a span, so no count is off by more than the same
share (a thousandth) of the span's occurrences, and never too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.posts import cleaned_posts, hashtag_counts, only_suffix
from tessera.operators.relational import top_k_per_group

SUMMARY_TAGS = 1_000


def daily_summaries(posts: DataFrame, size: int = SUMMARY_TAGS) -> DataFrame:
    """``(day, tag, n)`` of the ``size`` most used tags of each day.

    A film's repeated line counts once, on the day when it first appeared.
    """
    tagged = only_suffix(posts).where(F.col("line").contains("#"))
    first = tagged.groupBy("file_name", "line").agg(F.min("created_at").alias("first_at"))
    dated = cleaned_posts(first).withColumn("day", F.col("first_at").cast("date"))
    most = [F.col("n").desc(), F.col("tag").asc()]
    return top_k_per_group(hashtag_counts(dated, ("day",)), ["day"], size, most).select("day", "tag", "n")


def top_tags_by(summaries: DataFrame, span: Column, name: str, k: int = 10) -> DataFrame:
    """``(name, rank, tag, n)``: the ``k`` most used tags of each span of days."""
    counts = summaries.groupBy(span.alias(name), "tag").agg(F.sum("n").alias("n"))
    ranked = top_k_per_group(counts, [name], k, [F.col("n").desc(), F.col("tag").asc()])
    return ranked.select(name, "rank", "tag", "n")


def top_tags_between(summaries: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """``(rank, tag, n)`` from the day ``first`` to the day ``last``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return top_tags_by(days, F.lit(1), "span", k).drop("span").orderBy("rank")
