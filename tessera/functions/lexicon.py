"""Lexicon sentiment: label text by substring matches against positive and negative terms.

A term matches anywhere in the text, inside words too (``lovely`` holds ``love``), and
positive wins over negative. The terms stand in the query plan as array literals, in batch
and in streaming queries alike, so labelling needs no join and no shuffle. A lexicon is a
list of words that people keep; it doesn't grow with the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"


def label_from_terms(text: Column, positive_terms: list[str],
                     negative_terms: list[str]) -> Column:
    """``positive`` if any positive term is a substring, else ``negative``, else ``neutral``."""

    def any_term(terms: list[str]) -> Column:
        if not terms:
            return F.lit(False)
        return F.exists(F.lit(sorted(set(terms))), lambda t: F.instr(text, t) > 0)

    return (F.when(any_term(positive_terms), F.lit(POSITIVE))
            .when(any_term(negative_terms), F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def collect_terms(lexicon: DataFrame) -> tuple[list[str], list[str]]:
    """The lexicon's positive and negative terms; null and empty ones match nothing."""
    rows = (lexicon.where(F.col("term").isNotNull() & (F.col("term") != ""))
            .select("term", "polarity").distinct().collect())
    return ([r["term"] for r in rows if r["polarity"] == POSITIVE],
            [r["term"] for r in rows if r["polarity"] == NEGATIVE])


def label_by_lexicon(df: DataFrame, text_col: str, lexicon: DataFrame,
                     out_col: str = "label") -> DataFrame:
    """Add ``out_col`` with the lexicon label of ``text_col``; rows keep their identity."""
    return df.withColumn(out_col, label_from_terms(F.col(text_col), *collect_terms(lexicon)))
