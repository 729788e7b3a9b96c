"""The guarded cleaning expression equals the plain ordered chain of deletion rules.

Inputs are random strings made up for the test from fragments that trigger the rules.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import text as T

FRAGMENTS = ["http", "https://", "ftp://", "www", "www.", ".", "://", "@", "@@", "a", "Z", "0",
             "9", "\\x", "\\xf0", "\\x9f", "b'", "b'RT", "'", '"', "b\"", "quot", "amp", "&",
             "\\n", "#", "#Tag", "_", "-", " ", "  ", "\t", "\n", "\x0b", "\f", "\r", "é", "x",
             "t.co/", "/", "?", ":"]


def plain_chain(col):
    c = F.col(col)
    for kind, pattern, _needle in T.CLEANING_STEPS:
        c = T.cleaning_step(c, kind, pattern)
    return F.lower(c)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
                min_size=300, max_size=300))
def test_guarded_equals_plain(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    rows = df.select(T.clean_post("line").alias("a"), plain_chain("line").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
