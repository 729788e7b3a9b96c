"""Word statistics over text lines: totals, long words, numeric tokens, first tokens, counts.

    python -m tessera.jobs.word_statistics --input TEXT --output OUT

Tokens are the non-empty pieces of each line split at single spaces. Long words
(wholly letters, 5 or more) and numeric tokens are written with repeats kept and
their first rows shown; word counts are written as ``(word,n)`` lines.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators import relational as R
from tessera.operators import text as X
from tessera.sources.sinks import write_text


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "word-statistics")
    lines = spark.read.text(args.input).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    tokens = X.tokenize(lines, "line", ["file_name", "line_no"]).persist()
    totals = tokens.agg(F.count(F.lit(1)).alias("tokens"),
                        F.count_distinct("word").alias("distinct_tokens")).collect()[0]
    print(f"tokens: {totals['tokens']}, distinct: {totals['distinct_tokens']}")
    long_words = tokens.where(T.is_alpha_word("word", 5)).select("word")
    numeric = tokens.where(T.is_digit_token("word")).select("word")
    write_text(long_words, out(args, "long_words"), mode=write_mode(args))
    write_text(numeric, out(args, "numeric_tokens"), mode=write_mode(args))
    long_words.show(20, truncate=False)
    numeric.show(20, truncate=False)
    order = [F.col("file_name").asc(), F.col("line_no").asc(), F.col("pos").asc()]
    R.top_k(tokens, 10, order).select("rank", "word").show(truncate=False)
    write_text(X.word_count(tokens), out(args, "word_counts"), "tuple", mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
