"""Hashtag trends: merge the films' tags, count them, report the top tag and the top five.

    python -m tessera.jobs.hashtag_trends --input FILM_FILES --output OUT

Writes all tag counts as one file, highest count first.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.jobs.posts_common import film_lines
from tessera.operators import posts as P
from tessera.sources.sinks import write_single


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "hashtag-trends")
    lines = film_lines(spark, args.input).where(F.col("line").contains("#"))
    counts = P.hashtag_counts(P.cleaned_posts(P.distinct_lines(lines))).persist()
    write_single(counts.select("tag", "n"), out(args, "tag_counts"),
                 [F.col("n").desc(), F.col("tag").asc()], "tuple", mode=write_mode(args))
    top = P.top_tags(counts, 5).collect()
    if top:
        print(f"trending tag: {top[0]['tag']} ({top[0]['n']})")
    print("top five: " + ", ".join(f"{r['tag']} ({r['n']})" for r in top))
    return 0


if __name__ == "__main__":
    sys.exit(main())
