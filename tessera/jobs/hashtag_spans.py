"""The most used hashtags of any span of days, from stored daily summaries.

    python -m tessera.jobs.hashtag_spans --input POSTS --output OUT
    python -m tessera.jobs.hashtag_spans --summaries OUT/daily --first 2019-03-01 --last 2019-03-20

The first form stores one summary per day in ``OUT/daily``; ``POSTS`` is a Parquet table with
``file_name``, ``line`` and ``created_at``. The second answers from the summaries alone.
"""

from __future__ import annotations

import argparse
import sys

from tessera.session import build_session
from tessera.operators.tag_summaries import daily_summaries, top_tags_between


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--input", help="posts to summarise")
    p.add_argument("--output", help="output folder of the summaries")
    p.add_argument("--overwrite", action="store_true", help="replace earlier summaries")
    p.add_argument("--summaries", help="stored summaries to answer from")
    p.add_argument("--first", help="first day, as yyyy-MM-dd")
    p.add_argument("--last", help="last day, included")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session("hashtag-spans", args.master)
    if args.input and args.output:
        daily = daily_summaries(spark.read.parquet(args.input))
        daily.repartition("day").write.mode("overwrite" if args.overwrite else "errorifexists").partitionBy(
            "day").parquet(f"{args.output.rstrip('/')}/daily")
    elif args.summaries and args.first and args.last:
        for row in top_tags_between(spark.read.parquet(args.summaries), args.first, args.last).collect():
            print(row["rank"], row["tag"], row["n"])
    else:
        p.error("give --input and --output, or --summaries, --first and --last")
    return 0


if __name__ == "__main__":
    sys.exit(main())
