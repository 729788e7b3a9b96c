"""Per-film sentiment: label each distinct cleaned post, count labels, give a verdict.

    python -m tessera.jobs.film_sentiment --input FILM_FILES --lexicon LEXICON --output OUT

Writes each film's posts into positive, negative and neutral outputs, the per-film
counts as CSV with a header, and the verdict report.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.jobs.posts_common import film_lines, lexicon
from tessera.operators import posts as P
from tessera.sources.sinks import write_csv, write_partitioned, write_text


def film_reports(spark, folder: str, lexicon_path: str):
    """(labelled distinct posts, per-film report) from film files and a lexicon."""
    lines = film_lines(spark, folder)
    cleaned = P.with_cleaned(lines, "line", "cleaned").select("file_name", "cleaned")
    labelled = P.label_posts(cleaned, lexicon(spark, lexicon_path)).persist()
    return labelled, P.film_report(P.sentiment_counts(labelled))


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0], ("input", "lexicon")).parse_args(argv)
    spark = session(args, "film-sentiment")
    labelled, report = film_reports(spark, args.input, args.lexicon)
    write_partitioned(labelled.select("file_name", "label", "cleaned"), out(args, "posts"),
                      ["file_name", "label"], "text", mode=write_mode(args))
    report = report.persist()
    write_csv(report.drop("verdict"), out(args, "counts"), header=True, mode=write_mode(args))
    verdicts = report.select(F.format_string(
        "%s (%s): %d positive, %d negative, %d neutral of %d: %s", "title", "genre",
        "positive", "negative", "neutral", "total", "verdict").alias("line"))
    write_text(verdicts, out(args, "verdicts"), mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
