"""Post cleaning: read per-film files, de-duplicate lines within each film, clean, extract tags.

    python -m tessera.jobs.post_cleaning --input FILM_FILES --output OUT

Only ``.txt`` files are read. Writes each film's cleaned lines and each film's
hashtags to their own outputs (``file_name=<film>/``). Outputs of an earlier run of
this job are always replaced, so a rerun after new files arrive gives fresh results.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session
from tessera.jobs.posts_common import film_lines
from tessera.operators import posts as P
from tessera.sources.sinks import write_partitioned


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "post-cleaning")
    runs = P.cleaning_run(film_lines(spark, args.input)).persist()
    write_partitioned(runs.select("file_name", "cleaned"), out(args, "cleaned"), ["file_name"],
                      "text", mode="overwrite")
    tags = runs.select("file_name", F.explode("tags").alias("tag"))
    write_partitioned(tags, out(args, "hashtags"), ["file_name"], "text", mode="overwrite")
    return 0


if __name__ == "__main__":
    sys.exit(main())
