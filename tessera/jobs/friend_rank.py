"""Who is best connected: a link-based score of every person.

    python -m tessera.jobs.friend_rank --input FRIEND_LISTS --output OUT

Input lines hold ``SRC:DST`` tokens; ``OUT/scores`` holds ``id,score`` lines, best first.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators.graph import edges_from_tokens
from tessera.operators.influence import link_scores
from tessera.sources.files import read_lines
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "friend-rank")
    scores = link_scores(edges_from_tokens(read_lines(spark, args.input)))
    write_csv(scores.orderBy(F.col("score").desc(), F.col("id").asc()), out(args, "scores"),
              mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
