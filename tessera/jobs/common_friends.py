"""Common friends: for every pair of people, the friends both list.

    python -m tessera.jobs.common_friends --input FRIEND_LISTS --output OUT

Input lines hold ``SRC:DST`` tokens; output lines are ``a,b<TAB>c1 c2 ...``.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators import graph as G
from tessera.sources.files import read_lines


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "common-friends")
    edges = G.edges_from_tokens(read_lines(spark, args.input))
    pairs = G.common_neighbours(edges)
    lines = pairs.select(F.concat(F.col("a").cast("string"), F.lit(","), F.col("b").cast("string"),
                                  F.lit("\t"), F.array_join(F.col("common").cast("array<string>"),
                                                            " ")).alias("value"))
    lines.write.mode(write_mode(args)).text(out(args, "common_friends"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
