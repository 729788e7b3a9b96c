"""Circles of people who can all reach each other along who follows whom.

    python -m tessera.jobs.friend_circles --input FOLLOW_LISTS --output OUT

Input lines hold ``SRC:DST`` tokens; ``OUT/circles`` holds ``id,circle,size`` lines.
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators.circles import circles
from tessera.operators.graph import edges_from_tokens
from tessera.sources.files import read_lines
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "friend-circles")
    found = circles(edges_from_tokens(read_lines(spark, args.input)))
    write_csv(found, out(args, "circles"), mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
