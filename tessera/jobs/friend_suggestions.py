"""People each person may know: those whom most of their friends list.

    python -m tessera.jobs.friend_suggestions --input FRIEND_LISTS --output OUT

Input lines hold ``SRC:DST`` tokens; ``OUT/suggestions`` holds ``id,rank,suggested,n`` lines.
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators.graph import edges_from_tokens
from tessera.operators.influence import suggest_links
from tessera.sources.files import read_lines
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "friend-suggestions")
    suggested = suggest_links(edges_from_tokens(read_lines(spark, args.input)))
    write_csv(suggested, out(args, "suggestions"), mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
