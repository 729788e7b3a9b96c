"""Video catalogue jobs: valid records per category, and mean rating per video.

    python -m tessera.jobs.videos categories --input VIDEO_LINES --output OUT
    python -m tessera.jobs.videos ratings --input VIDEO_LINES --output OUT

Records are tab-separated lines; records with 5 fields or fewer are dropped, and
ratings that are not numbers are ignored. Output lines are tab-separated.
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, session, write_mode
from tessera.plans.videos import category_counts, mean_ratings
from tessera.sources.files import read_lines
from tessera.sources.sinks import write_text


def main(argv: list[str] | None = None) -> int:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("report", choices=["categories", "ratings"])
    args = p.parse_args(argv)
    spark = session(args, f"video-{args.report}")
    lines = read_lines(spark, args.input)
    result = category_counts(lines) if args.report == "categories" else mean_ratings(lines)
    write_text(result, out(args, args.report), "tsv", mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
