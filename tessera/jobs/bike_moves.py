"""Where bikes were moved between trips: left at one terminal, next taken from another.

    python -m tessera.jobs.bike_moves --input TRIPS --output OUT

``TRIPS`` is the trip table that ``trip_load`` writes; ``OUT/moves`` is a Parquet table.
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators.trip_exports import bike_moves


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "bike-moves")
    moves = bike_moves(spark.read.parquet(args.input))
    moves.write.mode(write_mode(args)).parquet(out(args, "moves"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
