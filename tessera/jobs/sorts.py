"""Sort jobs over trip durations.

    python -m tessera.jobs.sorts secondary --input TRIPS --output OUT
    python -m tessera.jobs.sorts total --input TRIPS --output OUT

``TRIPS`` is a Parquet table or a headered CSV (``.csv``). ``secondary`` writes the
durations grouped by start terminal, sorted within each group, as files that continue each
other; a busy terminal may fill several. ``total`` writes every duration in ascending order as
one file.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.sources.files import read_csv
from tessera.sources.sinks import write_sorted_values


def main(argv: list[str] | None = None) -> int:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("kind", choices=["secondary", "total"])
    args = p.parse_args(argv)
    spark = session(args, f"sort-{args.kind}")
    trips = (read_csv(spark, args.input) if args.input.endswith(".csv")
             else spark.read.parquet(args.input))
    trips = trips.select(F.col("start_terminal").cast("bigint"),
                         F.col("duration_sec").cast("bigint"))
    if args.kind == "secondary":
        grouped = trips.orderBy("start_terminal", "duration_sec")
        grouped.write.mode(write_mode(args)).csv(out(args, "by_terminal"))
    else:
        write_sorted_values(trips, "duration_sec", out(args, "sorted"), mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
