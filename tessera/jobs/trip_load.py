"""Load raw CSV exports of trips into one typed table, bad records kept apart.

    python -m tessera.jobs.trip_load --trips CSV_FOLDER --stations CSV_FOLDER --output OUT

``OUT/trips`` is a Parquet table with one row per trip, the last record standing; ``OUT/bad_records``
names the file, number and fault of every record left out. Both are built from all exports in the
folders, so loading the same files again with ``--overwrite`` leaves them as they were.
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators.trip_exports import bad_trip_records, load_trips
from tessera.sources.files import read_csv_records


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0], ("trips", "stations")).parse_args(argv)
    spark = session(args, "trip-load")
    records = read_csv_records(spark, args.trips)
    trips = load_trips(records, read_csv_records(spark, args.stations))
    trips.write.mode(write_mode(args)).parquet(out(args, "trips"))
    bad_trip_records(records).write.mode(write_mode(args)).parquet(out(args, "bad_records"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
