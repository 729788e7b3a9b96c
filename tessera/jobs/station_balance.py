"""Bikes leaving and reaching each terminal per hour, with the running change in stock.

    python -m tessera.jobs.station_balance --input TRIPS --output OUT

``TRIPS`` is a Parquet table of trips; ``OUT/balance`` is a Parquet table.
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators.bikes import station_balance


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "station-balance")
    balance = station_balance(spark.read.parquet(args.input))
    balance.write.mode(write_mode(args)).parquet(out(args, "balance"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
