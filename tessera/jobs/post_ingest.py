"""Stream collected posts into a per-film table; quarantine lines that are not post literals.

    python -m tessera.jobs.post_ingest --input WATCHED --output STORED --checkpoint CKPT \
        [--quarantine QUARANTINE]

Input files are Parquet post rows. Valid rows are stored once per
``(post_id, file_name)``, partitioned by ``file_name``; invalid rows are appended to
the quarantine folder (``STORED_quarantine`` beside the table by default).
"""

from __future__ import annotations

import sys

from tessera.jobs.streams import stream_parser
from tessera.session import build_session
from tessera.streaming import posts as SP


def main(argv: list[str] | None = None) -> int:
    p = stream_parser(__doc__.splitlines()[0])
    p.add_argument("--quarantine", default=None)
    args = p.parse_args(argv)
    spark = build_session("post-ingest", args.master)
    quarantine = args.quarantine or f"{args.output.rstrip('/')}_quarantine"
    queries = SP.run_ingest(spark, args.input, args.output, quarantine, args.checkpoint,
                            args.files_per_batch, args.once, args.interval)
    for q in queries:
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
