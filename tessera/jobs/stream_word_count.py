"""Per-batch word counts of text files arriving in a watched folder (not running totals).

    python -m tessera.jobs.stream_word_count --input WATCHED --output OUT --checkpoint CKPT

Reads files already present as well as new ones, one file per batch by default,
shows the first 10 counts of each batch and writes each batch to ``OUT/batch_id=N``.
The checkpoint makes a restart neither skip nor repeat a file.
"""

from __future__ import annotations

import sys

from tessera.jobs.streams import stream_parser
from tessera.session import build_session
from tessera.streaming import files as SF


def main(argv: list[str] | None = None) -> int:
    args = stream_parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = build_session("stream-word-count", args.master)
    stream = SF.watch_text_files(spark, args.input, args.files_per_batch)
    query = SF.run_per_batch(stream, SF.batch_word_counts, args.output, args.checkpoint,
                             args.once, args.interval, show_rows=10, fmt=args.format)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
