"""Per batch, lower-cased words grouped by length and joined into one string per length.

    python -m tessera.jobs.stream_words_by_length --input WATCHED --output OUT --checkpoint CKPT

One file per batch by default; each batch's rows go to ``OUT/batch_id=N``, replaced
if the batch is replayed; the first 10 rows of each batch are shown.
"""

from __future__ import annotations

import sys

from tessera.jobs.streams import stream_parser
from tessera.session import build_session
from tessera.streaming import files as SF


def main(argv: list[str] | None = None) -> int:
    args = stream_parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = build_session("stream-words-by-length", args.master)
    stream = SF.watch_text_files(spark, args.input, args.files_per_batch)
    query = SF.run_per_batch(stream, SF.batch_words_by_length, args.output, args.checkpoint,
                             args.once, args.interval, show_rows=10, fmt=args.format)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
