"""Word counts within each 5-second batch of lines that a text server sends.

    python -m tessera.jobs.socket_word_count --host HOST --port PORT --output OUT --checkpoint CKPT
    python -m tessera.jobs.socket_word_count --feed FOLDER --once --output OUT --checkpoint CKPT

Connects to the server as a client, shows the first 10 counts of each batch and writes all of them
to ``OUT``; ``tessera.streaming.intervals.read_interval_counts`` reads them. ``--feed`` takes the
lines from a watched folder of Parquet files with ``received_at`` and ``line`` instead, which can
be read again after a failure.
"""

from __future__ import annotations

import argparse
import sys

from tessera.session import build_session
from tessera.streaming import intervals


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--host")
    p.add_argument("--port", type=int)
    p.add_argument("--feed", help="watched folder that takes the socket's place")
    p.add_argument("--once", action="store_true", help="stop when the folder has been read")
    p.add_argument("--output", required=True, help="output folder")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    p.add_argument("--seconds", type=int, default=5, help="length of a batch")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    if not args.feed and not (args.host and args.port):
        p.error("give --host and --port, or --feed")
    spark = build_session("socket-word-count", args.master)
    feed = (intervals.stored_feed(spark, args.feed) if args.feed
            else intervals.socket_feed(spark, args.host, args.port))
    query = intervals.count_words_by_interval(
        feed, args.output, args.checkpoint, args.seconds, until_drained=args.once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
