"""Keep post statistics current while collected posts stream in.

    python -m tessera.jobs.stream_post_counts sentiment --input WATCHED --lexicon LEXICON \
        --output OUT --checkpoint CKPT [--once]
    python -m tessera.jobs.stream_post_counts hashtags --input WATCHED --output OUT \
        --checkpoint CKPT [--once]

Input files are Parquet post rows. After every batch the complete per-film sentiment
counts (or hashtag counts) are written to ``OUT/batch_id=N``; the latest folder is the
current table. Re-delivered rows count once, late rows still count, and the checkpoint
makes a restart count nothing twice.
"""

from __future__ import annotations

import sys

from tessera.jobs.posts_common import lexicon
from tessera.jobs.streams import stream_parser
from tessera.session import build_session
from tessera.streaming import posts as SP


def main(argv: list[str] | None = None) -> int:
    p = stream_parser(__doc__.splitlines()[0])
    p.add_argument("kind", choices=["sentiment", "hashtags"])
    p.add_argument("--lexicon", default=None, help="lexicon (Parquet or headered CSV)")
    args = p.parse_args(argv)
    spark = build_session(f"stream-post-{args.kind}", args.master)
    if args.kind == "sentiment":
        if not args.lexicon:
            p.error("--lexicon is required for sentiment counts")
        query = SP.run_film_sentiment_counts(spark, args.input, lexicon(spark, args.lexicon),
                                             args.output, args.checkpoint,
                                             args.files_per_batch, args.once, args.interval)
    else:
        query = SP.run_hashtag_counts(spark, args.input, args.output, args.checkpoint,
                                      args.files_per_batch, args.once, args.interval)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
