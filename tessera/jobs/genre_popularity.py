"""Genre popularity: pooled, truncated share of positive posts per genre, and the best genre.

    python -m tessera.jobs.genre_popularity --input FILM_FILES --lexicon LEXICON --output OUT
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, session, write_mode
from tessera.jobs.film_sentiment import film_reports
from tessera.operators import posts as P
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0], ("input", "lexicon")).parse_args(argv)
    spark = session(args, "genre-popularity")
    _, films = film_reports(spark, args.input, args.lexicon)
    popularity = P.genre_popularity(films).persist()
    write_csv(popularity, out(args, "genre_popularity"), header=True, mode=write_mode(args))
    for row in popularity.where("is_top").collect():
        print(f"most popular genre: {row['genre']} ({row['pct']}% positive)")
    return 0


if __name__ == "__main__":
    sys.exit(main())
