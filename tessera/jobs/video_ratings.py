"""Mean numeric rating per video, written as ``video_id<TAB>mean`` lines.

    python -m tessera.jobs.video_ratings --input VIDEO_LINES --output OUT
"""

from __future__ import annotations

import sys

from tessera.jobs import videos


def main(argv: list[str] | None = None) -> int:
    return videos.main(["ratings", *(argv if argv is not None else sys.argv[1:])])


if __name__ == "__main__":
    sys.exit(main())
