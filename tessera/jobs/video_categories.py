"""Valid video records per category, written as ``category<TAB>count`` lines.

    python -m tessera.jobs.video_categories --input VIDEO_LINES --output OUT
"""

from __future__ import annotations

import sys

from tessera.jobs import videos


def main(argv: list[str] | None = None) -> int:
    return videos.main(["categories", *(argv if argv is not None else sys.argv[1:])])


if __name__ == "__main__":
    sys.exit(main())
