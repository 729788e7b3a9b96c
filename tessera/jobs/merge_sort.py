"""All trip durations in ascending order, repeats kept, written as one file.

    python -m tessera.jobs.merge_sort --input TRIPS --output OUT
"""

from __future__ import annotations

import sys

from tessera.jobs import sorts


def main(argv: list[str] | None = None) -> int:
    return sorts.main(["total", *(argv if argv is not None else sys.argv[1:])])


if __name__ == "__main__":
    sys.exit(main())
