"""Trip durations grouped by start terminal, sorted within each group.

    python -m tessera.jobs.secondary_sort --input TRIPS --output OUT
"""

from __future__ import annotations

import sys

from tessera.jobs import sorts


def main(argv: list[str] | None = None) -> int:
    return sorts.main(["secondary", *(argv if argv is not None else sys.argv[1:])])


if __name__ == "__main__":
    sys.exit(main())
