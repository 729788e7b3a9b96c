"""Shared arguments of the streaming jobs."""

from __future__ import annotations

import argparse


def stream_parser(description: str) -> argparse.ArgumentParser:
    """Arguments shared by the streaming jobs."""
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--input", required=True, help="watched folder")
    p.add_argument("--output", required=True, help="output folder")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    p.add_argument("--files-per-batch", type=int, default=1)
    p.add_argument("--once", action="store_true",
                   help="process what is there, then stop (otherwise run on an interval)")
    p.add_argument("--format", choices=["parquet", "text"], default="parquet",
                   help="how per-batch results are written; text has tab-separated lines")
    p.add_argument("--interval", default="10 seconds")
    p.add_argument("--master", default=None)
    return p
