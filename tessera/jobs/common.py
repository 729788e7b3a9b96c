"""Shared plumbing for the command-line jobs: arguments, session, output paths."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tessera.session import build_session


def parser(description: str, inputs: Sequence[str] = ("input",)) -> argparse.ArgumentParser:
    """Arguments shared by the batch jobs: inputs, output, master, overwrite."""
    p = argparse.ArgumentParser(description=description)
    for name in inputs:
        p.add_argument(f"--{name}", required=True, help=f"{name} location")
    p.add_argument("--output", required=True, help="output folder")
    p.add_argument("--master", default=None, help="Spark master (cluster default if unset)")
    p.add_argument("--overwrite", action="store_true",
                   help="replace outputs of an earlier run (otherwise an existing output fails)")
    return p


def write_mode(args: argparse.Namespace) -> str:
    """``overwrite`` when asked for, else ``errorifexists``."""
    return "overwrite" if args.overwrite else "errorifexists"


def session(args: argparse.Namespace, app: str) -> SparkSession:
    """The job's Spark session."""
    return build_session(app, args.master)


def out(args: argparse.Namespace, name: str) -> str:
    """Path of the named output inside the output folder."""
    return f"{args.output.rstrip('/')}/{name}"


def save_model(model, path: str, args: argparse.Namespace) -> None:
    """Save a fitted model, replacing an earlier one only with ``--overwrite``."""
    writer = model.write()
    if args.overwrite:
        writer = writer.overwrite()
    writer.save(path)
