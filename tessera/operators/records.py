"""Delimited and CSV records: fields picked by position from raw text, with validity rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.csv import csv_fields

# A rating is numeric when it wholly matches this (``5``, ``4.``, ``-1``, ``.5``).
NUMERIC_RATING = r"\A(-?[0-9]+(\.[0-9]*)?|-?\.[0-9]+)\z"


def fields(col: Column | str, sep: str = "\t") -> Column:
    """Every piece of the line split at ``sep`` (no quoting, trimming or conversion)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, _escape(sep), -1)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def pick_fields(lines: DataFrame, sep: str, positions: dict[str, int],
                col: str = "line", count_col: str | None = None) -> DataFrame:
    """Columns named by ``positions`` from each line; a field past the end is null."""
    parts = fields(col, sep)
    picked = [F.get(parts, idx).alias(name) for name, idx in positions.items()]
    if count_col:
        picked.append(F.size(parts).cast("int").alias(count_col))
    return lines.select(*picked)


def valid_records(lines: DataFrame, sep: str = "\t", min_fields: int = 6,
                  col: str = "line") -> DataFrame:
    """Lines with at least ``min_fields`` fields, as an array column ``f``."""
    return lines.select(fields(col, sep).alias("f")).where(F.size("f") >= min_fields)


def numeric_or_null(col: Column, pattern: str = NUMERIC_RATING) -> Column:
    """The field as a double when it wholly matches ``pattern``, else null."""
    return F.when(col.rlike(pattern), col.cast("double"))


def parse_csv_records(records: DataFrame, columns: Sequence[str],
                      record: str = "record") -> DataFrame:
    """CSV records as rows of string columns; malformed ones are dropped whole.

    A record is malformed when its number of fields isn't that of ``columns``, also if it is
    empty. Which records these are doesn't depend on the columns that a later query reads.
    """
    # A generated column is computed once for the filter and for all columns taken from it.
    parsed = records.select(F.explode_outer(F.array(csv_fields(F.col(record)))).alias("fields"))
    whole = parsed.where(F.size("fields") == len(columns))
    return whole.select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])
