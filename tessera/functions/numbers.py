"""Column functions for numbers as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal_string(col: Column) -> Column:
    """A double in plain decimal notation with the fewest digits that read back to it.

    Keeps at least one digit after the point (``41.0``). Spark renders doubles below
    1e-3 or from 1e7 up in scientific notation; those are rewritten through a decimal
    of the same digits.
    """
    as_text = col.cast("string")
    as_decimal = col.try_cast("decimal(38,18)").cast("string")
    stripped = F.regexp_replace(as_decimal, r"0+\z", "")
    plain = F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)
    scientific = as_text.contains("E") & as_decimal.isNotNull()
    return F.when(col.isNull(), F.lit(None).cast("string")).when(scientific, plain).otherwise(
        as_text)
