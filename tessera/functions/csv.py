"""Column functions for CSV text held in string columns, one record per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted value, in which two quotes stand for one, or a plain one. The quantifiers never give
# back what they took, so long values need neither deep recursion nor repeated tries.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf',({_QUOTED}|[^",]*+)'
_WELL_FORMED = rf'\A(?:,(?:{_QUOTED}|[^",]*+))*+\z'
_RECORD = rf'\n((?:[^"\n]++|{_QUOTED}|")*+)'


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, split at the commas outside double quotes.

    A quoted value loses its quotes, and two quotes inside it stand for one; commas and line
    feeds in it are text. A plain empty field is null, a quoted one an empty string. Nothing is
    trimmed, and a backslash is an ordinary character. The result is null for a null record and
    for one whose quotes don't enclose whole values.
    """
    after_comma = F.concat(F.lit(","), record)
    plain = F.transform(F.split(record, ",", -1), lambda v: F.nullif(v, F.lit("")))
    quoted = F.transform(F.regexp_extract_all(after_comma, F.lit(_FIELD), F.lit(1)), _unquoted)
    return (F.when(~F.contains(record, F.lit('"')), plain)
            .when(after_comma.rlike(_WELL_FORMED), quoted))


def _unquoted(value: Column) -> Column:
    inner = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
    return F.when(F.startswith(value, F.lit('"')), inner).otherwise(F.nullif(value, F.lit("")))


def csv_records(text: Column) -> Column:
    """The records of a whole CSV file, split at the line feeds outside double quotes.

    A line feed that ends the file begins no further record.
    """
    whole = F.regexp_replace(text, r"\n\z", "")
    return F.regexp_extract_all(F.concat(F.lit("\n"), whole), F.lit(_RECORD), F.lit(1))
