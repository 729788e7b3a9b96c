"""Running per-text and per-group Python work over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256


def quoted(name: str) -> str:
    """A column name as an identifier that may hold dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sent_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df``, marked for sending to all tasks if it has at most ``most_rows`` rows.

    Larger ones are joined by a shuffle instead; the result is the same.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def map_texts(df: DataFrame, column: str, build: Callable[[], Callable[[bytes], tuple]],
              fields: str, keep: Sequence[str] = ()) -> DataFrame:
    """One output row per input row: the ``keep`` columns and what the function makes of a text.

    ``build`` runs once per task and returns the function of one text's UTF-8 bytes (a null
    text is given as empty). ``fields`` names its results as DDL; a kept column of the same
    name gives way to the new one.
    """
    added = StructType.fromDDL(fields)
    new_names = {f.name.lower() for f in added}
    kept = [c for c in keep if c.lower() not in new_names]
    source = df.select(*[F.col(quoted(c)) for c in kept],
                       F.col(quoted(column)).cast("binary").alias("_text"))
    types = [f.type for f in to_arrow_schema(added)]
    names = [*kept, *added.names]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = build()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = [function(text or b"") for text in part.column(len(kept)).to_pylist()]
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], names)

    schema = StructType([*source.schema.fields[:len(kept)], *added.fields])
    return source.mapInArrow(run, schema)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The runs of rows that agree in the first ``keys`` columns, as tables, in order.

    The rows must arrive sorted by these columns; only the current run is held.
    """
    held: list[pa.RecordBatch] = []
    current: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        heads = list(zip(*[batch.column(i).to_pylist() for i in range(keys)]))
        start = 0
        for at, head in enumerate(heads):
            if head != current:
                if at > start:
                    held.append(batch.slice(start, at - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], at, head
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
