"""What the lists of two blocks of people have in common, worked out within one task.

These functions travel with the job, so executors need not have the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries found at once; one person's may be more, up to the entries of a block.
ENTRIES_AT_ONCE = 1_000_000

# Where the people of a row stand in a meeting of two blocks.
BOTH, FIRST, SECOND = 0, 1, 2


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of rows that agree in the first column; only the current run is held."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _ranked(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's place among the distinct values in ascending order, and these values."""
    encoded = values.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    return rank[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def _shared(meeting: pa.Table) -> Iterator[list[pa.Array]]:
    """Columns a, b and common of every two people of the meeting blocks, a part at a time."""
    lists = meeting.column(3).combine_chunks()
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    person, people = _ranked(meeting.column(2).combine_chunks())
    entry, entries = _ranked(lists.flatten())
    side = meeting.column(1).to_numpy()[owner]
    person = person[owner]

    # The second block by entry: who lists entry e stands at [start[e], start[e] + listers[e]).
    second = side != FIRST
    listers = np.bincount(entry[second], minlength=len(entries))
    start = np.cumsum(listers) - listers
    listed_by = person[second][np.argsort(entry[second], kind="stable")]

    # The first block by person, without entries that nobody in the second one lists.
    first = np.flatnonzero((side != SECOND) & (listers[entry] > 0))
    first = first[np.argsort(person[first], kind="stable")]
    left, shared = person[first], entry[first]
    found = np.cumsum(listers[shared])
    ends = np.flatnonzero(np.diff(left, append=-1)) + 1  # where each person's entries end

    # A find is one number: its first person, counted from the part's first, second person and entry.
    entry_bits, person_bits = len(entries).bit_length(), len(people).bit_length()
    most_people = 1 << (63 - entry_bits - person_bits)
    at = 0
    while at < len(left):
        before = found[at - 1] if at else 0
        full = np.searchsorted(found[ends - 1], before + ENTRIES_AT_ONCE, "right") - 1
        stop = ends[max(full, np.searchsorted(ends, at, "right"))]
        stop = min(stop, np.searchsorted(left, left[at] + most_people))
        part = shared[at:stop]
        n = listers[part]
        place = np.arange(n.sum()) + np.repeat(start[part] - (np.cumsum(n) - n), n)
        a, b = np.repeat(left[at:stop], n), listed_by[place]
        finds = ((((a - left[at]) << person_bits) | b) << entry_bits) | np.repeat(part, n)
        finds = np.sort(finds[(a < b) | (side[first[at]] != BOTH)])
        pairs = finds >> entry_bits
        heads = np.flatnonzero(np.diff(pairs, prepend=-1))
        a = (pairs[heads] >> person_bits) + left[at]
        b = pairs[heads] & ((1 << person_bits) - 1)
        common = entries.take(pa.array(finds & ((1 << entry_bits) - 1)))
        offsets = pa.array(np.append(heads, len(finds)), pa.int32())
        yield [people.take(pa.array(np.minimum(a, b))), people.take(pa.array(np.maximum(a, b))),
               pa.ListArray.from_arrays(offsets, common)]
        at = stop


def shared_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(a, b, common)`` for every two people of two blocks whose lists share an entry.

    Rows are ``(meeting, side, id, list)`` sorted by meeting. In a meeting, everyone of the
    ``FIRST`` side is compared with everyone of the ``SECOND``, and those on ``BOTH`` with each other.
    """
    for meeting in _meetings(batches):
        for columns in _shared(meeting):
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "common"])
