"""Packing documents into fixed-size token sequences without changing their order.

The documents of a partition form one stream of token ids. A dynamic program chooses where
to cut it into windows: each cut costs nothing at a document's end, a little at a sentence's
end and more elsewhere, and each window costs its padding. Since a window's padding is linear
in its two ends, the best start for every end is the minimum of a sliding window, which a
monotone queue gives in constant time.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.llm.batches import ROWS_AT_ONCE, quoted
from tessera.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
# Costs of a cut, in tokens of padding.
SENTENCE_CUT, OTHER_CUT = 2, 16
# Where no sentence ends for so many tokens, cuts are allowed at this distance.
LONGEST_STRETCH = 32
BLOCK_TOKENS = 1 << 20
MAX_KNOWN_WORDS = 500_000


# How the byte-level vocabulary splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, those from 256 on for the other bytes.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Token ids of whole texts, as bytes of little-endian 32-bit numbers.

    The tokenizer never joins what stands before a space to the space, so the parts between
    single spaces are encoded once and remembered. A text with white space before a space is
    encoded as a whole. The memory is emptied when it holds ``MAX_KNOWN_WORDS`` parts.

    Parts are merged by tiktoken, which is several times faster on single words and gives the
    same ids where the vocabulary numbers its tokens in merge order.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        values = byte_values()
        ranks = {bytes(values[c] for c in token): i
                 for token, i in self.tokenizer.get_vocab().items() if token not in self.special}
        merger = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.merge = merger.encode_ordinary
        self.merge_word = merger._core_bpe.encode_single_piece

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        if not part or part[-1].isspace():
            raise ValueError("white space before a space")
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        if part.isalpha():  # one piece for the split pattern
            ids = array("I", self.merge_word((" " + part).encode())).tobytes()
        else:
            ids = array("I", self.merge(" " + part)).tobytes()
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first[-1].isspace() or any(s in text for s in self.special):
            return self.whole(text)
        try:
            return array("I", self.merge(first)).tobytes() + b"".join([self[part] for part in rest])
        except ValueError:
            return self.whole(text)


def sentence_enders(tokenizer) -> np.ndarray:
    """For each token id, whether its text ends with a full stop, a mark or a line break."""
    size = tokenizer.get_vocab_size()
    texts = tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    return np.array([t.endswith((".", "!", "?", "\n", "。")) for t in texts])


def choose_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> list[int]:
    """The cheapest cuts of a stream that starts at 0 and ends at ``places[-1]``.

    ``places`` are the allowed cuts, ascending and at most ``capacity`` apart. The last window
    costs nothing: it is the part that later documents may fill.
    """
    ends, fees = [0, *places.tolist()], [0, *costs.tolist()]
    total, best = [0] * len(ends), [0] * len(ends)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (total + place, index), ascending
    for j in range(1, len(ends)):
        place = ends[j]
        while ends[queue[0][1]] < place - capacity:
            queue.popleft()
        key, best[j] = queue[0]
        total[j] = key + capacity - place + fees[j]
        key = total[j] + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    at = min((i for i in range(len(ends)) if ends[i] >= ends[-1] - capacity),
             key=lambda i: (total[i], i))
    cuts = []
    while at:
        cuts.append(ends[at])
        at = best[at]
    return cuts[::-1]


@dataclass
class Stream:
    """Tokens that wait for their windows, with the document each of them belongs to."""

    capacity: int
    enders: np.ndarray
    sequence: int
    ids: list[bytes] = field(default_factory=list)
    docs: list[tuple] = field(default_factory=list)  # (id, tokens placed before, tokens here, all)
    waiting: int = 0

    def add(self, doc_id, ids: bytes) -> None:
        n = len(ids) // 4
        self.ids.append(ids)
        self.docs.append((doc_id, 0, n, n))
        self.waiting += n

    def allowed_cuts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where windows may end, and what each costs."""
        costs = np.where(self.enders[ids], SENTENCE_CUT, OTHER_CUT)
        costs[np.cumsum([d[2] for d in self.docs]) - 1] = 0
        places = np.flatnonzero(costs < OTHER_CUT) + 1
        before = np.concatenate([[0], places[:-1]])
        fill = [np.arange(a + LONGEST_STRETCH, b, LONGEST_STRETCH)
                for a, b in zip(before, places) if b - a > LONGEST_STRETCH] if len(
                    places) and (places - before).max() > LONGEST_STRETCH else []
        places = np.sort(np.concatenate([places, *fill]).astype(np.int64))
        return places, costs[places - 1]

    def windows(self, last: bool) -> Iterator[tuple]:
        """Rows of the pieces of all full windows; with ``last``, of everything."""
        data = b"".join(self.ids)
        ids = np.frombuffer(data, "<u4")
        cuts = choose_cuts(*self.allowed_cuts(ids), self.capacity) if len(ids) else []
        if last:
            # Sequences whose length is a power of two need no padding, so the end is cut so.
            at = cuts[-1] if cuts else 0
            while at < len(ids):
                at += 1 << ((len(ids) - at).bit_length() - 1)
                cuts.append(at)
        begin, rest, now = 0, deque(self.docs), 0
        for cut in cuts:
            while now < cut:
                doc_id, done, here, tokens = rest.popleft()
                n = min(here, cut - now)
                yield (doc_id, done, n, tokens, self.sequence, now - begin,
                       data[4 * now:4 * (now + n)])
                now += n
                if n < here:
                    rest.appendleft((doc_id, done + n, here - n, tokens))
            begin = cut
            self.sequence += 1
        self.ids, self.docs, self.waiting = [data[4 * now:]], list(rest), len(ids) - now


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` token ids.

    A document is its text's ids and then ``END_ID``; a null or empty text is ``END_ID``
    alone. Every id lies in exactly one piece. Columns: the id, ``start`` (the document's ids
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (where the piece
    starts in its sequence, without gaps) and ``ids`` (little-endian 32-bit numbers). Each
    partition is packed for itself in its own order; its last tokens become sequences whose
    lengths are powers of two. Repeated rows are packed as often as they occur; other columns
    are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(quoted(id_column)).alias("id"),
                         F.col(quoted(text_column)).cast("string").alias("text"))
    name = id_column
    schema = StructType([StructField(name, source.schema["id"].dataType), *StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
        "ids binary").fields])
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        stream = Stream(capacity, sentence_enders(encoder.tokenizer),
                        TaskContext.get().partitionId() << 40)
        kind = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            made = list(stream.windows(last))
            for at in range(0, len(made), 4096):
                columns = list(zip(*made[at:at + 4096]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:6]],
                     pa.array(columns[6], pa.binary())], names)

        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    stream.add(doc_id, encoder.encode(text or "") + end)
                    if stream.waiting >= BLOCK_TOKENS:
                        yield from rows(last=False)
        yield from rows(last=True)

    return source.mapInArrow(run, schema)


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum per piece."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
