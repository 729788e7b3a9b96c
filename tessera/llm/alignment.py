"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into tokens. For each token the other side's covering
token is the last one that starts no later; taking this from both sides gives every pair of
tokens that overlap. Where tokens of both sides end at the same byte, a group ends: the smallest
stretches in which one side's tokens replace the other's exactly.

Pairs are then counted over the whole corpus, which tells how well each token has a counterpart.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.batches import quoted, unused_name
from tessera.llm.packing import MAX_KNOWN_WORDS, Encoder, byte_values, default_tokenizer_path
from tessera.llm.scratch import scratch_table
from tessera.sources.tables import read_table

BYTES_AT_ONCE, TEXTS_AT_ONCE = 1 << 20, 256
# Both ids and a text's place in its batch fit into one 64-bit number.
ID_BITS = 24
FIELDS = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
          "pairs array<struct<a: int, b: int, times: int>>")


class ByteLevelTokens(Encoder):
    """Tokens of a space and a text by a byte-level vocabulary (a ``tokenizers`` file)."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        values = byte_values()
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = bytes(values[c] for c in token if c in values)

    def ids(self, texts: list[str]) -> list[np.ndarray | None]:
        """Each text's ids, or nothing if their bytes aren't those of the text."""
        return [np.frombuffer(self.spaced(text), np.uint32) for text in texts]

    def spaced(self, text: str) -> bytes:
        try:
            return b"".join([self[part] for part in text.split(" ")])
        except ValueError:  # white space before a space
            return self.whole(" " + text)


class PieceTokens(dict):
    """Tokens of a space and a text by a ``sentencepiece`` model, which adds the space itself.

    Its pieces hold a space only in front, so the parts between single spaces are encoded once
    and remembered; texts with more spaces in a row are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = [self.token_bytes(i) for i in range(self.model.get_piece_size())]

    def token_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def same(self, ids: list[int], text: str) -> np.ndarray | None:
        """The ids as an array if their bytes are a space and the text."""
        joined = b"".join([self.tokens[i] for i in ids])
        return np.array(ids, np.uint32) if joined == b" " + text.encode() else None

    def ids(self, texts: list[str]) -> list[np.ndarray | None]:
        """Each text's ids, or nothing if their bytes aren't those of the text."""
        split = [text.split(" ") for text in texts]
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        new = list({part for parts in split for part in parts if part} - self.keys())
        self.update(zip(new, map(self.same, self.model.encode(new, num_threads=1), new)))
        return [self.by_parts(text, parts) for text, parts in zip(texts, split)]

    def by_parts(self, text: str, parts: list[str]) -> np.ndarray | None:
        known = [self.get(part) for part in parts]
        if "▁" in text or any(ids is None for ids in known):
            return self.same(self.model.encode(text, num_threads=1), text)
        return np.concatenate(known)


def token_frame(ids: list[np.ndarray], lengths: np.ndarray) -> pd.DataFrame:
    """All tokens of a batch with their document's place and their byte range in the batch."""
    token = np.concatenate(ids).astype(np.int64)
    end = np.cumsum(lengths[token])
    doc = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    return pd.DataFrame({"start": end - lengths[token], "end": end, "doc": doc, "token": token})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, a-token and b-token of every two tokens whose byte ranges overlap."""
    over_a = pd.merge_asof(a, b.assign(other=b["start"]), on="start", by="doc", suffixes=("_a", "_b"))
    over_b = pd.merge_asof(b, a.assign(other=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
    # Tokens that start together were found from the first side already.
    over_b = over_b[over_b["other"] != over_b["start"]]
    return tuple(np.concatenate([over_a[c].to_numpy(), over_b[c].to_numpy()])
                 for c in ("doc", "token_a", "token_b"))


def write_groups(a: pd.DataFrame, b: pd.DataFrame, n: int) -> tuple[np.ndarray, list[str]]:
    """Each document's number of groups, and its groups as ``a1,a2|b1;a3|b2,b3``."""
    a_last = np.isin(a["end"].to_numpy(), b["end"].to_numpy())
    b_last = np.isin(b["end"].to_numpy(), a["end"].to_numpy())
    doc = np.concatenate([a["doc"], b["doc"]])
    # Groups follow each other, in each the tokens of a and then those of b.
    order = np.argsort(np.concatenate([2 * (np.cumsum(a_last) - a_last),
                                       2 * (np.cumsum(b_last) - b_last) + 1]), kind="stable")
    marks = np.concatenate([np.where(a_last, "|", ","), np.where(b_last, ";", ",")])[order].tolist()
    tokens = np.concatenate([a["token"], b["token"]])[order].tolist()
    ends = np.cumsum(np.bincount(doc, minlength=n)).tolist()
    parts = [f"{token}{mark}" for token, mark in zip(tokens, marks)]
    texts = ["".join(parts[begin:end])[:-1] for begin, end in zip([0, *ends], ends)]
    return np.bincount(a["doc"].to_numpy()[a_last], minlength=n), texts


def align_batch(ids_a: list[np.ndarray | None], ids_b: list[np.ndarray | None], lengths_a: np.ndarray,
                lengths_b: np.ndarray) -> list[pa.Array]:
    """The columns of ``FIELDS`` for a batch of texts."""
    nothing = np.empty(0, np.uint32)
    both = [(x, y) if x is not None and y is not None else (nothing, nothing) for x, y in zip(ids_a, ids_b)]
    n = len(both)
    a = token_frame([x for x, _ in both], lengths_a)
    b = token_frame([y for _, y in both], lengths_b)
    doc, token_a, token_b = overlaps(a, b)
    n_groups, groups = write_groups(a, b, n)
    pairs, times = np.unique((doc << 2 * ID_BITS) | (token_a << ID_BITS) | token_b, return_counts=True)
    low = (1 << ID_BITS) - 1
    structs = pa.StructArray.from_arrays(
        [pa.array(((pairs >> ID_BITS) & low).astype(np.int32)), pa.array((pairs & low).astype(np.int32)),
         pa.array(times.astype(np.int32))], ["a", "b", "times"])
    offsets = np.searchsorted(pairs >> 2 * ID_BITS, np.arange(n + 1)).astype(np.int32)
    return [pa.array(np.bincount(a["doc"], minlength=n)), pa.array(np.bincount(b["doc"], minlength=n)),
            pa.array(n_groups), pa.array(np.bincount(doc, minlength=n)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets), structs)]


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, text_column: str = "text",
                 keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The kept columns of every row and how the two tokenizers cut its whole text.

    Side a is the byte-level vocabulary, side b the piece model; both encode a space and the text,
    and strings of special tokens are ordinary text. ``n_a`` and ``n_b`` count tokens, ``n_groups``
    groups, ``n_links`` overlapping pairs. ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``; ``pairs``
    holds each linked pair of ids once, with the number of its links.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no
    tokens: zeros, an empty string and no pairs. Kept columns give way to new ones of their name.
    """
    added = StructType.fromDDL(FIELDS)
    kept = [c for c in keep if c.lower() not in {f.name for f in added}]
    source = docs.select(*[F.col(quoted(c)) for c in kept],
                         F.coalesce(F.col(quoted(text_column)), F.lit("")).alias("_text"))
    names = [*kept, *added.names]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = ByteLevelTokens(byte_level_path), PieceTokens(piece_path)
        lengths_a, lengths_b = [np.array([len(t) for t in side.tokens]) for side in (side_a, side_b)]
        for batch in batches:
            texts, at = batch.column(len(kept)), 0
            while at < batch.num_rows:
                part: list[str] = []
                size = 0
                while at + len(part) < batch.num_rows and len(part) < TEXTS_AT_ONCE and size < BYTES_AT_ONCE:
                    part.append(texts[at + len(part)].as_py())
                    size += len(part[-1])
                filled = [i for i, text in enumerate(part) if text]
                ids = []
                for side in (side_a, side_b):
                    found = dict(zip(filled, side.ids([part[i] for i in filled])))
                    ids.append([found.get(i) for i in range(len(part))])
                made = align_batch(*ids, lengths_a, lengths_b)
                rows = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(kept)], *made], names)
                at += len(part)

    return source.mapInArrow(run, StructType([*source.schema.fields[:len(kept)], *added.fields]))


def count_links(aligned: DataFrame) -> DataFrame:
    """Aligned rows with ``n_best`` and ``count_sum`` in place of ``pairs``.

    A pair's count is the number of rows of the whole table that hold it. ``count_sum`` adds up
    the counts of a row's links; ``n_best`` counts the links whose pair no other pair of its a-token
    exceeds. The aligned rows are stored while pairs are counted, and the result is checkpointed.
    """
    spark = aligned.sparkSession
    row = unused_name(aligned, "_row")
    rest = [quoted(c) for c in aligned.columns if c != "pairs"]
    with scratch_table(spark, aligned.withColumn(row, F.monotonically_increasing_id()), "aligned") as table:
        links = table.select(row, F.inline("pairs"))
        counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
        highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
        judged = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
        # Stored, so that Spark knows its size before it plans the join with all links.
        with scratch_table(spark, judged, "pairs") as known:
            sums = links.join(known, ["a", "b"]).groupBy(row).agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                F.sum(F.col("times") * F.col("count")).alias("count_sum"))
            return table.join(sums, row, "left").select(
                *rest, F.coalesce("n_best", F.lit(0)).alias("n_best"),
                F.coalesce("count_sum", F.lit(0)).alias("count_sum")).checkpoint()


def default_piece_path() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers align on every document, with corpus-wide counts of their pairs."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, default_tokenizer_path(), default_piece_path())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
