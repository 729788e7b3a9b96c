"""Formatting conversations for training, with a loss mask aligned to token offsets.

A whole conversation is rendered to one string and encoded once. The tokenizer's character
offsets are then intersected with the sorted spans of the assistant's turns, so the mask
covers exactly the tokens of the assistant's own words.

The template marks turns with three control strings, each of them one token. What looks like
the start of a control string inside a role or text (``<``, any backslashes, ``|``) gets one
more backslash, which reading the output takes away again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tessera.llm.batches import ROWS_AT_ONCE, quoted

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
LOOKS_LIKE_CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
ONE_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FIELDS = ("n_turns bigint, formatted string, token_ids array<int>, "
          "loss_tokens array<struct<start:int, end:int>>, "
          "loss_chars array<struct<start:int, end:int>>")


def escape(text: str) -> str:
    """``text`` without anything that reads as a control string."""
    return LOOKS_LIKE_CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """What was given to :func:`escape`."""
    return ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the sorted spans of what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def tokens_inside(offsets: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each span, the range of tokens that lie wholly inside it, by binary search.

    ``offsets`` holds each token's first character and the one after its last, ascending.
    """
    bounds = np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(offsets[:, 0], bounds[:, 0], "left")
    last = np.searchsorted(offsets[:, 1], bounds[:, 1], "right")
    return list(zip(first.tolist(), last.tolist()))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in ONE_TURN.findall(formatted)]


def format_conversations(turns: DataFrame, tokenizer_path: str, id_column: str = "conv_id",
                         order_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """One row per conversation: the string, its token ids, and what the loss covers.

    ``loss_tokens`` are ranges of token positions, one for each assistant turn that says
    something, and ``loss_chars`` the characters of ``formatted`` that these tokens stand for.
    Turns stand by ``order_column`` (nulls last), ties by role, then text, so repeated rows are
    repeated turns. A null role or text is empty; rows with a null id form one conversation;
    other columns are ignored; an empty table gives an empty result. A conversation is one
    training example and is held in memory as a whole.
    """
    turn = F.struct(F.col(quoted(order_column)).isNull(), F.col(quoted(order_column)),
                    F.coalesce(F.col(quoted(role_column)), F.lit("")).alias("role"),
                    F.coalesce(F.col(quoted(text_column)), F.lit("")).alias("text"))
    whole = (turns.select(F.col(quoted(id_column)).alias("id"), turn.alias("turn"))
             .groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select("id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))
    added = StructType.fromDDL(FIELDS)
    schema = StructType([StructField(id_column, whole.schema["id"].dataType), *added.fields])
    types, names = [f.type for f in to_arrow_schema(added)], schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer
        from tokenizers.processors import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])
        tokenizer.post_processor = ByteLevel(trim_offsets=False)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                talks = [list(zip(r, t)) for r, t in zip(part.column(1).to_pylist(),
                                                         part.column(2).to_pylist())]
                rendered = [render(t) for t in talks]
                rows = []
                for talk, (line, spans), found in zip(talks, rendered, tokenizer.encode_batch(
                        [line for line, _ in rendered], add_special_tokens=False)):
                    offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
                    tokens = tokens_inside(offsets, spans)
                    chars = [(int(offsets[a, 0]), int(offsets[b - 1, 1])) for a, b in tokens]
                    rows.append((len(talk), line, found.ids,
                                 [{"start": a, "end": b} for a, b in tokens],
                                 [{"start": a, "end": b} for a, b in chars]))
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names)

    return whole.mapInArrow(run, schema)


def digest_conversations(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Checksums of what formatted conversations hold, read back from the output alone.

    Per conversation: the number of turns, the SHA-256 of each turn's role and text on lines of
    their own, length and SHA-256 of all text under the loss, and the string's length.
    """
    source = formatted.select(F.col(quoted(id_column)).alias("id"), "formatted", "loss_chars")
    schema = StructType([StructField(id_column, source.schema["id"].dataType), *StructType.fromDDL(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for line, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(line)
                learned = "".join(unescape(line[s["start"]:s["end"]]) for s in spans)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(line)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(c) for c in zip(*rows)]], schema.names)

    return source.mapInArrow(run, schema)
