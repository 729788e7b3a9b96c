"""Tokenizer alignment against a plain comparison of byte ranges.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.alignment import align_tokens, alignment_report, count_links, default_piece_path
from tessera.llm.packing import byte_values, default_tokenizer_path

TEXTS = ["The cat's café: naïve  words ", " two  spaces\tand\n\nlines\n", "日本語 текст 🙂🙂", "<|endoftext|> </s> <0x0A>",
         "a", "a", " ", "\n", "", None, "old ▁ mark", "no break   x", "１２ ﬁ", "The cat sat " * 3_000,
         "x" * 5_000, "\x00\x01 nul", "é é"]


def brute_force(texts: list[str | None]) -> list[tuple]:
    """Every column but the id, from whole encodings and a search over byte ranges."""
    a_side = Tokenizer.from_file(default_tokenizer_path())
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=default_piece_path())
    values, linked, rows = byte_values(), [], []
    for text in texts:
        raw = b" " + (text or "").encode()
        a = [(i, bytes(values[c] for c in a_side.id_to_token(i)))
             for i in (a_side.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i)
              else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in (b_side.encode(text) if text else [])]
        if not text or any(b"".join(t for _, t in side) != raw for side in (a, b)):
            a = b = []
        ranges = []
        for side in (a, b):
            end, found = 0, []
            for i, token in side:
                found.append((end, end + len(token), i))
                end += len(token)
            ranges.append(found)
        links, j = [], 0
        for start, end, i in ranges[0]:
            while ranges[1][j][1] <= start:
                j += 1
            at = j
            while at < len(ranges[1]) and ranges[1][at][0] < end:
                links.append((i, ranges[1][at][2]))
                at += 1
        cuts = sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]})
        groups = [([], []) for _ in cuts]
        for number, side in enumerate(ranges):
            for _, end, i in side:
                groups[bisect_left(cuts, end)][number].append(str(i))
        linked.append(links)
        rows.append([len(a), len(b), len(cuts), len(links),
                     ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)])
    counts = Counter(pair for links in linked for pair in set(links))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(*row[:4], sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), row[4])
            for row, links in zip(rows, linked)]


def test_alignment_equals_a_search_over_byte_ranges(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n_a int, text string").withColumnRenamed("n_a", "pairs_")
    aligned = align_tokens(docs, default_tokenizer_path(), default_piece_path(), keep=["pairs_"])
    got = {r["pairs_"]: r for r in count_links(aligned).collect()}
    for i, expected in enumerate(brute_force(TEXTS)):
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum) == expected[:6], TEXTS[i]
        assert row.groups == expected[6], TEXTS[i]


def test_report_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = Counter(tuple(r) for r in alignment_report(spark, folder).collect())
    rows = brute_force([d["text"] for d in docs])
    for doc, row in zip(docs, rows):
        digest = hashlib.sha256(row[6].encode()).hexdigest() if row[6] else ""
        assert got[(doc["doc_id"], *row[:6], digest)]
    assert sum(got.values()) == len(docs)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_tokens(docs, default_tokenizer_path(), default_piece_path())).count() == 0
