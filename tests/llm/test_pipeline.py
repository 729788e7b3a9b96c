"""The whole preparation of documents on a few rows. All texts and the key are made up."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.packing import default_tokenizer_path
from tessera.llm.shingle_join import drop_near_duplicates
from tessera.session import checkpoint_root

KEY = "q7Zp2LxV9bTn4RsK8mWc3YhJ6dFg5QaE"


def sentences(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    words = ["river", "stone", "walked", "slowly", "bright", "morning", "under", "trees", "the", "and", "of"]
    return " ".join(f"{draw.choice(words)}{draw.choice(['', '', 's', 'ly'])}" for _ in range(n)) + "."


def test_each_stage_takes_effect(spark, tmp_path):
    good = [(i, sentences(i)) for i in range(60)]
    junk = [(i, "### $$$ %%% &&& " * 20 + str(i)) for i in range(100, 130)]
    item = sentences(999, 40)
    odd = [(200, sentences(1)), (201, None), (202, ""), (203, sentences(300) + f" token = {KEY}"),
           (204, f"{sentences(301)} {item} {sentences(302)}"), (205, sentences(303)), (205, sentences(303)),
           (None, sentences(304)), (None, sentences(304))]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in good + junk + odd]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100), 0) for i, _ in good + junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    decoder = Tokenizer.from_file(default_tokenizer_path())
    texts = {}
    for row in sorted(packed, key=lambda r: (r.doc_id or -1, r.start)):
        texts.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, np.uint32).tolist())
    kept = set(texts)
    assert kept >= {i for i, _ in good} | {203, 205, None} and not kept & {200, 204, *range(100, 130)}
    assert KEY not in decoder.decode(texts[203]) and sentences(300) in decoder.decode(texts[203])
    assert decoder.decode(texts[205][:-1]) == sentences(303)  # one of the two rows, then the end mark
    assert decoder.decode(texts[None][:-1]) == sentences(304)
    left = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
    assert [name for name in left if any(f"-{stage}-" in name for stage, _ in corpus_pipeline.STAGES)] == [
        name for name in left if "-packing-" in name]


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    a, b = sentences(1), sentences(2)
    docs = spark.createDataFrame([(1, a, 0), (1, a, 1), (2, b, 0), (None, b, 0), (None, "x", 0), (None, "x", 1),
                                  (3, None, 0), (4, "", 0)], "doc_id long, text string, node int")
    kept = drop_near_duplicates(docs, 5, 80)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert rows.count((1, a)) == 1 and sum(text == b for _, text in rows) == 1
    assert rows.count((None, "x")) == 1 and {(3, None), (4, "")} <= set(rows)
