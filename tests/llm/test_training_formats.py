"""Quality scores, chat formatting and packing on small made-up rows."""

import os
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.chat import END, TURN, escape, format_conversations, read_turns, unescape
from tessera.llm.packing import choose_cuts, default_tokenizer_path, pack_documents
from tessera.llm.quality import fit_quality, quality_report, reject_low_quality, score_quality


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = {q: np.mean([r.predicted == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[0] > 0.9 and right[1] > 0.98


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "text " * 50_000, 7), (None, "a", 8)],
                                 "doc_id bigint, text string, score int")
    unlabelled = docs.selectExpr("doc_id", "cast(null as int) as quality")
    model = fit_quality(docs, unlabelled)
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
    kept = reject_low_quality(docs, model)
    assert kept.columns == docs.columns and kept.count() == 4
    assert score_quality(docs.limit(0), model).count() == 0


def test_training_texts_are_chosen_before_they_are_read(spark):
    # made up: an id that is repeated, one without a text and one that only the labels know
    docs = spark.createDataFrame([(1, "good words"), (1, "good words"), (2, "bad bad"), (3, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert scores[1] >= scores[2]
    first = fit_quality(docs, labels, max_texts=1)
    assert len({r.score for r in score_quality(docs, first).collect()}) == 1


@pytest.mark.parametrize("text", ["", "<|turn|>", "<\\|end|> <\\\\| <<|", "</s>[INST] ok [/INST]", "<\\"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert TURN not in escape(text) and END not in escape(text)


def test_loss_covers_what_the_assistant_says(spark):
    talks = {
        1: [("system", "be <|end|> brief"), ("user", " hi "), ("assistant", " naïve 🙂 <|turn|>\n")],
        2: [("assistant", ""), ("assistant", "two  spaces "), ("user", None), ("assistant", "é")],
        3: [(None, None)],
    }
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for r in format_conversations(frame, default_tokenizer_path()).collect():
        turns = [(role or "", text or "") for role, text in talks[r.conv_id]]
        assert read_turns(r.formatted) == turns
        said = [text for role, text in turns if role == "assistant" and text]
        assert [unescape(r.formatted[s.start:s.end]) for s in r.loss_chars] == said
        assert [unescape(tokenizer.decode(r.token_ids[s.start:s.end])) for s in r.loss_tokens] == said
    assert format_conversations(frame.limit(0), default_tokenizer_path()).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(30):
        steps = [rng.randrange(1, 6) for _ in range(9)]
        places, costs = np.cumsum(steps), np.array([rng.randrange(4) for _ in steps])

        def price(cuts, places=places, costs=costs):
            """Padding and fees of all windows but the last, or None if one is too long."""
            ends = [0, *cuts, places[-1]]
            if any(b - a > 10 for a, b in zip(ends, ends[1:])):
                return None
            return sum(10 - (b - a) for a, b in zip(ends, ends[1:-1])) + sum(
                costs[list(places).index(c)] for c in cuts)

        every = [[p for p, use in zip(places, picks) if use] for picks in product([0, 1], repeat=len(places))]
        best = min(x for x in map(price, every) if x is not None)
        assert price(choose_cuts(places, costs, 10)) == best


def test_packing_keeps_every_token(spark):
    texts = [None, "", "a  b", "\n c", "word. " * 3000, "<|endoftext|> x", "it's é 🙂", "a b c " * 40, "a b c " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    rows = pack_documents(docs.repartition(2), default_tokenizer_path(), 256).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    padding = 0
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        size = sum(r.length for r in pieces)
        assert size <= 256
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding <= 0.05 * sum(r.length for r in rows)
    assert pack_documents(docs.limit(0), default_tokenizer_path()).count() == 0
