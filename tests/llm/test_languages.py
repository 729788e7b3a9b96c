"""Languages of whole and mixed texts; the search for labels against all ways to label."""

from __future__ import annotations

import os
from itertools import product

import numpy as np

from tessera.llm.languages import best_labels, fit_languages, label_languages, language_report

# Made-up sentences of common words, in five languages and three scripts.
SENTENCES = {
    "en": "the people of this town were happy with what they had and where they lived",
    "de": "die leute in dieser stadt waren mit dem zufrieden was sie hatten und wo sie wohnten",
    "fr": "les gens de cette ville étaient heureux avec ce qu'ils avaient et où ils vivaient",
    "ru": "люди этого города были довольны тем что у них было и где они жили",
    "el": "οι άνθρωποι αυτής της πόλης ήταν ευχαριστημένοι με αυτά που είχαν",
}


def test_labels_equal_the_best_of_all_ways():
    draw = np.random.default_rng(3)
    for _ in range(300):
        scores = draw.normal(0, 3, (draw.integers(1, 7), 3))
        labels = best_labels(scores, 2.5)

        def value(way):
            return sum(scores[i, c] for i, c in enumerate(way)) - 2.5 * np.count_nonzero(np.diff(way))

        assert np.isclose(value(labels), max(map(value, product(range(3), repeat=len(scores)))))


def model(spark):
    rows = [(i * 10 + j, " ".join(text.split()[j:]), lang)
            for i, (lang, text) in enumerate(SENTENCES.items()) for j in range(5)]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_mixed_texts_and_odd_rows(spark):
    mixed = f"{SENTENCES['en']}. {SENTENCES['ru']}! {SENTENCES['de'].upper()}"
    rows = [(1, mixed, 0.5), (2, None, 0.5), (3, "", 0.5), (4, "12 ... 🙂", 0.5), (None, SENTENCES["fr"], 0.5),
            (5, SENTENCES["el"] * 3_000, 0.5), (5, SENTENCES["el"] * 3_000, 0.5), (6, "İ", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = label_languages(docs, model(spark), keep=docs.columns).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows)
    assert [(mixed[s["start"]:s["end"]].lower(), s["lang"]) for s in by_id[1]["spans"]] == [
        (SENTENCES[lang], lang) for lang in ("en", "ru", "de")]
    assert {by_id[i]["lang_pred"] for i in (2, 3, 4)} == {"und"} and by_id[2]["score"] == 0
    assert by_id[None]["lang_pred"] == "fr" and by_id[5]["lang_pred"] == "el"
    assert all(0 <= r["score"] <= 1 for r in found)


def test_nothing_to_learn_or_to_label(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    untaught = fit_languages(docs)
    assert label_languages(docs, untaught).first()["lang_pred"] == "und"
    assert label_languages(docs.limit(0), untaught).count() == 0


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_report(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98
