"""Languages of texts, also of texts that mix several.

The script of a word's letters narrows the languages it can be in. Each word gets a score per
language from its letter sequences, and a Viterbi search labels the words so that the scores less
a penalty for every change of language are highest. Words of one label in a row form a span.

Scores are log-likelihoods of every letter with one and with two neighbours on each side, learnt
from a bounded number of texts of each language.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, quoted
from tessera.llm.hashing import keys
from tessera.sources.tables import read_table

UNKNOWN = "und"
# What is learnt: at most about so many texts of each of the most frequent languages.
TEXTS_PER_LANGUAGE, MOST_LANGUAGES = 2_000, 64
GRAM_BITS = 15
SWITCH_PENALTY = 12.0
# A language is written in the scripts that hold at least this share of its words.
SCRIPT_SHARE = 0.02
# First code points of runs of letters that belong to one script; 0 stands for all others.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0700: "other", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi",
    0x0A80: "Gujarati", 0x0B00: "Odia", 0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada",
    0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao", 0x0F00: "Tibetan",
    0x1000: "Burmese", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "other",
    0x1780: "Khmer", 0x1800: "Mongolian", 0x18B0: "other", 0x1E00: "Latin", 0x1F00: "Greek",
    0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other",
    0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "Latin", 0xFB13: "other",
    0xFB1D: "Hebrew", 0xFB50: "Arabic", 0xFE00: "other", 0xFE70: "Arabic", 0xFF00: "Latin",
    0xFF66: "Kana", 0xFFA0: "other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
STARTS = np.array(list(SCRIPT_STARTS))
SCRIPT_OF_START = np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()])
LAST_LETTER = 0x323AF
FACTORS = keys(5, 21) | np.uint64(1)


def letter_table() -> np.ndarray:
    """For every code point up to the last letter, whether it is one."""
    return np.array([chr(i).isalpha() for i in range(LAST_LETTER + 1)] + [False])


@dataclass
class Words:
    """The words of a text: runs of letters, with the numbers of their letter sequences."""

    starts: np.ndarray  # places in the text, in code points
    ends: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray  # two numbers for each letter, word by word
    first: np.ndarray  # each word's first row in ``grams``


def find_words(text: str, is_letter: np.ndarray) -> Words | None:
    """The words of a text, or nothing if it has no letter. Case doesn't matter."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have longer small forms
        lower = "".join(c.lower()[:1] for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32)
    inside = is_letter[np.minimum(codes, LAST_LETTER + 1)]
    at = np.flatnonzero(inside)
    if not len(at):
        return None
    # Non-letters are 0, and what lies beyond one doesn't belong to the word.
    padded = np.zeros(len(codes) + 4, np.uint64)
    padded[2:-2] = np.where(inside, codes, 0)
    before, here, after = padded[at + 1], padded[at + 2], padded[at + 3]
    near = before * FACTORS[1] + here * FACTORS[2] + after * FACTORS[3]
    far = near + np.where(before > 0, padded[at], 0) * FACTORS[0] + np.where(
        after > 0, padded[at + 4], 0) * FACTORS[4]
    shift = np.uint64(64 - GRAM_BITS)
    grams = np.stack([(near * FACTORS[0]) >> shift,
                      ((far * FACTORS[4]) >> shift) + np.uint64(1 << GRAM_BITS)], 1).astype(np.int32)
    first = np.flatnonzero(before == 0)
    scripts = SCRIPT_OF_START[np.searchsorted(STARTS, codes[at[first]], "right") - 1]
    return Words(at[first], at[np.append(first[1:], len(at)) - 1] + 1, scripts, grams, first)


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """For each row the column on the path with the highest sum of scores less penalties.

    Every change of column costs ``penalty``. A path that leaves the best single column for n
    stretches has at least n changes, or n - 1 if it never uses that column. So no change pays if no
    stretch gains more than one penalty in another column, nor a beginning and an end together.
    Most texts end there; the others take the search row by row.
    """
    main = int(scores.sum(0).argmax())
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [main]], 0)])
    stretch = (gains - np.minimum.accumulate(gains, 0)).max()
    if max(stretch, gains.max() + (gains[-1] - gains).max()) <= penalty:
        return np.full(len(scores), main)
    columns = range(scores.shape[1])
    totals, came = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        best = max(columns, key=totals.__getitem__)
        changed = totals[best] - penalty
        came.append([i if totals[i] >= changed else best for i in columns])
        totals = [max(totals[i], changed) + row[i] for i in columns]
    labels = np.empty(len(scores), int)
    label = max(columns, key=totals.__getitem__)
    for at in range(len(scores) - 1, -1, -1):
        labels[at] = label
        label = came[at][label]
    return labels


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods by letter sequence and language, and the scripts of each language."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray

    def spans(self, words: Words) -> tuple[list[tuple[int, int, str]], str, float]:
        """Spans ``(start, end, language)`` in code points, the main language and its score."""
        scripts = np.unique(words.scripts)
        fits = self.written_in[:, scripts].any(1)
        fits = np.flatnonzero(fits) if fits.any() else np.arange(len(self.languages))
        scores = np.add.reduceat(self.weights[words.grams, :][..., fits].sum(1), words.first).astype(float)
        if len(scripts) > 1:
            own = self.written_in[fits][:, words.scripts].T
            scores[~own & own.any(1, keepdims=True)] -= 1_000
        labels = best_labels(scores, SWITCH_PENALTY)
        letters = np.bincount(labels, np.diff(np.append(words.first, len(words.grams))), len(fits))
        main = int(letters.argmax())
        # How sure the words of the main language are, by its share of the text.
        total = scores[labels == main].sum(0)
        sure = 1 / np.exp(np.clip(total - total[main], -700, 0)).sum() if (
            total[main] >= total.max()) else 0.5
        change = np.flatnonzero(np.diff(labels)) + 1
        begin, end = np.append(0, change), np.append(change, len(labels)) - 1
        spans = [(int(words.starts[b]), int(words.ends[e]), self.languages[fits[labels[b]]])
                 for b, e in zip(begin, end)]
        return spans, self.languages[fits[main]], float(sure * letters[main] / letters.sum())


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                  id_column: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE,
                  most_languages: int = MOST_LANGUAGES) -> LanguageModel:
    """Learn the languages that the rows of ``docs`` name.

    Rows without language, text or id are left out. Of a language with more than
    ``texts_per_language`` rows, those count whose hashed id lies below its share, so about that
    many; rarer languages than the ``most_languages`` most frequent ones are not learnt.
    """
    rows = docs.select(F.col(quoted(language_column)).alias("lang"), F.col(quoted(id_column)).alias("id"),
                       F.col(quoted(text_column)).alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(
        F.col("size").desc(), "lang").limit(most_languages)
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30)
    picked = rows.join(F.broadcast(sizes), "lang").where(place * F.col("size") < texts_per_language)
    parts = picked.select("lang", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)).alias("part"), "text")

    def count(group: pa.Table) -> pa.Table:
        is_letter = letter_table()
        grams, scripts = np.zeros(2 << GRAM_BITS, np.int64), np.zeros(len(SCRIPTS), np.int64)
        for text in group.column("text"):
            words = find_words(text.as_py(), is_letter)
            if words:
                grams += np.bincount(words.grams.ravel(), minlength=len(grams))
                scripts += np.bincount(words.scripts, minlength=len(scripts))
        return pa.table({"lang": group.column("lang")[:1], "grams": [grams.tobytes()],
                         "scripts": [scripts.tobytes()]})

    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    counted = parts.groupBy("lang", "part").applyInArrow(count, "lang string, grams binary, scripts binary")
    for row in counted.toLocalIterator():
        grams[row["lang"]] = grams.get(row["lang"], 0) + np.frombuffer(row["grams"], np.int64)
        scripts[row["lang"]] = scripts.get(row["lang"], 0) + np.frombuffer(row["scripts"], np.int64)
    languages = sorted(lang for lang, found in scripts.items() if found.sum())
    if not languages:
        return LanguageModel([], np.zeros((2 << GRAM_BITS, 0), np.float32), np.zeros((0, len(SCRIPTS)), bool))
    counts = np.array([grams[lang] for lang in languages]).reshape(len(languages), 2, -1) + 0.2
    # Two numbers describe one letter, so each counts half.
    weights = 0.5 * np.log(counts / counts.sum(2, keepdims=True)).reshape(len(languages), -1).T
    shares = np.array([scripts[lang] / scripts[lang].sum() for lang in languages])
    return LanguageModel(languages, weights.astype(np.float32), shares >= SCRIPT_SHARE)


def label_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                    keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The kept columns with ``lang_pred``, ``score`` and ``spans`` of every row's whole text.

    ``lang_pred`` is the language with the most letters and ``score`` (0 to 1) how sure it is:
    its probability against the other languages times its share of the letters. ``spans`` are
    ``start``, ``end`` (in characters, end exclusive) and ``lang`` of each stretch in one language.
    Null texts, texts without letters, and all texts if the model knows no language are ``und`` with
    score 0 and no spans. Repeated rows each get their labels; an empty table gives no rows.
    """
    # Plain values, since executors may not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.weights, model.written_in))

    def build() -> Callable[[bytes], tuple]:
        own, is_letter = LanguageModel(*shared.value), letter_table()

        def label(text: bytes) -> tuple:
            words = find_words(text.decode("utf-8", "replace"), is_letter) if own.languages else None
            if words is None:
                return UNKNOWN, 0.0, []
            spans, main, score = own.spans(words)
            return main, score, [{"start": s, "end": e, "lang": lang} for s, e, lang in spans]

        return label

    return map_texts(docs, text_column, build, "lang_pred string, score double, "
                     "spans array<struct<start: bigint, end: bigint, lang: string>>", keep)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter of ids that no language is learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learnt outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return label_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
