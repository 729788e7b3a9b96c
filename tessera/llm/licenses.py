"""Fuzzy search for short licence notices in whole texts.

Each notice may differ from the text by a few edits. A notice with room for ``k`` edits is
split into ``k + 1`` pieces: by the pigeonhole principle at least one piece stands unchanged
in every match, so plain substring search for the pieces finds all candidates, and only the
short window around a candidate is handed to bounded-error matching.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts
from tessera.sources.tables import read_table


@dataclass(frozen=True)
class Notice:
    """A notice as lower-case words with single spaces, and how many edits it bears."""

    label: str
    phrase: str
    edits: int


# Phrases whose unchanged places are counted one by one.
BASE_NOTICES = (
    Notice("cc-by", "cc by", 0),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("apache-2.0", "licensed under the apache license version 2 0", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 2),
    Notice("gpl", "this program is free software you can redistribute it and or modify", 6),
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mpl", "mozilla public license", 2),
)

FIELDS = ("n_words bigint, matches array<struct<label:string, phrase:string, start:bigint, "
          "end:bigint, edits:int, text:string>>")

# Everything in ASCII but letters and digits separates words; letters become lower case.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def pieces(phrase: bytes, count: int) -> list[tuple[int, bytes]]:
    """``phrase`` cut into ``count`` nearly equal pieces, each with its offset."""
    cuts = [len(phrase) * i // count for i in range(count + 1)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def scanner(notices: Sequence[Notice]) -> Callable[[bytes], tuple]:
    """The function that finds all ``notices`` in one text; see :func:`scan_licenses`."""
    plans = []
    for notice in notices:
        phrase = notice.phrase.encode()
        fuzzy = regex.compile(
            b"(?b)(?<= )(?:" + regex.escape(phrase, literal_spaces=True)
            + b"){e<=%d}(?= )" % notice.edits)
        plans.append((notice, phrase, pieces(phrase, notice.edits + 1), fuzzy))

    def scan(text: bytes) -> tuple:
        words = text.translate(WORD_BYTES).split()
        line = b" " + b" ".join(words) + b" "
        found: list[tuple[int, int, int, Notice]] = []
        for notice, phrase, seeds, fuzzy in plans:
            starts = set()
            for offset, seed in seeds:
                at = line.find(seed)
                while at >= 0:
                    starts.add(at - offset)
                    at = line.find(seed, at + 1)
            size, spare = len(phrase), notice.edits
            exact = {s for s in starts if s > 0 and line.startswith(phrase, s)
                     and line[s - 1] == line[s + size] == 32}
            places = {(s, s + size): 0 for s in exact}
            covered = -1
            if spare:
                for s in sorted(starts - exact):
                    if s + size // 2 < covered or any(s + d in exact for d in range(-spare, spare + 1)):
                        continue
                    m = fuzzy.search(line, max(0, s - spare - 1), s + size + spare + 1)
                    if m and m.span() not in places:
                        places[m.span()] = sum(m.fuzzy_counts)
                        covered = m.end()
            found += [(a, b, edits, notice) for (a, b), edits in places.items()]
        found.sort(key=lambda f: (f[0], f[1], f[3].label, f[3].phrase))
        matches, word, seen = [], 0, 1
        for start, end, edits, notice in found:
            word += line.count(b" ", seen, start)
            seen = start
            matches.append((notice.label, notice.phrase, word,
                            word + 1 + line.count(b" ", start, end), edits,
                            line[start:end].decode("utf-8", "replace")))
        return len(words), matches

    return scan


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every licence notice of every text, with at most the notice's edits.

    Returns the id, ``n_words`` and ``matches``: label, phrase, first word and the word after
    the last (from 0), edits (in bytes) and the matched words. Words are runs of ASCII
    letters and digits and of any non-ASCII characters, letters A-Z in lower case. All places
    of an unchanged phrase are listed, also overlapping ones of different notices. A null,
    empty or wordless text gives 0 words and no match; repeated rows each get their result;
    other columns are ignored; an empty table gives an empty result.
    """
    return map_texts(docs, text_column, lambda: scanner(notices), FIELDS, [id_column])


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels per document, with the count and word range of unchanged base phrases."""
    base = [n.phrase for n in BASE_NOTICES]
    places = F.filter("matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(base))

    def joined(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    closeness = F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["phrase"]))
    return (scan_licenses(read_table(spark, tables_dir, "documents"))
            .withColumn("base", places)
            .select("doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
                    F.array_min(F.transform("base", lambda m: m["start"])).alias("first_word"),
                    F.array_max(F.transform("base", lambda m: m["start"])).alias("last_word"),
                    joined("base").alias("base_labels"), joined("matches").alias("labels"),
                    F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
                    "matches"))
