"""Similarity joins and repeated strings compared with brute force on made-up rows."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tessera.llm.components import connected_components
from tessera.llm.repeats import deep_shallow_order, remove_repeats
from tessera.llm.shingle_join import drop_near_duplicates, similar_documents
from tessera.llm.vector_join import TARGET_RECALL, fit_index, similar_vectors


def classes(ids, links):
    """The smallest id reachable from each id."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def edited_texts(seed, groups, size):
    """Copies of a few texts with words replaced here and there, and odd texts."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "one two", "One  TWO", "one", "É b c d", "é b c d"]
    for _ in range(groups):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 30, 150]))]
        for _ in range(size):
            texts.append(" ".join(rng.choice("xyz") if rng.random() < 0.015 else w for w in words))
    return texts


def shingles(text, n):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in re.split(r"[ \t\n\x0b\f\r]+", lower) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_shingle_join_equals_brute_force(spark):
    texts = edited_texts(1, 12, 25)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for n, percent in ((4, 85), (5, 80)):
        sets = [shingles(t, n) for t in texts]
        links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = classes(range(len(texts)), links)
        got = {r.doc_id: r for r in similar_documents(docs, n, percent).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = drop_near_duplicates(docs.selectExpr("doc_id", "text", "1 as size", "2 as node"), 5, 80)
    assert kept.columns == ["doc_id", "text", "size", "node"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert similar_documents(docs.limit(0)).count() == 0


def test_vector_join_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * rng.choice([0.05, 0.3])).tolist(), i % 2)
            for i in range(600)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [None] * 16, 0),
             (604, rows[0][1], None), (605, rows[0][1], 0), (606, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in similar_vectors(frame).collect()}
    unit = np.array([r[1] for r in rows[:600]] + [rows[0][1]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids, labels = [*range(600), 605], np.array([i % 2 for i in range(600)] + [0])
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    want = close.sum(1)
    links = np.array([got[i].n_links for i in ids])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (600, 601, 602, 603, 604, 606))
    assert got[605].component_id == got[0].component_id
    assert similar_vectors(frame.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, None)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = classes([*range(41), *range(100, 160)], [x for x in links if x[1] is not None])
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_suffix_order():
    rng = random.Random(3)
    strings = list({bytes(rng.choice(b"ab") for _ in range(rng.randrange(60))) for _ in range(500)})
    assert [strings[i] for i in deep_shallow_order(strings)] == sorted(strings)


def without_repeats(texts, length):
    """Spans of all strings of ``length`` bytes that start at two places, and what is left."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        out.append((spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_repeats_equal_brute_force(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (90, 150, 400)]
    texts = ["", "ab" * 200, "ab" * 90 + "c"]
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randrange(40):] for _ in range(rng.randrange(3))]
        parts += ["".join(rng.choice("abcdef") for _ in range(rng.randrange(80))) for _ in range(2)]
        rng.shuffle(parts)
        texts.append("".join(parts))
    texts += [texts[5], texts[6]]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in remove_repeats(docs, 80).collect()}
    want = without_repeats([t.encode() for t in texts], 80)
    for i, (spans, kept) in enumerate(want):
        assert ([tuple(s) for s in got[i].spans], bytes(got[i].kept)) == (spans, kept)
    assert got[None].n_bytes == 0
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rank", [4, 8, 32, 64])
def test_index_finds_neighbours_of_correlated_vectors(rank):
    """Partners differ within the directions that the vectors vary in, as real neighbours do."""
    draw = np.random.default_rng(rank)
    basis = draw.normal(size=(rank, 64))

    def units(x):
        return x / np.linalg.norm(x, axis=1)[:, None]

    x = units(draw.normal(size=(6_000, rank)) @ basis)
    index = fit_index(x[:4_000], 16, 0.93, TARGET_RECALL)
    ours, noise = x[4_000:], units(draw.normal(size=(2_000, rank)) @ basis)
    noise = units(noise - (noise * ours).sum(1)[:, None] * ours)
    cosines = draw.uniform(0.931, 1, (2_000, 1))
    partners = index.cells(cosines * ours + np.sqrt(1 - cosines ** 2) * noise, 1)
    assert np.mean([own in cells for cells, (own,) in zip(index.cells(ours, index.visits), partners)]) > 0.95


def test_vectors_of_rarer_lengths_link_too(spark):
    rows = [(i, "a", [float(i), 1.0, 2.0]) for i in range(30)] + [
        (100, "a", [1.0, 2.0]), (101, "a", [2.0, 4.0]), (102, "b", [1.0, 2.0]), (103, "a", [1.0])]
    got = {r.vec_id: r for r in similar_vectors(
        spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")).collect()}
    assert (got[100].n_links, got[101].component_id, got[102].n_links, got[103].n_links) == (1, 100, 0, 0)


def test_shingle_join_refuses_percentages_it_does_not_fit(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    with pytest.raises(ValueError):
        similar_documents(docs, 4, 30)
