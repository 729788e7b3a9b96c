"""Conversation prefixes against a dictionary of all prefixes. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tessera.llm.prefix_trie import DIGEST, ZFastTrie, chain_digests, fattest, gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), Counter()
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for prefix, found in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(found) - 1) * len(prefix[-1][1]) if prefix else 0
    rows = []
    for prefix, found in members.items():
        ends = ",".join(str(i) for i in sorted(found) if len(conversations[i]) == len(prefix))
        rows.append((min(found), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(found),
                     children[prefix], leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def drawn_conversations(n: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(n)
    return {i * 7 - 50: [("user", draw.choice(["a", "a", "a", "é🙂", ""])) for _ in range(draw.randrange(longest))]
            for i in range(n)}


@pytest.mark.parametrize("n,longest", [(300, 6), (60, 90)])
def test_nodes_equal_a_dictionary_of_prefixes(spark, n, longest):
    conversations = drawn_conversations(n, longest)
    rows = [(i, turns, "other") for i, turns in conversations.items()]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(None, [("user", "x")], "a"), (1, None, "a"), (2, [(None, None), ("", "long " * 50_000)], "a"),
            (2, [(None, None), ("", "long " * 50_000)], "a"), (3, [("", "")], "a")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_force({1: [], 2: [("", ""), ("", "long " * 50_000)], 3: [("", "")]})
    assert sorted(map(tuple, got), key=str) == expected
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, None), (1, 1, "a", "1"), (1, 1, "a", "0")]
    turns = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(t) for t in turns.first()["turns"]] == [("", ""), ("a", "0"), ("a", "1"), ("b", "2")]


def test_search_finds_where_a_conversation_leaves_the_trie():
    draw = random.Random(2)
    trie, known = ZFastTrie(), set()
    for i in range(2_000):
        joined, = chain_digests(b"".join(bytes([draw.choice([0, 0, 0, 1])]) * DIGEST for _ in range(draw.randrange(40))))
        keys = [joined[at:at + DIGEST] for at in range(0, len(joined), DIGEST)]
        shared = max((n for n, key in enumerate(keys) if key in known), default=0)
        node, length = trie.exit_node(keys)
        assert length == shared and node.start <= shared <= node.end
        trie.insert(keys, [1] * (len(keys) - 1), 1, 0, i)
        known.update(keys)
    assert len(list(trie.expand())) == len(known)
    assert all(fattest(a, b) == max(range(a + 1, b + 1), key=lambda x: x & -x)
               for a in range(40) for b in range(a + 1, 41))
