"""A trie of conversation prefixes: what many conversations share need be computed only once.

Every distinct sequence of first turns is a node. Tasks insert their conversations into z-fast
tries: compacted tries whose nodes stand in a hash table under one prefix each, the one whose length
is divisible by the largest power of two along the node's edge. A binary search over such lengths
finds where a conversation leaves the trie in as many look-ups as its length has binary digits. The
tries' edges are then expanded into nodes with sums, and nodes of different tasks are merged.

Prefixes are known by a 128-bit digest that chains those of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, quoted
from tessera.llm.scratch import scratch_table

DIGEST = 16
ROOT = bytes(DIGEST)
# A trie that holds so many turns is expanded, and the task begins another.
TURNS_AT_ONCE = 200_000


def chain_digests(turns: bytes) -> tuple[bytes]:
    """The digests of all prefixes, the empty one first, given the turns' own digests."""
    key, keys = ROOT, [ROOT]
    for at in range(0, len(turns), DIGEST):
        key = hashlib.blake2b(key + turns[at:at + DIGEST], digest_size=DIGEST).digest()
        keys.append(key)
    return (b"".join(keys),)


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge of the compacted trie with the prefixes of length ``start + 1`` to ``end`` on it."""

    __slots__ = ("start", "end", "keys", "chars", "children", "count", "leaves", "least", "saved")

    def __init__(self, start: int, end: int, keys: list[bytes], chars: list[int]) -> None:
        self.start, self.end, self.keys, self.chars = start, end, keys, chars
        self.children: dict[bytes, Node] = {}
        self.count = self.leaves = self.saved = 0
        self.least: int | None = None

    def shared(self, keys: list[bytes]) -> int:
        """Up to which length the prefixes of this node are also those of ``keys``."""
        low, high = self.start, min(self.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.keys[middle] == keys[middle] else (low, middle - 1)
        return low


class ZFastTrie:
    """Conversations by their prefixes, with counts at the nodes where they end."""

    def __init__(self) -> None:
        self.root = Node(0, 0, [ROOT], [])
        self.handles: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, keys: list[bytes]) -> tuple[Node, int]:
        """The node on whose edge a conversation leaves the trie, and the length shared so far."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            length = fattest(low, high)
            found = self.handles.get(keys[length])
            if found is None:
                high = length - 1
            else:
                node, low = found, found.end
        shared = node.shared(keys)
        if shared == node.end and shared + 1 < len(keys) and keys[shared + 1] in node.children:
            node = node.children[keys[shared + 1]]
            shared = node.shared(keys)
        return node, shared

    def hang(self, node: Node) -> None:
        """Enter a node under the prefix of its fattest length."""
        if node.end > node.start:
            self.handles[node.keys[fattest(node.start, node.end)]] = node

    def insert(self, keys: list[bytes], chars: list[int], count: int, leaves: int,
               least: int | None) -> None:
        """Add to the sums of the node of the whole conversation, which is made if need be."""
        node, shared = self.exit_node(keys)
        if shared < node.end:  # cut the edge; the lower part becomes a node of its own
            lower = Node(shared, node.end, node.keys, node.chars)
            lower.children, lower.count, lower.leaves, lower.least = (
                node.children, node.count, node.leaves, node.least)
            del self.handles[node.keys[fattest(node.start, node.end)]]
            node.end, node.count, node.leaves, node.least = shared, 0, 0, None
            node.children = {lower.keys[shared + 1]: lower}
            self.hang(lower)
            self.hang(node)
        if shared + 1 < len(keys):
            leaf = Node(shared, len(keys) - 1, keys, chars)
            node.children[keys[shared + 1]] = leaf
            self.hang(leaf)
            self.turns += leaf.end - leaf.start
            node = leaf
        node.count += count
        node.leaves += leaves
        node.least = least if node.least is None else min(node.least, least)

    def expand(self) -> Iterator[tuple]:
        """Each prefix with its parent, length, and sums over all that begins with it."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            for child in node.children.values():
                node.count += child.count
                node.leaves += child.leaves
                node.saved += child.saved
                node.least = child.least if node.least is None else min(node.least, child.least)
            for length in range(node.end, node.start, -1):
                node.saved += node.count * node.chars[length - 1]
                yield (node.keys[length], node.keys[length - 1], length, node.count, node.leaves,
                       node.saved, node.least)
        yield ROOT, None, 0, self.root.count, self.root.leaves, self.root.saved, self.root.least


NODES = "key binary, parent binary, depth bigint, count bigint, leaves bigint, saved bigint, least bigint"


def expand_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the tries of ``(id, keys, chars, length, count, leaves)`` rows.

    A row's first ``length`` turns are inserted with its count and leaves.
    """
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 5]
    names = [field.split()[0] for field in NODES.split(", ")]

    def nodes(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in trie.expand():
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    trie = ZFastTrie()
    for batch in batches:
        for i, keys, chars, length, count, leaves in zip(*[c.to_pylist() for c in batch.columns]):
            end = (length + 1) * DIGEST
            trie.insert([keys[at:at + DIGEST] for at in range(0, end, DIGEST)], chars, count, leaves, i)
            if trie.turns >= TURNS_AT_ONCE:
                yield from nodes(trie)
                trie = ZFastTrie()
    if trie.root.children or trie.root.least is not None:
        yield from nodes(trie)


def hash_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its texts, comma-joined; rows arrive sorted by key and place."""
    current, state = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == current:
                state.update(b"," + text.encode())
            else:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])],
                                         ["key", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """``key`` and the SHA-256 of its ids in numerical order, comma-joined.

    Ids are joined into texts where a sort by key and id puts them, so a key that a third of all
    conversations end at is spread over tasks; only its few long texts are hashed one after another.
    """
    sorted_ids = ends.repartitionByRange("key", "id").withColumn("slice", F.spark_partition_id())
    texts = sorted_ids.groupBy("key", "slice").agg(F.array_join(
        F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    in_order = texts.repartition("key").sortWithinPartitions("key", "slice").select("key", "ids")
    return in_order.mapInArrow(hash_in_order, "key binary, ends_sha256 string")


def turn_digest(turn: Column) -> Column:
    """128 bits of a turn's role and text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id",
                turns_column: str = "turns") -> DataFrame:
    """All nodes of the trie of ``conversations``, one row each with an integer id and its turns.

    Turns are an array of structs with ``role`` and ``text``; null ones count as empty. Null ids
    are left out; of rows that share an id one counts, that with the smallest digests. A
    conversation's digests (20 bytes a turn) must fit a task's memory.

    Per node: ``conv_id`` (the smallest that begins with it), ``depth`` (turns), ``parent_conv_id``
    (null for the root), ``n_convs`` (conversations that begin with it), ``n_children``, ``n_leaves``
    (childless nodes from here on), ``saved_tokens`` (characters that need not be read again: each
    node's text once for every conversation but the first, from here on) and ``ends_sha256`` (of the
    ids of the conversations that end here, ascending and comma-joined). No rows give no nodes.

    Of all conversations that begin with a node, the smallest id owns it. So a conversation owns the
    nodes from some depth on, and every text before that depth is one that it need not read again.
    """
    spark = conversations.sparkSession
    turns = F.coalesce(F.col(quoted(turns_column)), F.array())
    digests = conversations.where(F.col(quoted(id_column)).isNotNull()).select(
        F.col(quoted(id_column)).cast("bigint").alias("id"),
        F.transform(turns, lambda t: F.length(F.coalesce(t["text"], F.lit("")))).alias("chars"),
        F.aggregate(turns, F.lit(b""), lambda all_, t: F.concat(all_, turn_digest(t))).alias("digests"))
    keys = map_texts(digests, "digests", lambda: chain_digests, "keys binary", ["id", "chars"])
    one = keys.groupBy("id").agg(F.min(F.struct("keys", "chars")).alias("c")).select("id", "c.*")
    with scratch_table(spark, one, "conversation-keys") as convs:
        n_turns = F.size("chars").cast("bigint")
        every = convs.select("id", "keys", "chars", n_turns.alias("length"), F.lit(1).alias("count"),
                             F.lit(0).alias("leaves"))
        merged = every.mapInArrow(expand_tries, NODES).groupBy("key").agg(
            F.min("parent").alias("parent"), F.min("depth").alias("depth"),
            F.sum("count").alias("n_convs"), F.min("least").alias("conv_id"))
        with scratch_table(spark, merged, "prefix-nodes") as nodes:
            children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(
                F.count(F.lit(1)).alias("n_children"))
            nodes = nodes.join(children, "key", "left").withColumn(
                "n_children", F.coalesce("n_children", F.lit(0)))
            owners = nodes.groupBy(F.col("conv_id").alias("id")).agg(
                F.count_if(F.col("depth") > 0).alias("owned"),
                F.max_by(F.col("n_children") == 0, "depth").alias("ends_in_leaf"))
            known = convs.join(owners, "id", "left")
            not_owned = n_turns - F.coalesce("owned", F.lit(0))
            again = known.select("id", "keys", "chars", F.explode(F.array(
                F.struct(not_owned.alias("length"), F.lit(1).alias("count"), F.lit(0).alias("leaves")),
                F.struct(n_turns.alias("length"), F.lit(0).alias("count"),
                         F.coalesce(F.col("ends_in_leaf"), F.lit(False)).cast("int").alias("leaves"))
            )).alias("part")).select("id", "keys", "chars", "part.*")
            sums = again.mapInArrow(expand_tries, NODES).groupBy("key").agg(
                F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
            last = F.substring("keys", F.length("keys") - DIGEST + 1, F.lit(DIGEST))
            ends = digest_ends(convs.select(last.alias("key"), "id"))
            parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
            return (nodes.join(sums, "key").join(ends, "key", "left").join(parents, "parent", "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint())


def gather_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from ``(conv_id, turn, role, text)`` rows, in order of turn, nulls first.

    Null roles and texts become empty; turns of one number are ordered by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
