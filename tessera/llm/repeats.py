"""Removing long strings that occur more than once in a corpus, exactly.

A string of ``length`` bytes that starts at two places is a match. Suffixes are sorted only
where matches are possible:

* In every window of ``length`` bytes the place with the smallest hash of the next ``GRAM``
  bytes is its anchor. Equal windows have their anchors at the same distance, so each match is
  a match around two anchors with equal grams, and only anchors whose gram repeats matter.
* Around such an anchor a context is cut out that holds all windows it can belong to. Equal
  contexts match as a whole and are kept once.
* The different contexts of a gram are sorted by what follows the anchor and by what precedes
  it, read backwards. The sort is deep-shallow: multikey quicksort to a shallow depth, then a
  blind trie for each group that still agrees. Common prefixes of neighbours in both orders
  tell for every window whether another context holds it too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, quoted, sent_if_small, sorted_groups
from tessera.llm.hashing import keys
from tessera.llm.scratch import scratch_table
from tessera.sources.tables import read_table

LENGTH = 400
GRAM = 32
SHALLOW_DEPTH = 8
BLOCK_CONTEXTS = 8_192
# Tables of at most about so many bytes are sent to all tasks, larger ones are shuffled.
MAX_SENT_BYTES = 256 << 20
ROW_BYTES = 64
PLACE_BITS = 23
# Two hashes name a row; one would name two rows alike in tables of billions.
ROW = ["row", "row2"]
GRAM_KEYS = keys(256, 21)
GRAM_FACTORS = keys(8, 22) | np.uint64(1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` bytes, by doubling the length of the hashed runs."""
    hashes, width, step = GRAM_KEYS[data], 1, 0
    while width < GRAM:
        hashes = hashes[:-width] * GRAM_FACTORS[step] + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width, step = 2 * width, step + 1
    return hashes * GRAM_FACTORS[step]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of all windows of ``length`` bytes: places, ascending, and gram hashes."""
    width = length - GRAM + 1
    places, grams = [], []
    piece = 1 << PLACE_BITS
    for base in range(0, max(0, len(text) - length + 1), piece - width):
        data = np.frombuffer(text, np.uint8, min(piece + GRAM - 1, len(text) - base), base)
        if len(data) < length:
            break
        hashes = gram_hashes(data)
        low = np.uint64((1 << PLACE_BITS) - 1)
        marked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        found = np.unique(window_minima(marked, width) & low).astype(np.int64)
        places.append(found + base)
        grams.append(hashes[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    found, first = np.unique(np.concatenate(places), return_index=True)
    return found, np.concatenate(grams)[first]


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:  # a and b agree up to low and differ before high + 1
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blind_trie_order(strings: Sequence[bytes], group: list[int]) -> list[int]:
    """``group`` in the order of its strings, by inserting them into a blind trie.

    Inner nodes are pairs of the depth at which strings differ and the children by byte (empty
    behind a string's end). The way down compares only those bytes; one comparison with the leaf
    reached then tells where the new string branches off.
    """
    root: list | int = group[0]
    for new in group[1:]:
        string, node = strings[new], root
        while isinstance(node, list):
            depth, children = node
            node = children.get(string[depth:depth + 1], next(iter(children.values())))
        leaf = strings[node]
        depth = common_prefix(string, leaf)
        parent, node = None, root
        while isinstance(node, list) and node[0] < depth:
            parent, node = node, node[1][string[node[0]:node[0] + 1]]
        if isinstance(node, list) and node[0] == depth:
            node[1][string[depth:depth + 1]] = new
            continue
        fork = [depth, {leaf[depth:depth + 1]: node, string[depth:depth + 1]: new}]
        if parent is None:
            root = fork
        else:
            parent[1][string[parent[0]:parent[0] + 1]] = fork
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [node[1][head] for head in sorted(node[1], reverse=True)]
        else:
            order.append(node)
    return order


def deep_shallow_order(strings: Sequence[bytes], depth: int = 0) -> list[int]:
    """The numbers of distinct ``strings`` in lexicographic order; all agree up to ``depth``."""
    order: list[int] = []
    deepest = depth + SHALLOW_DEPTH
    stack = [(list(range(len(strings))), depth)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= deepest:
            order += blind_trie_order(strings, group)
        else:
            heads = [strings[i][depth:depth + 1] for i in group]
            pivot = heads[len(heads) // 2]
            stack.append(([i for i, h in zip(group, heads) if h > pivot], depth))
            stack.append(([i for i, h in zip(group, heads) if h == pivot], depth + 1))
            stack.append(([i for i, h in zip(group, heads) if h < pivot], depth))
    return order


def neighbours(strings: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order, and the common prefix of each string in it with the one before."""
    order = deep_shallow_order(strings, depth)
    return np.array(order), np.array(
        [0, *[common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]])


def shared_windows(before: list[bytes], after: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Which windows around an anchor occur in several contexts.

    ``before`` holds what precedes the anchor, backwards, and ``after`` what follows it. Yields
    (context, from, to), relative to the anchor: what its shared windows cover. As all of them
    hold the anchor's gram, this is one stretch.
    """
    most = length - GRAM  # the farthest that a window starts before its anchor
    if len(after) == 2:
        left, right = min(common_prefix(*before), most), common_prefix(*after)
        if left + right >= length:
            yield 0, -left, right
            yield 1, -left, right
        return
    n = len(after)
    lefts, rights = np.array([len(b) for b in before]), np.array([len(a) for a in after])
    # Contexts may be equal on one side; the sort wants distinct strings.
    classes = []
    for side, depth in ((before, 0), (after, GRAM)):
        distinct = list(dict.fromkeys(side))
        number = {s: i for i, s in enumerate(distinct)}
        order, shared = neighbours(distinct, depth)
        rank = np.empty(len(distinct), np.int64)
        rank[order] = np.arange(len(distinct))
        classes.append((rank[[number[s] for s in side]], shared))
    (left_rank, left_shared), (right_rank, right_shared) = classes
    # Between these distances the windows of all contexts fall into the same classes.
    turns = np.unique(np.concatenate([[0, most + 1], left_shared + 1, length - right_shared,
                                      lefts + 1, length - rights]))
    turns = turns[(turns >= 0) & (turns <= most + 1)]
    near, far = np.full(n, length), np.full(n, -1)
    for back, end in zip(turns, turns[1:]):
        whole = np.flatnonzero((lefts >= back) & (rights >= length - back))
        if len(whole) > 1:
            left = np.cumsum(left_shared < back)[left_rank[whole]]
            right = np.cumsum(right_shared < length - back)[right_rank[whole]]
            _, kind, size = np.unique(left * (len(right_shared) + 1) + right,
                                      return_inverse=True, return_counts=True)
            shared = whole[size[kind] > 1]
            near[shared] = np.minimum(near[shared], back)
            far[shared] = end - 1
    for i in np.flatnonzero(far >= 0).tolist():
        yield i, -int(far[i]), length - int(near[i])


def cut_contexts(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """One row per place: row, row2, place, key1, key2, gram, back, size and, once a task, the context."""
    fields = ("row bigint, row2 bigint, place bigint, key1 bigint, key2 bigint, gram bigint, back bigint, "
              "size bigint, context binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        sent: set[bytes] = set()
        names = [f.split()[0] for f in fields.split(", ")]
        for batch in batches:
            for row, row2, text, found in zip(*[c.to_pylist() for c in batch.columns]):
                made = []
                for place in sorted(set(found)):
                    start = max(0, place - (length - GRAM))
                    context = text[start:place + length]
                    key = xxhash.xxh3_128_digest(context, place - start)
                    gram = xxhash.xxh3_64_intdigest(text[place:place + GRAM]) - (1 << 63)
                    made.append((row, row2, place, int.from_bytes(key[:8], "little", signed=True),
                                 int.from_bytes(key[8:], "little", signed=True), gram, place - start,
                                 len(context), None if key in sent else context))
                    sent.add(key)
                kinds = [*[pa.int64()] * 8, pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*made), kinds)], names)

    texts = docs.join(places, ROW).select(*ROW, "text", "places")
    return texts.mapInArrow(run, fields)


def compare_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Stretches of contexts that other contexts of their gram share: keys, from and to."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, 3):
            unique = {(a, b): (back, context) for a, b, back, context in zip(
                *[block.column(i).to_pylist() for i in range(3, 7)])}
            if len(unique) < 2:
                continue
            names = list(unique)
            found = list(shared_windows([c[:back][::-1] for back, c in unique.values()],
                                        [c[back:] for back, c in unique.values()], length))
            if found:
                rows = [(*names[i], start, end) for i, start, end in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["key1", "key2", "start", "end"])

    several = contexts.groupBy("gram").agg(F.count("*").alias("n")).where(f"n > {BLOCK_CONTEXTS}")
    parts = several.select("gram", F.ceil(F.col("n") / BLOCK_CONTEXTS).cast("int").alias("parts"))
    count = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.col("key1"), count).cast("int")
    blocks = (contexts.join(sent_if_small(parts, MAX_SENT_BYTES // ROW_BYTES), "gram", "left")
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
              .select("gram", F.least("own", "other").alias("left"),
                      F.greatest("own", "other").alias("right"), "key1", "key2", "back", "context"))
    names = ["gram", "left", "right"]
    return blocks.repartition(*names).sortWithinPartitions(*names).mapInArrow(
        run, "key1 bigint, key2 bigint, start bigint, end bigint")


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, ascending."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def sent_if_light(df: DataFrame, numbers: str) -> DataFrame:
    """``df``, marked for sending to all tasks if it is small enough with its lists of numbers."""
    size = df.agg(F.sum(ROW_BYTES + 8 * F.size(numbers).cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= MAX_SENT_BYTES else df


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that also start elsewhere.

    All places count, those in the same text and overlapping ones included, and are judged on
    the input. Columns: the id, ``n_bytes``, ``spans`` (maximal removed runs, start and end in
    bytes) and ``kept``, the remaining bytes, which may split a character. ``length`` is at
    least 64. A null text is empty; texts shorter than ``length`` stay whole; repeated rows
    are copies of each other. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(quoted(text_column)).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(quoted(id_column)).alias("id"), text.alias("text"))
    rows = rows.select("*", F.xxhash64("id", "text").alias("row"), F.xxhash64("text", "id").alias("row2"))

    def find() -> Callable[[bytes], tuple]:
        def found(one: bytes) -> tuple:
            places, grams = anchors(one, length)
            return ([{"place": p, "gram": g} for p, g in zip(places.tolist(),
                                                             grams.view(np.int64).tolist())],)
        return found

    found = (map_texts(rows, "text", find, "found array<struct<place:bigint, gram:bigint>>", ROW)
             .select(*ROW, F.inline("found")))
    # Stored first, so that adaptive execution can divide a gram found very often in the join.
    repeated = (found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
                .checkpoint())
    places = (found.join(repeated, "gram").groupBy(*ROW)
              .agg(F.collect_set(F.col("place").cast("int")).alias("places")).checkpoint())
    cut = cut_contexts(rows, sent_if_light(places, "places"), length)
    with scratch_table(spark, cut, "contexts") as cuts:
        copies = (cuts.groupBy("key1", "key2", "back", "size").agg(F.count("*").alias("n"))
                  .where(f"n > 1 and size >= {length}")
                  .select("key1", "key2", (-F.col("back")).alias("start"),
                          (F.col("size") - F.col("back")).alias("end")))
        shared = compare_contexts(cuts.where("context is not null"), length).unionByName(copies)
        stretches = shared.groupBy("key1", "key2").agg(F.min("start").alias("start"),
                                                       F.max("end").alias("end")).checkpoint()
        # One number for each span keeps the table small enough to send.
        span = (F.col("place") + F.col("start")) * (1 << 32) + F.col("place") + F.col("end")
        spans = (cuts.select(*ROW, "place", "key1", "key2").join(stretches, ["key1", "key2"])
                 .groupBy(*ROW).agg(F.collect_set(span).alias("spans")).checkpoint())
    joined = rows.join(sent_if_light(spans, "spans"), ROW, "left").select("id", "text", "spans")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for one, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = merge_spans(divmod(s, 1 << 32) for s in spans or ())
                edges = [0, *[x for span in gone for x in span], len(one)]
                kept = b"".join(one[a:b] for a, b in zip(edges[::2], edges[1::2]))
                made.append((len(one), [{"start": a, "end": b} for a, b in gone], kept))
            if made:
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(c, kind) for c, kind in zip(
                        zip(*made), (pa.int64(), span, pa.binary()))]],
                    [id_column, "n_bytes", "spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(run, f"{quoted(id_column)} {kind}, n_bytes bigint, "
                                  "spans array<struct<start:bigint, end:bigint>>, kept binary")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
