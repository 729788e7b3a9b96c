"""Finding secrets in whole texts: known forms, and strings that pass a randomness battery.

Known forms (assignments to names such as ``password``, access keys, long hex runs) are found
by pattern. Any other long string of key characters is tested: its encoding is inferred, and
it is reported when

* it is much likelier as a draw from that encoding's alphabet than as an ordinary string, such
  as a name or a path, and
* neither its symbol counts (chi-squared), nor the runs test, nor the serial correlation of
  neighbouring symbols speaks against a uniform draw.

An ordinary string keeps to one class of characters for a while and prefers some letters. By
Markov's inequality, one that follows this model is x times likelier as a random draw with a
chance of at most 1 / x. How large x must be depends on how many strings were tested: a first
pass counts the tested strings of the whole table by encoding, length and evidence, and each
encoding and length gets the lowest limit at which at most a share of FALSE_SHARE of the reported
strings is expected to be ordinary. A key's verdict therefore hangs on the table, not on its text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, quoted, unused_name
from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Alphabets by name, the narrowest first. Strings of digits or of letters of one case alone
# are numbers and words; they belong to no encoding here.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "base62": UPPER + LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
RANK = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}

# The share of ordinary strings accepted among those reported of one encoding and length.
FALSE_SHARE = 0.01
# Longer strings share the limit of this length, and stronger evidence counts as this much.
LONGEST, STRONGEST = 64, 60
UNIFORM_LEVEL = 0.001
# Ordinary strings, as counted in the names and paths of source code: how often (in thousandths)
# a character of one class follows one of another, and each character's share of its class.
CLASSES = {"upper": UPPER, "lower": LOWER, "digit": DIGITS, "mark": "/-_+"}
FOLLOWING = {
    "upper": (307, 608, 37, 48),
    "lower": (96, 835, 15, 54),
    "digit": (93, 94, 697, 115),
    "mark": (234, 596, 156, 13),
}
LETTER_SHARES = (75, 15, 48, 41, 117, 22, 18, 17, 72, 2, 7, 41, 34, 65, 70, 41, 3, 75, 70, 84, 30, 11,
                 8, 13, 18, 4)
SHARES = {
    "upper": LETTER_SHARES,
    "lower": LETTER_SHARES,
    "digit": (102, 166, 120, 101, 107, 80, 100, 69, 80, 72),
    "mark": (343, 128, 515, 4),
}
CLASS_OF = {c: name for name, letters in CLASSES.items() for c in letters}
LOG_SHARE = {c: math.log(share / 1000) for name, letters in CLASSES.items()
             for c, share in zip(letters, SHARES[name])}
LOG_FOLLOWING = {(a, b): math.log(share / 1000) for a, row in FOLLOWING.items()
                 for b, share in zip(CLASSES, row)}

FIELDS = "spans array<struct<kind:string, start:bigint, end:bigint>>"
TESTED = "tested array<struct<encoding:string, length:int, evidence:int>>"
# The least evidence that a string of an encoding and length needs.
Limits = Mapping[tuple[str, int], int]


def below(z: float) -> float:
    """The standard normal distribution function."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def infer_encoding(string: str) -> str | None:
    """The narrowest encoding whose alphabet holds the string, if it mixes character classes."""
    body = string.rstrip("=")
    classes = sum((any(c in UPPER for c in body), any(c in LOWER for c in body),
                   any(c in DIGITS for c in body)))
    if classes < 2:
        return None
    return next((name for name, rank in RANK.items() if all(c in rank for c in body)), None)


def random_evidence(body: str, size: int) -> float:
    """How much likelier ``body`` is as a draw from ``size`` symbols than as ordinary (logarithm)."""
    classes = [CLASS_OF[c] for c in body]
    ordinary = sum(LOG_SHARE[c] for c in body) - math.log(len(CLASSES))
    ordinary += sum(LOG_FOLLOWING[pair] for pair in zip(classes, classes[1:]))
    return -len(body) * math.log(size) - ordinary


def uniform_p(ranks: list[int], size: int) -> float:
    """How likely a uniform draw has symbol counts as uneven as these (chi-squared).

    Taken from the normal approximation with the statistic's exact mean and variance.
    """
    n = len(ranks)
    statistic = size / n * sum(c * c for c in Counter(ranks).values()) - n
    return below((size - 1 - statistic) / math.sqrt(2 * (size - 1) * (n - 1) / n))


def order_p(ranks: list[int], size: int) -> float:
    """The smaller p-value, doubled, of the runs test and of the lag-one serial correlation."""
    n = len(ranks)
    high = [r >= size / 2 for r in ranks]
    up = sum(high)
    down = n - up
    if not up or not down:
        return 0.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 2 * up * down / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centre = sum(ranks) / n
    off = [r - centre for r in ranks]
    power = sum(x * x for x in off)
    serial = sum(a * b for a, b in zip(off, off[1:])) / power * math.sqrt(n)
    return min(1.0, 4 * min(below(-abs(runs - mean) / spread), below(-abs(serial))))


def judge(string: str) -> tuple[str, int, int] | None:
    """The string's encoding, length and evidence of being random; None if it has no encoding.

    The evidence is a whole logarithm. It is 0 for a string that fails one of the tests.
    """
    name = infer_encoding(string)
    if name is None:
        return None
    body, rank = string.rstrip("="), RANK[name]
    length = min(len(body), LONGEST)
    evidence = min(math.floor(random_evidence(body, len(rank))), STRONGEST)
    if evidence <= 0:
        return name, length, 0
    ranks = [rank[c] for c in body]
    uniform = min(uniform_p(ranks, len(rank)), order_p(ranks, len(rank))) >= UNIFORM_LEVEL
    return name, length, evidence if uniform else 0


def least_evidence(counts: Iterable[tuple[int, int]]) -> int:
    """The lowest limit that keeps to FALSE_SHARE, from ``(evidence, strings)`` of all tested.

    Of ``n`` ordinary strings, at most ``n / exp(limit)`` are expected to reach a limit.
    """
    strings = dict(counts)
    tested, reached = sum(strings.values()), 0
    best = STRONGEST + 1
    for limit in range(STRONGEST, 0, -1):
        reached += strings.get(limit, 0)
        if tested * math.exp(-limit) <= FALSE_SHARE * reached:
            best = limit
    return best


# For a string that is judged alone.
ALONE = least_evidence([(STRONGEST, 1)])


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """The secrets of known form as (kind, start, end); matches of one kind don't overlap."""
    known = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    known += [("access", *m.span()) for m in ACCESS.finditer(text)
              if m.end() - m.start() >= LEAST_ACCESS]
    return known + [("hex", *m.span()) for m in HEX.finditer(text)]


def judged_strings(text: str, known: list[tuple[str, int, int]]
                   ) -> list[tuple[int, int, tuple[str, int, int]]]:
    """Start, end and judgement of each string with an encoding that lies in no known secret."""
    found = [(*m.span(), judge(m[0])) for m in CANDIDATE.finditer(text)
             if not any(s <= m.start() and m.end() <= e for _, s, e in known)]
    return [f for f in found if f[2]]


def find_secrets(text: str, limits: Limits | None = None) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start, then kind.

    ``limits`` comes from ``evidence_limits``; without it each string is judged alone.
    """
    limits, found = limits or {}, known_secrets(text)
    found += [("random", a, b) for a, b, (name, length, evidence) in judged_strings(text, found)
              if evidence >= limits.get((name, length), ALONE)]
    return sorted(found, key=lambda k: (k[1], KINDS.index(k[0])))


def redact(text: str, mark: str, limits: Limits | None = None) -> str:
    """The text with ``mark`` in place of each stretch covered by secrets."""
    parts, at, end = [], 0, -1
    for _, start, stop in find_secrets(text, limits):
        if start > end:
            if end >= 0:
                at = end
            parts += [text[at:start], mark]
        end = max(end, stop)
    return "".join(parts) + text[max(end, 0):]


def evidence_limits(docs: DataFrame, text_column: str = "text") -> dict[tuple[str, int], int]:
    """The least evidence per encoding and length, from counts over all texts of the table.

    The counts have one row per encoding, length and evidence, however large the table is.
    """
    def build() -> Callable[[bytes], tuple]:
        def judged(text: bytes) -> tuple:
            words = text.decode("utf-8", "replace")
            return ([j for _, _, j in judged_strings(words, known_secrets(words))],)
        return judged

    tested = map_texts(docs, text_column, build, TESTED).select(F.inline("tested"))
    counts: dict[tuple[str, int], list[tuple[int, int]]] = {}
    for name, length, evidence, n in tested.groupBy("encoding", "length", "evidence").count().collect():
        counts.setdefault((name, length), []).append((evidence, n))
    return {key: least_evidence(found) for key, found in counts.items()}


def scan_secrets(docs: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id and ``spans`` (kind, start, end in code points, end exclusive) of each text.

    A null or empty text has no spans; repeated rows each get their result; other columns are
    ignored; an empty table gives an empty result.
    """
    limits = evidence_limits(docs, text_column)

    def build() -> Callable[[bytes], tuple]:
        return lambda text: (find_secrets(text.decode("utf-8", "replace"), limits),)

    return map_texts(docs, text_column, build, FIELDS, [id_column])


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with all its columns, each secret in the texts replaced by ``mark``.

    Null texts stay null and texts without secrets stay as they are.
    """
    limits = evidence_limits(docs, text_column)

    def build() -> Callable[[bytes], tuple]:
        return lambda text: (redact(text.decode("utf-8", "replace"), mark, limits),)

    name = unused_name(docs, "redacted")
    out = map_texts(docs, text_column, build, f"{name} string", docs.columns)
    text = F.when(F.col(quoted(text_column)).isNotNull(), F.col(name))
    return out.withColumn(text_column, text).select(*map(quoted, docs.columns))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form, a digest of their spans, all spans."""
    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined("spans").alias("spans"))
