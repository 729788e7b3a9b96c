"""Column functions for text: tokens, post cleaning, hashtags, URLs and literals.

All of these are built-in Spark expressions (Java regular expressions), so they run
inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---- post cleaning rules, applied in this order; each deletes every match ----
# (Java regular expressions: \s is space, tab, LF, VT, FF or CR; . matches no line break.)
# (1) web addresses; the dots are deliberately unescaped, so a long address takes the
#     rest of the line with it while a short link goes alone.
URL_RULE = r"(https?|ftp)://(www\d?|[a-zA-Z0-9]+)?.[a-zA-Z0-9-]+(\:|.)([a-zA-Z0-9.]+|(\d+)?)([/?:].*)?"
# (2) written-out byte escapes: backslash, x, then letter-digit, digit-letter,
#     digit-digit, letter-letter, in four passes.
BYTE_ESCAPE_RULES = (r"\\x[a-z][0-9]", r"\\x[0-9][a-z]", r"\\x[0-9][0-9]", r"\\x[a-z][a-z]")
# (3) every ASCII digit and the characters ! $ % ^ & * ? , . ; " / ( ) : -
DIGIT_PUNCT_RULE = r'[0-9!$%^&*?,.;"/():\-]'
# (4) the literals b'RT, b' and '
QUOTE_LITERALS = ("b'RT", "b'", "'")
# (5) shortest runs from http, @ and www through the next whitespace character
RUN_RULES = (r"http.*?\s", r"@.*?\s", r"www.*?\s")
# (6) the literals \n (backslash, n), quot and amp
WORD_LITERALS = ("\\n", "quot", "amp")
# (7) a mention at the start or after whitespace, with that whitespace
MENTION_RULE = r"(?:\s|\A)@+[A-Za-z0-9_-]+"

HASHTAG_PATTERN = r"#[A-Za-z0-9_]+"
PLAIN_HASHTAG_PATTERN = r"#[A-Za-z0-9]+"
WEB_ADDRESS_PATTERN = r"""(https?://|www\.)[^\s'"]+"""


def _delete(col: Column, pattern: str) -> Column:
    return F.regexp_replace(col, pattern, "")


def _delete_literal(col: Column, literal: str) -> Column:
    return F.replace(col, F.lit(literal), F.lit(""))


# The rules as one ordered table: (kind, pattern or literal, a substring that every
# match contains). A rule cannot change text lacking its substring, so it is skipped.
CLEANING_STEPS = (
    ("regex", URL_RULE, "://"),
    *(("regex", rule, "\\x") for rule in BYTE_ESCAPE_RULES),
    ("regex", DIGIT_PUNCT_RULE, None),
    *(("literal", text, text) for text in QUOTE_LITERALS),
    ("regex", RUN_RULES[0], "http"),
    ("regex", RUN_RULES[1], "@"),
    ("regex", RUN_RULES[2], "www"),
    *(("literal", text, text) for text in WORD_LITERALS),
    ("regex", MENTION_RULE, "@"),
)


def cleaning_step(col: Column, kind: str, pattern: str) -> Column:
    """Delete every match of one cleaning rule."""
    return _delete(col, pattern) if kind == "regex" else _delete_literal(col, pattern)


def _guarded(kind: str, pattern: str, needle: str):
    def step(text: Column) -> Column:
        return F.when(text.contains(needle), cleaning_step(text, kind, pattern)).otherwise(text)

    return step


def clean_post(col: Column | str) -> Column:
    """Clean a collected post line by the fixed, ordered deletion rules.

    Whitespace is never trimmed or collapsed, so the result keeps leftover spaces.
    A rule runs only when the text holds its substring (a cheap scan instead of a
    regex pass). To test and use the previous step's text without writing its
    expression twice, each step binds it once as a lambda variable
    (``transform(array(text), ...)[0]``), so the expression grows linearly with the
    number of rules.
    """
    c = F.col(col) if isinstance(col, str) else col
    for kind, pattern, needle in CLEANING_STEPS:
        if needle is None:
            c = cleaning_step(c, kind, pattern)
        else:
            c = F.transform(F.array(c), _guarded(kind, pattern, needle))[0]
    return F.lower(c)


def hashtags(col: Column | str, pattern: str = HASHTAG_PATTERN) -> Column:
    """Every match of ``pattern`` left to right, repeats kept (array<string>)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def is_plain_hashtag(col: Column | str) -> Column:
    """True when the tag wholly matches ``#[A-Za-z0-9]+`` (tags holding ``_`` fail)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A#[A-Za-z0-9]+\z")


def strip_hashtags(col: Column | str) -> Column:
    """Delete every ``#[A-Za-z0-9]+`` so words inside tags carry no sentiment."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, PLAIN_HASHTAG_PATTERN, "")


def web_addresses(col: Column | str) -> Column:
    """Every maximal web address (scheme or ``www.``) in the text, left to right."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(WEB_ADDRESS_PATTERN), 0)


def is_post_literal(col: Column | str) -> Column:
    """True for a written-out bytes literal: ``b'...'`` or ``b"..."``, 3 chars or more."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) >= 3) & (
        (c.startswith("b'") & c.endswith("'")) | (c.startswith('b"') & c.endswith('"')))


def space_tokens(col: Column | str) -> Column:
    """Non-empty pieces of the text split at every single space (array<string>).

    Tabs and other characters stay inside tokens and case is kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, " ", -1), lambda t: t != "")


def whitespace_tokens(col: Column | str) -> Column:
    """Non-empty pieces of the text split on runs of ASCII whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, r"[ \t\n\x0B\f\r]+", -1), lambda t: t != "")


def is_alpha_word(col: Column | str, min_len: int = 5) -> Column:
    """Wholly ``[A-Za-z]+`` and at least ``min_len`` characters long."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A[A-Za-z]+\z") & (F.length(c) >= min_len)


def is_digit_token(col: Column | str) -> Column:
    """Wholly ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A[0-9]+\z")
