"""Vectorised 64-bit hashes of words and word shingles in one text.

A word's hash is the sum over its bytes of ``byte_key * place_key`` (mod 2**64), both keys
drawn from a fixed mixing function, so it depends only on the word and is the same in every
task. A shingle's hash mixes the hashes of its consecutive words.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def keys(n: int, seed: int) -> np.ndarray:
    """The first ``n`` members of the key series named by ``seed``."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


def lower_byte_keys(seed: int) -> np.ndarray:
    """One key per byte value; A-Z share the keys of a-z."""
    table = keys(256, seed)
    table[65:91] = table[97:123]
    return table


BYTE_KEYS = lower_byte_keys(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True
PLACE_KEYS = keys(256, 2)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of ``text`` (split at ASCII white space), in order.

    ASCII letters count in lower case. An empty or blank text gives an empty array.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    places = PLACE_KEYS if longest <= len(PLACE_KEYS) else keys(longest, 2)
    letters = data[inside[1:-1]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(BYTE_KEYS[letters] * places[place], first))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, in order.

    With fewer words the whole sequence is one shingle; without words there is none.
    """
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    width = min(size, n)
    factors = keys(width, 3 + width) | np.uint64(1)
    total = np.zeros(n - width + 1, np.uint64)
    for i in range(width):
        total += words[i:n - width + 1 + i] * factors[i]
    return mix(total)
