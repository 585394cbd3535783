"""Vectorised hashing of words and parts of words.

A word is a run of bytes other than space and the controls tab to carriage
return. Hashes of any byte range come from one running sum over the text, so
the cost does not depend on how many words or prefixes are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Regular expression of a word for Spark and Python alike.
WORD = r"[^\x20\x09-\x0D]+"

#: Longer texts are hashed in blocks that end between words.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
EXACT = _codes.copy()
LOWER = _codes.copy()
LOWER[ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]
#: Keeps only the kind of character: small letter, capital, digit, or the mark itself.
SHAPE = _codes.copy()
SHAPE[ord("a"):ord("z") + 1] = SHAPE[0x80:] = _codes[ord("a")]
SHAPE[ord("A"):ord("Z") + 1] = _codes[ord("A")]
SHAPE[ord("0"):ord("9") + 1] = _codes[ord("0")]

_is_space = np.zeros(256, np.int8)
_is_space[[0x20, *range(0x09, 0x0E)]] = 1


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTables:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.size = 0

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            self.size = max(size, 2 * self.size, 1 << 14)
            self.up, self.down = _powers(_BASE, self.size), _powers(_INVERSE, self.size)
        return self.up, self.down


_tables = _PowerTables()


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which every bit affects every other."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of one block of text; ``starts`` and ``ends`` are byte offsets."""

    def __init__(self, raw: np.ndarray) -> None:
        self.raw = raw
        edges = np.flatnonzero(np.diff(_is_space[raw], prepend=1, append=1))
        self.starts, self.ends = edges[::2], edges[1::2]

    def running(self, codes: np.ndarray) -> np.ndarray:
        up, _ = _tables.upto(len(self.raw) + 1)
        sums = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum(codes[self.raw] * up[:len(self.raw)], out=sums[1:])
        return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, equal for equal bytes wherever they stand."""
    _, down = _tables.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_blocks(text: str | None, limit: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of the whole text, in blocks of about ``limit`` bytes cut between words."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    while len(raw) > limit:
        spaces = np.flatnonzero(_is_space[raw[:limit]])
        if not len(spaces):
            spaces = limit + np.flatnonzero(_is_space[raw[limit:]])[:1]
        cut = int(spaces[-1]) + 1 if len(spaces) else len(raw)
        yield Words(raw[:cut])
        raw = raw[cut:]
    if len(raw):
        yield Words(raw)


def word_hashes(text: str | None, codes: np.ndarray = LOWER) -> np.ndarray:
    """One 64-bit hash per word, in order; by default ``A``-``Z`` count as ``a``-``z``."""
    parts = [range_hash(w.running(codes), w.starts, w.ends) for w in word_blocks(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A shorter text has one shingle, its whole word sequence; a text without
    words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out + words[i:i + count]) * np.uint64(_BASE)
    return np.unique(mix(out))
