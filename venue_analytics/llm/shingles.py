"""Vectorised hashing of the words of a text, on its UTF-8 bytes.

A word's hash is a polynomial over its bytes modulo 2**64, read off running sums,
so a whole text costs a few numpy passes and no Python loop over words. Long texts
are hashed in blocks cut between words, which bounds the memory.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

WHITESPACE = bytes([32, 9, 10, 11, 12, 13])
#: Everything in ASCII that is not a letter; bytes of other scripts count as letters.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get("up")
    if have is None or len(have) < n:
        n = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def _separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


_TABLES = {s: _separator_table(s) for s in (WHITESPACE, NON_LETTERS)}


def word_hashes(text: str | None, separators: bytes = WHITESPACE) -> np.ndarray:
    """The 64-bit hashes of a text's words in order, with A-Z lower-cased; none for NULL."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    table = _TABLES[separators]
    parts, low = [], 0
    while low < len(data):
        high = low + BLOCK_BYTES
        if high < len(data):
            gap = table[data[low:high]].nonzero()[0]
            while not len(gap) and high < len(data):
                high += BLOCK_BYTES
                gap = table[data[low:high]].nonzero()[0]
            high = low + int(gap[-1]) + 1 if len(gap) else len(data)
        parts.append(_block_hashes(data[low:high], table))
        low = high
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _block_hashes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~table[data]
    edges = np.diff(inside).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of every run of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    runs = max(1, len(h) - words + 1)
    total = np.full(runs, np.uint64(min(words, len(h))))
    for k in range(min(words, len(h))):
        total = mix(total * np.uint64(31) + h[k:k + runs])
    return np.unique(total)


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted distinct arrays."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small):
        return 0, len(large)
    at = np.searchsorted(large, small)
    at[at == len(large)] = len(large) - 1
    shared = int((large[at] == small).sum())
    return shared, len(a) + len(b) - shared
