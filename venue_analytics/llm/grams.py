"""Scoring texts under backing-off byte models, several models at once.

A model says what the next byte costs, in bits, after up to four earlier bytes. The
five bytes together fit one integer, so a text's cost is a table look-up per byte,
summed in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

ORDER = 5
SLOTS = 1 << 20
CHUNK_BYTES = 1 << 20
_TIMES = np.uint64(0x9E3779B97F4A7C15)


def grams_of(data: np.ndarray) -> np.ndarray:
    """For every byte, it and the four before it as one integer; spaces stand before the text."""
    padded = np.full(len(data) + ORDER - 1, 32, np.uint64)
    padded[ORDER - 1:] = data
    total = np.zeros(len(data), np.uint64)
    for k in range(ORDER):
        total = (total << np.uint64(8)) | padded[k:k + len(data)]
    return total


def suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & np.uint64((1 << (8 * length)) - 1)


class BackoffModel:
    """Costs of seen grams and of backing off from seen contexts, by length.

    ``seen[k]`` holds sorted grams of k bytes and the cost of their last byte;
    ``escape[k]`` holds sorted contexts of k bytes and the cost of leaving them.
    """

    def __init__(self, seen: dict[int, tuple[np.ndarray, np.ndarray]],
                 escape: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        self.seen, self.escape = seen, escape

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of every gram."""
        total = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for k in range(ORDER, 0, -1):
            g = suffixes(grams[open_], k)
            at, hit = _find(self.seen.get(k), g)
            total[open_[hit]] += self.seen[k][1][at[hit]] if hit.any() else 0
            open_, g = open_[~hit], g[~hit]
            if not len(open_):
                return total
            at, hit = _find(self.escape.get(k - 1), g >> np.uint64(8))
            if hit.any():
                total[open_[hit]] += self.escape[k - 1][1][at[hit]]
        total[open_] += 8  # any byte at all
        return total


def _find(table: tuple[np.ndarray, np.ndarray] | None,
          keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if table is None or not len(table[0]):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return at, table[0][at] == keys


class Scorer:
    """Sums of costs over texts, remembering the costs of recent grams in a fixed table."""

    def __init__(self, costs: Callable[[np.ndarray], np.ndarray], models: int) -> None:
        self.costs = costs
        self.keys = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.zeros((SLOTS, models), np.float32)

    def _look_up(self, grams: np.ndarray) -> np.ndarray:
        slot = (grams * _TIMES) >> np.uint64(44)
        found = self.values[slot]
        missed = (self.keys[slot] != grams).nonzero()[0]
        if len(missed):
            new, where = np.unique(grams[missed], return_inverse=True)
            costs = self.costs(new).astype(np.float32)
            found[missed] = costs[where]
            slot = (new * _TIMES) >> np.uint64(44)
            self.keys[slot] = new
            # Where two new grams share a slot, the costs must be the last key's, too.
            kept = self.keys[slot] == new
            self.values[slot[kept]] = costs[kept]
        return found

    def totals(self, texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """The summed costs of every text, a value for each model."""
        for pile in _piles(texts):
            sizes = [len(t) for t in pile]
            total = np.zeros((len(pile), self.values.shape[1]))
            if len(pile) == 1:  # a long text is cut, each part seeing the bytes before it
                grams = grams_of(pile[0])
                for low in range(0, len(grams), CHUNK_BYTES):
                    total[0] += self._look_up(grams[low:low + CHUNK_BYTES]).sum(0, np.float64)
            elif sum(sizes):
                found = self._look_up(np.concatenate([grams_of(t) for t in pile]))
                full = np.array(sizes) > 0
                starts = (np.cumsum(sizes) - sizes)[full]
                total[full] = np.add.reduceat(found, starts, axis=0, dtype=np.float64)
            yield from total


def _piles(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    pile: list[np.ndarray] = []
    size = 0
    for text in texts:
        if pile and size + len(text) > CHUNK_BYTES:
            yield pile
            pile, size = [], 0
        pile.append(text)
        size += len(text)
    if pile:
        yield pile


def count_grams(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the texts and how often each occurs."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for pile in _piles(texts):
        new, n = np.unique(np.concatenate([grams_of(t) for t in pile]), return_counts=True)
        keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n]), len(keys)).astype(np.int64)
    return keys, counts
