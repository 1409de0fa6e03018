"""Suffix order of long symbol strings by recursive induction, with queues that spill to disk.

A suffix is settled by the symbols up to the next *leftmost S-type* position (one smaller
than its follower and behind a larger one) and by the order of the suffixes that begin at
such positions. These are at most every second one; named by their symbols they form a
shorter string of the same kind, which is ordered first, by the same function.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np

#: Tuples that a queue holds in memory before it writes a sorted run to disk.
QUEUE_ROWS = 1 << 22


class SuffixQueue:
    """A priority queue of (key, item) tuples that is filled in bulk and then emptied in order.

    Tuples beyond ``rows`` go to disk as sorted runs. Emptying merges the runs a block at a
    time: what is no larger than the smallest block end of any run is final.
    """

    def __init__(self, rows: int | None = None):
        self.rows, self.waiting, self.held, self.runs = rows or QUEUE_ROWS, [], 0, 0
        self.folder: tempfile.TemporaryDirectory | None = None

    def push(self, keys: np.ndarray, items: np.ndarray) -> None:
        for at in range(0, len(keys), self.rows):
            self.waiting.append((keys[at:at + self.rows], items[at:at + self.rows]))
            self.held += len(self.waiting[-1][0])
            if self.held > self.rows:
                self._spill()

    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        keys, items = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
        self.waiting, self.held = [], 0
        order = np.argsort(keys)
        return keys[order], items[order]

    def _spill(self) -> None:
        self.folder = self.folder or tempfile.TemporaryDirectory(prefix="suffixes-")
        for name, values in zip(("keys", "items"), self._sorted(), strict=True):
            np.save(Path(self.folder.name, f"{name}-{self.runs}.npy"), values)
        self.runs += 1

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of keys and items in the order of the keys; the queue is empty afterwards."""
        if not self.folder:
            if self.waiting:
                yield self._sorted()
            return
        if self.waiting:
            self._spill()
        with self.folder as folder:
            runs = [[np.load(Path(folder, f"{name}-{k}.npy"), mmap_mode="r") for name in ("keys", "items")]
                    for k in range(self.runs)]
            at, step = [0] * len(runs), max(1, self.rows // len(runs))
            while live := [k for k, run in enumerate(runs) if at[k] < len(run[0])]:
                bound = min(runs[k][0][min(at[k] + step, len(runs[k][0])) - 1] for k in live)
                for k in live:
                    keys, items = runs[k]
                    end = at[k] + int(np.searchsorted(keys[at[k]:], bound, side="right"))
                    self.waiting.append((np.array(keys[at[k]:end]), np.array(items[at[k]:end])))
                    at[k] = end
                yield self._sorted()
        self.folder = None


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys in order and the index of each."""
    queue = SuffixQueue()
    queue.push(keys, np.arange(len(keys)))
    blocks = list(queue.drain())
    return (np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks])) if blocks else (keys, keys)


def _first_of_equal(keys: np.ndarray) -> np.ndarray:
    """For ordered keys, the index of the first that equals each."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def _refine(rank: np.ndarray, chosen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order the ``chosen`` items by ``keys`` within their equal ranks, which are the number of
    smaller items; returns those that still share their rank."""
    both, order = _in_order((rank[chosen].astype(np.uint64) << np.uint64(32)) | keys.astype(np.uint64))
    first = _first_of_equal(both)
    group = _first_of_equal(both >> np.uint64(32))
    items = chosen[order]
    rank[items] += first - group
    tied = np.zeros(len(items), dtype=bool)
    tied[1:] = first[1:] == first[:-1]
    tied[:-1] |= tied[1:].copy()
    return items[tied]


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of the suffix at each position. The last symbol must be the only 0."""
    n = len(symbols)
    if n == 1:
        return np.zeros(1, dtype=np.int64)
    places = np.arange(n)
    differs = np.where(symbols[:-1] != symbols[1:], places[:-1], n)
    differs = np.minimum.accumulate(differs[::-1])[::-1]
    rising = np.ones(n, dtype=bool)
    rising[:-1] = (symbols[:-1] < symbols[1:])[differs]
    leftmost = rising.copy()
    leftmost[0] = False
    leftmost[1:] &= ~rising[:-1]
    starts = np.flatnonzero(leftmost)
    following = np.minimum(np.cumsum(leftmost), len(starts) - 1)
    distance = starts[following] - places

    # As many symbols as fit a word, each with its type, up to the next leftmost position.
    codes = (symbols.astype(np.uint64) << np.uint64(1)) + rising + np.uint64(1)
    bits = int(codes.max()).bit_length()
    width = min(64 // bits, n)
    words = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        words <<= np.uint64(bits)
        words[:n - k] |= np.where(distance[:n - k] >= k, codes[k:], np.uint64(0))
    ordered, order = _in_order(words)
    word_rank = np.empty(n, dtype=np.int64)
    word_rank[order] = _first_of_equal(ordered)
    step = width - 1  # words overlap by a symbol, so that none begins at the end of a stretch

    names = word_rank[starts]
    ordered, order = _in_order(names.astype(np.uint64))
    names[order] = _first_of_equal(ordered)
    open_items, depth = np.flatnonzero(distance[starts] > step), step
    while len(open_items):
        _refine(names, open_items, word_rank[starts[open_items] + depth])
        depth += step
        open_items = open_items[distance[starts[open_items]] > depth]
    if len(np.unique(names)) < len(names):
        names = suffix_ranks(np.unique(names, return_inverse=True)[1])

    rank, tied, depth = word_rank.copy(), places[:-1], 0
    while len(tied):
        depth += step
        going_on = distance[tied] > depth
        further = word_rank[np.minimum(tied + depth, n - 1)]
        tied = _refine(rank, tied, np.where(going_on, further, names[following[tied]]))
    return rank
