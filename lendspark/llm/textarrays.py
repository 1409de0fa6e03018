"""Texts as byte arrays: Arrow batches cut by size, and word, line and n-gram hashes in numpy.

The functions here work on a *slice*: the UTF-8 bytes of some whole documents, end to
end, with the offset at which each document begins. Every per-word or per-line figure is
then an array operation over the slice instead of a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one array pass handles; a longer document is one slice by itself.
SLICE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Two independent tables of odd values for the 256 bytes.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Longer strings than this are hashed one by one: some different ones of a thousand bytes,
#: built from a pattern and its complement, agree in every rolling hash modulo 2**64.
_LONGEST_ROLLED = 1000
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def cut(batches: Iterator[pa.RecordBatch], column: str = "text",
        max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``max_bytes`` of ``column`` or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and each text's offset with the total at the end.
    NULL counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of hashes stay apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        pair = []
        for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps))
        _powers = pair[0], pair[1]
    return _powers


class RollingHash:
    """Hashes of any substrings of a slice, in constant time each unless they are long.

    Hashes of different ``table`` (0 or 1) are independent of each other.
    """

    def __init__(self, data: np.ndarray, table: int = 0):
        self.data, self.table = data, table
        self.powers, self.inverse = _powers_to(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[table][data] * self.powers[:len(data)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of bytes [start, end), equal for equal bytes wherever they stand."""
        hashes = mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts]
                     + (ends - starts).astype(np.uint64))
        for at in np.flatnonzero(ends - starts > _LONGEST_ROLLED):
            digest = blake2b(self.data[starts[at]:ends[at]], digest_size=8, salt=bytes([self.table])).digest()
            hashes[at] = int.from_bytes(digest, "little")
        return hashes


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word; words never cross documents."""
    inside = ~WHITE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.ones(len(data), dtype=bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | first[:-1]))
    ends = np.flatnonzero(inside & (after | first[1:])) + 1
    return starts, ends, owner(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (without the line feed) and document number of every line."""
    feeds = np.flatnonzero(data == 0x0A)
    filled = np.diff(offsets) > 0
    starts = np.union1d(offsets[:-1][filled], feeds + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:]
    ends = ends - (data[ends - 1] == 0x0A)
    return starts, np.maximum(ends, starts), owner(starts, offsets)


def owner(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The document that holds each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def total(per_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte (or per-item) array over each document's range."""
    sums = np.zeros(len(per_byte) + 1, dtype=np.int64)
    np.cumsum(per_byte, out=sums[1:])
    return np.diff(sums[offsets])


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over ``keys``: values met twice or more, and values equal to an earlier one."""
    order = _stable_order(keys)
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    shared = later.copy()
    shared[order[:-1]] |= same
    return shared, later


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """An order that puts equal hashes side by side, earlier ones first.

    A plain sort of the values is several times faster than an argsort, so the position
    takes the place of a hash's lowest bits. At least 44 bits of the hash still decide.
    """
    bits = int(len(keys)).bit_length()
    if bits > 20:
        return np.argsort(keys, kind="stable")
    low = np.uint64((1 << bits) - 1)
    return (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)


def ngrams(word_hashes: np.ndarray, document: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words that lies in one document; the
    document is part of the hash, so equal runs of two documents differ."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        rolled = rolled * _BASE + word_hashes[k:k + count]
    at = np.flatnonzero(document[:count] == document[n - 1:])
    return at, mix(rolled[at] + mix(document[at].astype(np.uint64) + np.uint64(1)))


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a run of ``n`` items that begins at one of ``starts``."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + n, -1)
    return np.cumsum(steps[:-1]) > 0
