"""Words of many texts at once, as arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All six are ASCII, so words are cut on the
UTF-8 bytes that Arrow already holds, with no Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTE = _odd(256, 11)
_BYTE[list(SPACES)] = 0
_BYTE_LOWER = _BYTE[_LOWER]
_PLACE = _odd(1 << 16, 23)


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # one past its last byte
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text and at most ``most`` rows; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(utf8(batch.column(column))[1])
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            for at in range(a, b, most):
                yield batch.slice(at, min(most, b - at))


def words(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    space = np.empty(len(data) + 1, bool)
    space[:-1] = _IS_SPACE[data]
    space[-1] = True
    begins = ~space[:-1]
    begins[1:] &= space[:-2]
    edge = offsets[:-1][np.diff(offsets) > 0]
    begins[edge] = ~space[edge]
    ends = ~space[:-1] & space[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = ~space[last]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def word_hashes(w: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with lower, A-Z count as a-z."""
    if not len(w.start):
        return np.zeros(0, np.uint64)
    upto = np.append(w.start[1:], len(w.data))
    place = np.arange(w.start[0], len(w.data)) - np.repeat(w.start, upto - w.start)
    value = (_BYTE_LOWER if lower else _BYTE)[w.data[w.start[0] :]]
    value = value * _PLACE[place & 0xFFFF]
    if place.max() > 0xFFFF:
        value *= mix((place >> 16).astype(np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(value, w.start - w.start[0]))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n items from each place on; the last n - 1 places have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for j in range(n):
        total += hashes[j : j + len(total)] * _PLACE[j]
    return mix(total)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """As gram_hashes, at a cost that does not depend on n."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    def powers(b: int) -> np.ndarray:
        p = np.full(len(hashes) + 1, b, np.uint64)
        p[0] = 1
        return np.cumprod(p, dtype=np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base)[:-1], out=total[1:])
    return mix((total[n:] - total[:-n]) * powers(inverse)[: len(total) - n])
