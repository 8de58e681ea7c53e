"""Distinct shingles of texts and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np

from reelframe.llm.words import Words, gram_hashes, mix, word_hashes

BINS = 128


def shingle_sets(w: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as the
    only one; a text without words has none.
    """
    hashes = word_hashes(w)
    grams = gram_hashes(hashes, width)
    out = []
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b - a >= width:
            out.append(np.unique(grams[a : b - width + 1]))
        else:
            out.append(gram_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def _probes(attempt: int) -> np.ndarray:
    """The bin that each empty bin looks into at an attempt, the same for every text."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS + 1)) % np.uint64(BINS)).astype(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS minima per set; sets must not be empty.

    One hash per shingle picks its bin and its value. An empty bin copies a
    filled one found by its own sequence of random probes, which keeps the
    share of equal bins an unbiased estimate of similarity (optimal
    densification).
    """
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = mix(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
    empty = np.uint64(2**64 - 1)
    table = np.full(len(sets) * BINS, empty, np.uint64)
    np.minimum.at(table, rows * BINS + (items >> np.uint64(57)).astype(np.int64), items)
    table = table.reshape(-1, BINS)
    filled = table != empty
    todo, attempt = np.flatnonzero(~filled.all(1)), 0
    while len(todo):
        probe = _probes(attempt)
        part = table[todo]
        take = (part == empty) & filled[todo][:, probe]
        part[take] = part[:, probe][take]
        table[todo] = part
        todo = todo[(part == empty).any(1)]
        attempt += 1
    return table


def band_keys(table: np.ndarray, rows: int) -> np.ndarray:
    """Hash of each band of that many consecutive bins; bins left over are unused."""
    bands = table.shape[1] // rows
    parts = table[:, : bands * rows].reshape(len(table), bands, rows)
    total = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :], len(table), 0)
    for j in range(rows):
        total = mix(total + parts[:, :, j])
    return total
