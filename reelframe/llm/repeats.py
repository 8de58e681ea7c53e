"""Passages that several documents share, by sparse suffix arrays.

Only suffixes at content-chosen places are kept: the minimum among the hashes
of every few word groups, so that two copies of a passage keep the same ones.
They are sorted by how they begin, and neighbours with the same beginning are
candidates. Each candidate is then extended to the left and right: every window
of the wanted length around it is sorted among the others, and windows equal to
a neighbour's are repeats. Sorting by hash, document and place splits even a
passage that a third of all documents share over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.words import Words, gram_hashes, slices, window_hashes, word_hashes, words

#: Words hashed together to choose places.
GROUP = 8

_PLACES = "hash long, doc_id long, place int"


def _minimisers(hashes: np.ndarray, spread: int) -> np.ndarray:
    """Places holding the least hash among some ``spread`` consecutive ones."""
    if len(hashes) < spread:
        return np.zeros(0, np.int64)
    least, width = hashes, 1
    while width < spread:  # minima of ever longer windows
        step = min(width, spread - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return np.flatnonzero(_covered(hashes, least, spread))


def _covered(hashes: np.ndarray, least: np.ndarray, spread: int) -> np.ndarray:
    """Whether a hash is the minimum of a window that holds it: the greatest minimum around it is itself."""
    padded = np.concatenate([np.zeros(spread - 1, np.uint64), least, np.zeros(spread - 1, np.uint64)])
    most, width = padded, 1
    while width < spread:
        step = min(width, spread - width)
        most = np.maximum(most[:-step], most[step:])
        width += step
    return most == hashes


def _inside(w: Words, size: int) -> np.ndarray:
    """Whether the words from each word on, so many, lie in one text."""
    ends = np.repeat(w.first[1:], w.counts)
    return np.arange(len(w.start)) + size <= ends


def _places(hashes: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(doc_ids), pa.array(places.astype(np.int32))], ["hash", "doc_id", "place"])


def _suffixes(batches: Iterator[pa.RecordBatch], length: int, spread: int) -> Iterator[pa.RecordBatch]:
    head = length - spread + 1
    for batch in slices(batches):
        w = words(batch.column("text"))
        hashes = word_hashes(w)
        chosen = _minimisers(gram_hashes(hashes, GROUP), spread)
        chosen = chosen[_inside(w, head)[chosen]]
        text = np.searchsorted(w.first, chosen, "right") - 1
        yield _places(window_hashes(hashes, head)[chosen], batch.column("doc_id").to_numpy()[text], chosen - w.first[text])


def _windows(batches: Iterator[pa.RecordBatch], length: int, spread: int) -> Iterator[pa.RecordBatch]:
    """Every window of ``length`` words that a candidate place lies in, near its start."""
    for batch in slices(batches):
        w = words(batch.column("text"))
        lists = batch.column("places")
        sizes = lists.value_lengths().to_numpy()
        at = lists.flatten().to_numpy() + np.repeat(w.first[:-1], sizes)
        near = np.zeros(len(w.start) + 1, np.int64)
        np.add.at(near, np.maximum(at - spread + 1, np.repeat(w.first[:-1], sizes)), 1)
        np.add.at(near, at + 1, -1)
        chosen = np.flatnonzero((np.cumsum(near)[:-1] > 0) & _inside(w, length))
        text = np.searchsorted(w.first, chosen, "right") - 1
        yield _places(window_hashes(word_hashes(w), length)[chosen], batch.column("doc_id").to_numpy()[text], chosen - w.first[text])


def _with_twin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those whose hash another document has too.

    The first and last hash of a partition may go on in the next one. Their
    rows come out as open, to be settled among the few rows of all edges. Where
    several documents have such a hash, a row of two of them is a witness for
    rows of either one beyond the edge.
    """
    schema = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("open", pa.bool_())])

    def out(rows: pa.Table | pa.RecordBatch, keep: np.ndarray, edge: bool) -> pa.RecordBatch:
        rows = rows.filter(pa.array(keep))
        columns = [rows.column(c) for c in ("hash", "doc_id", "place")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(rows.num_rows, edge))], schema=schema)

    held: pa.RecordBatch | None = None  # rows of the last hash while only one document has it
    known = first = None  # a hash that several documents are known to have; the partition's first hash
    pair: pa.RecordBatch | None = None  # rows of two documents that have the known hash
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        hashes, docs = batch.column("hash").to_numpy(), batch.column("doc_id").to_numpy()
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        ends = np.append(starts[1:], len(hashes))
        several = docs[starts] != docs[ends - 1]
        if hashes[0] == known:
            several[0] = True
        if first is None:
            first = hashes[0]
            yield out(batch, np.arange(len(hashes)) < 1, True)  # a witness for the partition before
        if hashes[0] == first and several[0] and hashes[0] != known:
            yield out(batch, np.arange(len(hashes)) == ends[0] - 1, True)  # and one of another document
        sizes = ends - starts
        keep = np.repeat(several, sizes)
        yield out(batch, keep, False)
        if hashes[0] == first and not several[0] and len(starts) > 1:
            yield out(batch, np.arange(len(hashes)) < ends[0], True)
        if several[-1] and hashes[-1] != known:
            pair = batch.take(pa.array([starts[-1], len(hashes) - 1]))
        known = hashes[-1] if several[-1] else None
        held = None if several[-1] else batch.slice(starts[-1])
    rest = pair if held is None else held
    if rest is not None:
        yield out(rest, np.ones(rest.num_rows, bool), True)


def _repeated(ws: tables.Workspace, rows: DataFrame, step: str) -> DataFrame:
    """doc_id and place of rows whose hash several documents have."""
    ordered = rows.repartitionByRange("hash", "doc_id", "place").sortWithinPartitions("hash", "doc_id", "place")
    found = ws.store(ordered.mapInArrow(_with_twin, _PLACES + ", open boolean"), step)
    edges = found.where("open")
    shared = edges.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b")
    return found.where("not open").select("doc_id", "place").unionByName(
        edges.join(shared, "hash", "left_semi").select("doc_id", "place"))


def _spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Join overlapping windows of each document."""
    for batch in batches:
        lists = batch.column("places")
        sizes = lists.value_lengths().to_numpy()
        at = lists.flatten().to_numpy().astype(np.int64)
        text = np.repeat(np.arange(batch.num_rows), sizes)
        opens = np.append(True, (text[1:] != text[:-1]) | (at[1:] > at[:-1] + length))[: len(at)]
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(at))[: len(start)] - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(text[start])), pa.array(at[start]), pa.array(at[end] + length)],
            ["doc_id", "start_word", "end_word"])


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Stretches of documents made of passages of ``length`` words or more that another document has too.

    Returns doc_id, start_word and end_word (exclusive), one row per stretch; a
    document that shares nothing has no row. Words are runs without blanks, A-Z
    counting as a-z. ``docs`` needs doc_id and text; other columns are ignored.

    Every shared passage of at least ``length`` (20 or more) words is found.
    Null, empty and shorter texts have none, and rows with a null doc_id are
    left out. Repeated rows of one doc_id count as one document.
    """
    if length < 20:
        raise ValueError("length must be at least 20 words")
    spread = (length - GROUP) * 2 // 3
    ws = tables.Workspace(docs.sparkSession, "repeats")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    suffixes = ws.store(docs.mapInArrow(lambda it: _suffixes(it, length, spread), _PLACES), "suffixes")
    # At an edge, a place that may have a twin is as good as one that has: windows decide.
    places = _repeated(ws, suffixes, "candidates").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    ws.drop("suffixes")
    windows = docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        lambda it: _windows(it, length, spread), _PLACES)
    windows = ws.store(windows, "windows")
    found = _repeated(ws, windows, "found")
    ws.drop("windows", "candidates")
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places")).mapInArrow(
        lambda it: _spans(it, length), "doc_id long, start_word long, end_word long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(tables.documents(spark, data_dir))
