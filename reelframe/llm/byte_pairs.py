"""Byte-level BPE encoding and decoding of documents.

Texts are cut into pieces without a regular expression. Every code point gets a
class (letter, number, space or other) from a table; piece starts then follow
from comparing neighbouring classes over whole arrays of text. Each distinct
piece is merged once and remembered, so repeated words cost one lookup.

The rank file is in tiktoken's format. Its split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from reelframe.llm import tables
from reelframe.llm.words import slices, utf8

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces remembered by a worker before it starts afresh; bounds its memory, not the result.
REMEMBERED = 300_000

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kind = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode()
    kind = np.frombuffer(kind, np.uint8)
    table = np.where(kind == ord("L"), LETTER, np.where(kind == ord("N"), NUMBER, OTHER)).astype(np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of texts laid end to end.

    ``text_starts`` holds the start of every non-empty text. A piece start
    depends only on a code point and its close neighbours, so all texts are
    cut at once.
    """
    n = len(points)
    kind = _classes()[points]
    opens = np.zeros(n + 1, bool)  # a text starts here; the end counts as a start
    opens[text_starts] = True
    opens[n] = True
    start = opens[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]

    # The last space before other text is a piece of its own or, if a blank, opens the next piece.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~opens[1:n])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False

    quotes = np.flatnonzero(start & (points == 0x27))
    for ending in CONTRACTIONS:
        size = len(ending)
        found = quotes[quotes + size < n]
        for j, letter in enumerate(ending, 1):
            found = found[(points[found + j] == ord(letter)) & ~opens[found + j]]
        start[found + 1] = False
        after = found + size + 1
        start[after[after < n]] = True
    return np.flatnonzero(start)


class Vocabulary:
    """Ranks of a vocabulary, with the token ids of pieces met so far."""

    def __init__(self, file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
        self._merge = tiktoken.Encoding("ranks", pat_str=".", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self._at = np.concatenate([[0], np.cumsum(self.sizes)])[:-1]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 20, np.int32)
        self._ends = [0]

    def _learn(self, pieces: list[bytes]) -> None:
        for piece in pieces:
            if piece not in self._number:
                ids = self._merge(piece)
                a, b = self._ends[-1], self._ends[-1] + len(ids)
                while b > len(self._ids):
                    self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
                self._ids[a:b] = ids
                self._number[piece] = len(self._number)
                self._ends.append(b)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's ids start."""
        data, offsets = utf8(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        blob = data.tobytes()
        points = np.frombuffer(blob.decode("utf-8").encode("utf-32-le"), "<u4")
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte of each code point
        filled = offsets[:-1][np.diff(offsets) > 0]
        starts = place[piece_starts(points, np.searchsorted(place, filled))]
        cuts = [*starts.tolist(), len(blob)]
        pieces = [blob[a:b] for a, b in zip(cuts, cuts[1:])]
        if len(self._number) > REMEMBERED:
            self._forget()
        self._learn([p for p in set(pieces) if p not in self._number])
        numbers = np.fromiter(map(self._number.__getitem__, pieces), np.int64, len(pieces))
        ends = np.array(self._ends)
        first, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(upto[-1]) + np.repeat(first - upto[:-1], sizes)]
        return ids, upto[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all these tokens, end to end."""
        sizes = self.sizes[ids]
        before = np.cumsum(sizes) - sizes
        return self._bytes[np.arange(sizes.sum()) + np.repeat(self._at[ids] - before, sizes)]


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> Vocabulary:
    return Vocabulary(file)


def _ranks(docs: DataFrame, path: str | None):
    """The rank file, read once here and sent to the executors; a vocabulary's size is fixed."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_path: str | None = None, offsets: bool = True) -> DataFrame:
    """doc_id and token_ids of every whole text; with offsets, also token_starts.

    token_starts holds the byte at which each token starts in the UTF-8 text,
    so any span of tokens maps back to its span of text. A null or empty text
    has empty lists. Repeated rows and null ids pass through; other columns are
    ignored.
    """
    file = _ranks(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(file.value)
        for batch in slices(batches):
            ids, first = vocabulary.encode(batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))]
            if offsets:
                sizes = vocabulary.sizes[ids]
                starts = np.cumsum(sizes) - sizes
                starts -= np.repeat(np.append(starts, 0)[first[:-1]], np.diff(first))
                lists.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(starts.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *lists], ["doc_id", "token_ids", "token_starts"][: 1 + len(lists)])

    kind = "doc_id long, token_ids array<int>" + ", token_starts array<int>" * offsets
    return docs.select("doc_id", "text").mapInArrow(run, kind)


def _each_text(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id"), batch.column("token_ids")):
            ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
            yield doc_id.as_py(), ids, vocabulary.decode(ids).tobytes()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id and text of every row of token_ids; null ids give an empty text."""
    file = _ranks(encoded, ranks_path)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _each_text(batches, _vocabulary(file.value))
        yield from _in_batches(((d, text.decode("utf-8", "replace")) for d, _, text in texts), schema)

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes, to compare runs and tokenizers."""
    file = _ranks(encoded, ranks_path)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _each_text(batches, _vocabulary(file.value))
        yield from _in_batches((
            (d, len(ids), hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
             hashlib.sha256(text).hexdigest()) for d, ids, text in texts), schema)

    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    return round_trip_digests(encode(tables.documents(spark, data_dir), offsets=False))
