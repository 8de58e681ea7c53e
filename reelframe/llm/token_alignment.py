"""Which tokens of one tokenizer stand for the same text as those of another.

One tokenizer is a byte-level BPE, the other a sentencepiece BPE with byte
fallback. Both cut a text; where a token of each ends at the same byte, a group
ends. All tokens of a group are linked with each other.

Neither tokenizer joins a word with the blanks after it, so texts are taken in
chunks of blanks and a word; most marks after a word form a chunk of their own.
A worker tokenises each distinct chunk once and remembers its groups. Character
spans give the ends of byte-level tokens; inside characters that several tokens
share, and for all pieces, the bytes of the tokens do.

How many documents hold a link is counted over the whole corpus. Documents are
packed into blocks, and a block asks for each of its distinct links once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from reelframe.llm import tables
from reelframe.llm.words import SPACES, mix, slices, utf8

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Text in one block, and chunks worked on at once; both bound memory, not the result.
BLOCK_BYTES, PIECE_CHUNKS = 16 << 20, 1 << 19
#: Chunks remembered by a worker; beyond that, those met only once are forgotten.
REMEMBERED = 500_000

MARKS = b",.;:!?"

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_IS_MARK = np.isin(np.arange(256), list(MARKS))
# White space outside ASCII, as the last bytes of its UTF-8 form, and separators that some patterns count as white.
_WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big") for c in
                (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_SEPARATORS = range(0x1C, 0x20)
_ODD = mix(np.arange(1, (1 << 16) + 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_BYTE, _PLACE = _ODD[:256], _ODD[256:]


def chunk_starts(data: np.ndarray, text_starts: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Where chunks start in the bytes of non-empty texts laid end to end.

    These are the starts of texts, the first blank after a word, and marks after a letter that no token holds together
    (``apart``, by 256 * letter + mark). White space that is no plain blank may form a token with blanks after it, so
    no chunk starts there.
    """
    blank = _IS_SPACE[data]
    start = blank.copy()
    start[1:] &= ~blank[:-1]
    marks = np.flatnonzero(_IS_MARK[data])
    marks = marks[marks > 0]
    marks = marks[apart[data[marks - 1].astype(np.int64) << 8 | data[marks]]]
    at = np.flatnonzero(start)
    at = at[at > 0]
    near = [data[np.maximum(at - k, 0)].astype(np.int64) for k in (1, 2, 3)]
    two = near[0] | near[1] << 8
    white = np.isin(two, _WIDE_SPACES) | np.isin(two | near[2] << 16, _WIDE_SPACES) | np.isin(near[0], _SEPARATORS)
    start[at[white]] = False
    start[marks] = True
    start[text_starts] = True
    return np.flatnonzero(start)


def _hashes(data: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """A 64-bit hash of each chunk, a lone run of blanks at the end of a text included."""
    place = np.arange(starts[0], end) - np.repeat(starts, np.diff(np.append(starts, end)))
    value = _BYTE[data[starts[0] : end]] * _PLACE[place & 0xFFFF]
    if len(place) > 0xFFFF and place.max() > 0xFFFF:
        value *= mix((place >> 16).astype(np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(value, starts - starts[0]))


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes first, first + 1, ... of so many items each, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(first - before, sizes)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _flat(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2)


class Tokens(NamedTuple):
    """Bytes of all tokens of a vocabulary."""

    data: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Tokens":
        sizes = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def all(self) -> list[bytes]:
        return [self.data[a : a + n].tobytes() for a, n in zip(self.first.tolist(), self.sizes.tolist())]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_spread(self.first[ids], self.sizes[ids])]

    def ends(self, ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """The byte at which each token ends, from the spans of bytes that the tokenizer reports.

        Tokens that share a character have its whole span; their own bytes tell where they end.
        """
        ends = spans[:, 1].copy()
        inside = spans[:, 0] == ends
        inside[:-1] |= spans[1:, 0] < ends[:-1]
        ends[inside] = np.cumsum(self.sizes[ids])[inside]
        return ends


def _byte_level(tokenizer: tokenizers.Tokenizer) -> Tokens:
    """Byte-level vocabularies write printable bytes as themselves and the others as code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return Tokens.of([bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in names])


def _pieces(model: sentencepiece.SentencePieceProcessor) -> Tokens:
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Tokens.of([bytes([int(t[3:-1], 16)]) if model.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)])


class Aligner:
    """Both tokenizers, with the groups of the chunks met so far."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self._a = tokenizers.Tokenizer.from_str(byte_level.decode())
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._of_a, self._of_b = _byte_level(self._a), _pieces(self._b)
        self.width = len(self._of_b.sizes)  # a link is written as width * id of a + id of b
        self.span = len(self._of_a.sizes) * self.width
        joined = {t[i : i + 2] for t in self._of_b.all() for i in range(len(t) - 1)}
        self.apart = np.array([chr(x).isalpha() and x < 128 and y in MARKS and bytes([x, y]) not in joined
                               for x in range(256) for y in range(256)])
        self._names = [f"{i}{end}" for i in range(max(len(self._of_a.sizes), self.width)) for end in (",", "|", ";", ";\n")]
        self._forget(np.zeros(0, bool))

    def _forget(self, kept: np.ndarray) -> None:
        """Keep only these of the chunks remembered."""
        if not kept.any():
            self._keys, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            self.groups: list[bytes] = []  # as written into the digest; b"" if the tokens don't give the text back
            self.counts = np.zeros((0, 4), np.int64)  # tokens of a, of b, groups and links
            self._links, self._times, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            self._met = np.zeros(0, np.int64)
            return
        there = np.repeat(kept, self._sizes)
        self._links, self._times = self._links[there], self._times[there]
        self.groups = [g for g, k in zip(self.groups, kept.tolist()) if k]
        known = kept[self._slots]
        self._keys, self._slots = self._keys[known], (np.cumsum(kept) - 1)[self._slots[known]]
        self.counts, self._sizes, self._met = self.counts[kept], self._sizes[kept], np.zeros(kept.sum(), np.int64)

    def _tokenise(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of the tokens of both for a text that starts with a space; None if tokens don't give it back."""
        data, word = np.frombuffer(text, np.uint8), text.decode()
        a = self._a.encode(word, add_special_tokens=False)
        ids_a, ids_b = np.array(a.ids, np.int64), self._b.encode(text[1:], return_type="numpy", num_threads=1).astype(np.int64)
        if not (np.array_equal(self._of_a.decode(ids_a), data) and np.array_equal(self._of_b.decode(ids_b), data)):
            return None
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte of each character
        ends_a = self._of_a.ends(ids_a, at[_flat(a.offsets)])
        return ids_a, ends_a, ids_b, np.cumsum(self._of_b.sizes[ids_b])

    def _align(self, chunks: list[bytes]) -> None:
        """Remember these chunks; all but the last must end with a word, and all but the first begin with a blank."""
        opening = b" a"  # chunks may start with any blank, a text for both tokenizers only with a space
        found = self._tokenise(opening + b"".join(chunks))
        if found is None:
            if len(chunks) > 1:
                self._align(chunks[: len(chunks) // 2])
                self._align(chunks[len(chunks) // 2 :])
            else:
                self._add([b""], np.zeros((1, 4), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
            return
        ids_a, ends_a, ids_b, ends_b = found
        upto = np.cumsum([len(opening), *map(len, chunks)])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        last = np.searchsorted(cuts, upto)  # the group that ends each chunk
        chunk = np.searchsorted(last, np.arange(len(cuts)))  # 0: the opening

        # Groups as text: ids of a, a bar, ids of b, a semicolon; a line break after each chunk.
        group = np.concatenate([group_a, group_b])
        order = np.argsort(2 * group + np.repeat([0, 1], [len(ids_a), len(ids_b)]), kind="stable")
        ends = np.concatenate([np.where(np.append(group_a[1:] != group_a[:-1], True), 1, 0),
                               np.where(np.append(group_b[1:] != group_b[:-1], True), 2, 0)])
        ends[len(ids_a) :][np.isin(ends_b, upto)] = 3
        text = "".join(map(self._names.__getitem__, (np.concatenate([ids_a, ids_b]) * 4 + ends)[order].tolist()))
        groups = text.encode().split(b"\n")[1:-1]

        # Links of a group: every id of a with every id of b, as often as their tokens meet.
        one, n_one = _summed(group_a * len(self._of_a.sizes) + ids_a, np.ones(len(ids_a), np.int64))
        two, n_two = _summed(group_b * self.width + ids_b, np.ones(len(ids_b), np.int64))
        one_group, two_group = one // len(self._of_a.sizes), two // self.width
        first = np.searchsorted(two_group, np.arange(len(cuts) + 1))
        sizes = np.diff(first)[one_group]
        pick = _spread(first[one_group], sizes)
        link = np.repeat(one % len(self._of_a.sizes), sizes) * self.width + two[pick] % self.width
        keys, times = _summed(np.repeat(chunk[one_group], sizes) * self.span + link, np.repeat(n_one, sizes) * n_two[pick])
        of = keys // self.span
        keys, times, of = keys[of > 0], times[of > 0], of[of > 0]
        n = len(chunks) + 1
        counts = [np.bincount(chunk[group_a], minlength=n), np.bincount(chunk[group_b], minlength=n), np.bincount(chunk, minlength=n)]
        counts = np.stack([c[1:] for c in counts] + [np.bincount(of, times, n)[1:].astype(np.int64)], 1)
        self._add(groups, counts, np.bincount(of, minlength=n)[1:], keys % self.span, times)

    def _add(self, groups: list[bytes], counts: np.ndarray, sizes: np.ndarray, links: np.ndarray, times: np.ndarray) -> None:
        self.groups += groups
        self._new.append((counts, sizes, links, times))

    def slots(self, data: np.ndarray, starts: np.ndarray, end: int, closing: np.ndarray) -> np.ndarray:
        """For each chunk, its place among those remembered; ``closing`` marks chunks that end a text."""
        if len(self.groups) > REMEMBERED:
            often = self._met > 1
            self._forget(often if often.sum() < REMEMBERED // 2 else np.zeros(0, bool))
        hashes = _hashes(data, starts, end)
        distinct, first, index, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        place = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inner = place < len(self._keys)
        known[inner] = self._keys[place[inner]] == distinct[inner]
        new = np.flatnonzero(~known)
        if len(new):
            begin, upto = starts[first[new]], np.append(starts, end)[first[new] + 1]
            chunks = [data[a:b].tobytes() for a, b in zip(begin.tolist(), upto.tolist())]
            # White space that ends a text would join that of the next chunk, so such a chunk is taken by itself.
            alone = np.array([last and chunk.decode()[-1].isspace() for chunk, last in zip(chunks, closing[first[new]].tolist())])
            marks = ~alone & _IS_MARK[data[begin]]
            plain = np.flatnonzero(~alone & ~marks)
            place = np.empty(len(new), np.int64)
            self._new: list[tuple] = []
            for i in range(0, len(plain), 1000):
                place[plain[i : i + 1000]] = np.arange(i, min(i + 1000, len(plain))) + len(self.groups) - i
                self._align([chunks[j] for j in plain[i : i + 1000].tolist()])
            for i in np.flatnonzero(alone | marks).tolist():
                place[i] = len(self.groups)
                self._align([chunks[i]])
            counts, sizes, links, times_ = (np.concatenate(x) for x in zip(*self._new))
            self.counts = np.concatenate([self.counts, counts])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._links, self._times = np.concatenate([self._links, links]), np.concatenate([self._times, times_])
            self._met = np.concatenate([self._met, np.zeros(len(new), np.int64)])
            at, slots = np.concatenate([self._keys, distinct[new]]), np.concatenate([self._slots, place])
            order = np.argsort(at, kind="stable")
            self._keys, self._slots = at[order], slots[order]
        found = self._slots[np.searchsorted(self._keys, distinct)]
        self._met[found] += times
        return found[index]

    def links(self, text: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links of each text, written as span * text + link, and how often each occurs."""
        cells, n = np.unique(text * len(self.groups) + slots, return_counts=True)
        text, slots = np.divmod(cells, len(self.groups))
        first = np.cumsum(self._sizes) - self._sizes
        sizes = self._sizes[slots]
        pick = _spread(first[slots], sizes)
        return _summed(np.repeat(text, sizes) * self.span + self._links[pick], np.repeat(n, sizes) * self._times[pick])


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


_DOCS = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
         ("groups_sha256", pa.string())]
# A row holds a document and a share of its block's links, so a batch of rows never holds many whole blocks.
_BLOCKS = pa.schema([("block", pa.int64()), *_DOCS, ("first", pa.int64()), ("links", pa.list_(pa.int64())),
                     ("holders", pa.list_(pa.int32())), ("own", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
_BLOCKS_DDL = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "first long, links array<long>, holders array<int>, own array<int>, times array<int>")


def _lists(values: np.ndarray, upto: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(values))


class _Block:
    """Documents of one block, with their links."""

    def __init__(self, aligner: Aligner, name: int):
        self.aligner, self.name, self.size = aligner, name, 0
        self.ids, self.counts, self.digests, self.parts = [], [], [], []

    def add(self, batch: pa.RecordBatch) -> None:
        column = batch.column("text").cast(pa.large_string()).fill_null("")
        spaced = pc.if_else(pc.equal(pc.binary_length(column), 0), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string())))
        data, offsets = utf8(spaced)
        self.size += len(data)
        n, base = batch.num_rows, len(self.ids)
        self.ids += batch.column("doc_id").cast(pa.int64()).to_pylist()
        counts, valid, digests = np.zeros((n, 4), np.int64), np.diff(offsets) > 0, [hashlib.sha256() for _ in range(n)]
        starts = chunk_starts(data, offsets[:-1][valid], self.aligner.apart) if len(data) else offsets[:0]
        text = np.searchsorted(offsets, starts, "right") - 1
        closing = np.append(text[1:] != text[:-1], True)[: len(text)]
        begun = np.zeros(n, bool)
        for i in range(0, len(starts), PIECE_CHUNKS):
            own, part = text[i : i + PIECE_CHUNKS], starts[i : i + PIECE_CHUNKS]
            end = starts[i + PIECE_CHUNKS] if i + PIECE_CHUNKS < len(starts) else len(data)
            slots = self.aligner.slots(data, part, end, closing[i : i + PIECE_CHUNKS])
            valid[own[self.aligner.counts[slots, 0] == 0]] = False
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            counts[own[first]] += np.add.reduceat(self.aligner.counts[slots], first)
            groups = list(map(self.aligner.groups.__getitem__, slots.tolist()))
            for t, a, b in zip(own[first].tolist(), first.tolist(), [*first[1:].tolist(), len(own)]):
                if begun[t]:
                    digests[t].update(b";")
                digests[t].update(b"".join(groups[a:b])[:-1])
                begun[t] = True
            keys, times = self.aligner.links(own + base, slots)
            self.parts.append((keys, times))
        counts[~valid] = 0
        self.counts.append(counts)
        self.digests += [d.hexdigest() if v else "" for d, v in zip(digests, valid.tolist())]

    def row(self) -> pa.RecordBatch:
        counts, span = np.concatenate(self.counts), self.aligner.span
        keys, times = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.zeros(0, np.int64),) * 2
        self.parts = []
        keys, times = _summed(keys, times)
        text = keys // span
        there = counts[text, 0] > 0  # texts that their tokens don't give back have no links
        text, times = text[there], times[there]
        links, own, holders = np.unique(keys[there] % span, return_inverse=True, return_counts=True)
        n = len(self.ids)
        share = np.arange(n + 1) * len(links) // n
        upto = np.searchsorted(text, np.arange(n + 1))
        plain = [np.full(n, self.name), self.ids, *counts.T, self.digests, share[:-1]]
        lists = [_lists(links, share), _lists(holders.astype(np.int32), share), _lists(own.astype(np.int32), upto), _lists(times.astype(np.int32), upto)]
        return pa.RecordBatch.from_arrays([*(pa.array(v, t) for v, t in zip(plain, _BLOCKS.types)), *lists], schema=_BLOCKS)


def _blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    block = _Block(aligner, TaskContext.get().partitionId() << 32)
    for batch in slices(batches):
        block.add(batch)
        if block.size >= BLOCK_BYTES:
            yield block.row()
            block = _Block(aligner, block.name + 1)
    if block.ids:
        yield block.row()


_RESULT = pa.schema([*_DOCS[:5], ("n_best", pa.int64()), ("count_sum", pa.int64()), _DOCS[5]])


def _answered(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Documents of one block, given the corpus-wide counts of its links."""
    own, times = (block.column(c).combine_chunks() for c in ("own", "times"))
    n_own = own.value_lengths().to_numpy().astype(np.int64)
    order = np.argsort(answers.column("pos").to_numpy())
    count, best = answers.column("count").to_numpy()[order], answers.column("best").to_numpy()[order]
    own, times = own.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    upto = np.append(0, np.cumsum(n_own))
    def by_text(x: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(x))[upto])
    n_best = by_text(times * (count == best)[own]) if len(own) else np.zeros(len(n_own), np.int64)
    count_sum = by_text(times * count[own]) if len(own) else np.zeros(len(n_own), np.int64)
    return pa.table([*(block.column(n) for n, _ in _DOCS[:5]), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), block.column("groups_sha256")], schema=_RESULT)


def _files(spark: SparkSession, folder: str | None):
    """Both vocabulary files, read once here and sent to the executors; their size is fixed."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    return spark.sparkContext.broadcast(files)


def align(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Groups and links between the tokens of both tokenizers, for every whole text.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens in a group), n_best (links that are the
    commonest of their byte-level token), count_sum (over links, the documents that hold the same link) and
    groups_sha256. The digest is over the groups, as ids of both: ``a1,a2|b1;a3|b2,b3``. ``folder`` holds the two
    vocabulary files, by default TOKENIZER_DIR names it. Other columns are ignored.

    A null or empty text has no tokens, and neither has one whose tokens give back other bytes, such as a text with
    U+2581; such rows are 0 and ''. Repeated rows each count as a document. Null ids pass through.
    """
    ws = tables.Workspace(docs.sparkSession, "alignment")
    files = _files(docs.sparkSession, folder)
    blocks = ws.store(docs.select("doc_id", "text").mapInArrow(lambda it: _blocks(it, _aligner(*files.value)), _BLOCKS_DDL), "blocks")
    asked = blocks.select("block", "first", F.posexplode(F.arrays_zip("links", "holders")).alias("place", "x")).select(
        "block", (F.col("first") + F.col("place")).alias("pos"), F.col("x.links").alias("link"), F.col("x.holders").alias("holders"))
    width = _aligner(*files.value).width
    held = ws.store(asked.groupBy("link").agg(F.sum("holders").alias("count")), "held")
    token = F.floor(F.col("link") / width)
    best = held.groupBy(token.alias("token")).agg(F.max("count").alias("best"))
    counted = held.withColumn("token", token).join(best, "token").select("link", "count", "best")
    answers = asked.join(counted, "link").select(F.col("block").alias("asker"), "pos", "count", "best")
    return blocks.drop("first", "links", "holders").groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        _answered, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of all documents line up between the two vocabularies."""
    return align(tables.documents(spark, data_dir))
