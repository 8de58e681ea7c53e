"""A hierarchical Pitman-Yor model of words, and the probability of every text under it.

Each word is a restaurant for the words that follow it. All of these share the
restaurant of single words as their parent, whose own parent gives every known
word, and unknown words together, the same chance. Seatings are sampled by
Gibbs sweeps: all customers of a pair of words are seated anew, given the
tables that the last sweep left in its context and in the parent. Predictions
are averaged over several seatings of the last sweep.

Texts are packed into blocks of some megabytes. A block asks for each of its
distinct words and pairs once, in rows that hold all those of one bucket.
Buckets are ranges of hashes, of words or of pairs, so a frequent word or
context adds one entry per block to them and not all of its occurrences. There
are never more rows than distinct pairs per block, however many buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from reelframe.llm import tables
from reelframe.llm.words import mix, slices, word_hashes, words

BLOCK_BYTES = 12 << 20
DISCOUNT, STRENGTH = 0.7, 20.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.5, 10.0

#: Sweeps over all restaurants, and seatings drawn in each, whose mean counts.
SWEEPS, DRAWS = 2, 3

#: Before the first sweep a context with n customers is taken to have n to this power tables.
FIRST_TABLES = 0.85

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0xE7D << 8)

#: Smoothing of the plain unigram score.
ADD = 0.1

#: Lets Spark remove the shuffle files of a step as soon as its result is written.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows between blocks and buckets: numbers in the order of the hashes asked for.
_ROWS = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("parts", pa.list_(pa.binary())), ("sums", pa.list_(pa.float64()))])
_ROWS_DDL = "block long, bucket long, parts array<binary>, sums array<double>"
_BLOCKS = pa.schema([("block", pa.int64()), ("parts", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64()))])


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as compressed byte planes, of which the upper ones take nearly no room."""
    planes = np.ascontiguousarray(numbers).astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by an end, and the tokens of each text."""
    w = words(batch.column("text"))
    first = w.first + np.arange(len(w.first))
    keys = np.full(first[-1], END, np.uint64)
    keys[np.arange(len(w.start)) + w.text] = word_hashes(w)
    return keys, np.diff(first)


def _block(batches: list[pa.RecordBatch], name: int) -> dict:
    parts = [tokens(b) for b in batches]
    keys, index, counts = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True, return_counts=True)
    # Frequent words get small numbers, which take less room.
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    trains = np.concatenate([b.column("trains").to_numpy(zero_copy_only=False) for b in batches])
    return {"block": name, "parts": [packed(x) for x in (keys[order].view(np.int64), place[index], np.concatenate([s for _, s in parts]), trains)],
            "doc_ids": pa.concat_arrays([b.column("doc_id").cast(pa.int64()) for b in batches]).to_pylist()}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = TaskContext.get().partitionId() << 32
    held, size = [], 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist([_block(held, name)], schema=_BLOCKS)
            held, size, name = [], 0, name + 1
    if held:
        yield pa.RecordBatch.from_pylist([_block(held, name)], schema=_BLOCKS)


class Block:
    """A block with its distinct words and pairs, each also in the order of their hashes."""

    def __init__(self, row: dict):
        self.name, self.doc_ids = row["block"], row["doc_ids"]
        keys, self.index, self.sizes, trains = map(unpacked, row["parts"])
        self.words = keys.view(np.uint64)
        self.trains = np.repeat(trains, self.sizes)
        self.by_word = np.argsort(self.words)

    def find_pairs(self) -> None:
        before = np.empty_like(self.index)
        before[1:] = self.index[:-1]
        before[np.cumsum(self.sizes) - self.sizes] = np.flatnonzero(self.words == END)[0]
        pairs, self.pair = np.unique(before * len(self.words) + self.index, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(self.words))
        # 48 bits are enough to tell pairs apart and take less room.
        self.hashes = mix(self.words[self.context] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]) & ~np.uint64(0xFFFF)
        self.by_pair = np.argsort(self.hashes)


def _ask(block: int, hashes: np.ndarray, order: np.ndarray, columns: list[np.ndarray], buckets: int) -> list[dict]:
    """One row for each bucket of hashes, with numbers that go with them."""
    hashes = hashes[order]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(hashes)]
    columns = [hashes.view(np.int64), *(c[order] for c in columns)]
    return [{"block": block, "bucket": int(bucket[a]), "parts": [packed(c[a:b]) for c in columns], "sums": None} for a, b in zip(cuts, cuts[1:])]


def _asked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[int]]:
    """Place of each distinct hash's first entry, the hash's number for every entry, the columns, and entries per row."""
    parts = [[unpacked(x) for x in row] for row in rows.column("parts").to_pylist()]
    keys, *columns = (np.concatenate(c) for c in zip(*parts))
    _, first, index = np.unique(keys.view(np.uint64), return_index=True, return_inverse=True)
    return first, index, columns, [len(p[0]) for p in parts]


def _answers(rows: pa.Table, columns: list[np.ndarray], sizes: list[int]) -> list[dict]:
    """Numbers for every entry, sent back to the blocks in the order in which they asked."""
    cuts = np.cumsum([0, *sizes]).tolist()
    return [{"block": block, "bucket": bucket, "parts": [packed(c[a:b]) for c in columns], "sums": None}
            for block, bucket, a, b in zip(rows.column("block").to_pylist(), rows.column("bucket").to_pylist(), cuts, cuts[1:])]


def _received(rows: pa.Table, order: np.ndarray) -> list[np.ndarray]:
    """The columns of the answers to one block, in the order of its own words or pairs."""
    rows = rows.sort_by("bucket")
    out = []
    for column in zip(*rows.column("parts").to_pylist()):
        whole = np.empty(len(order), np.int64)
        whole[order] = np.concatenate([unpacked(x) for x in column])
        out.append(whole)
    return out


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that so many customers of each dish take when seated one after the other.

    ``pull`` is the weight of a new table: (strength + discount * all tables) *
    chance of the dish in the parent. Long queues are seated in groups that
    grow with the number already seated.
    """
    seated = np.minimum(customers, 1).astype(np.int64)
    count = seated.copy()
    todo = np.flatnonzero(customers > 1)
    while len(todo):
        group = np.minimum(np.maximum(seated[todo] // 8, 1), customers[todo] - seated[todo])
        fresh = pull[todo] / (pull[todo] + seated[todo] - discount * count[todo])
        count[todo] += rng.binomial(group, np.clip(fresh, 0, 1))
        seated[todo] += group
        todo = todo[seated[todo] < customers[todo]]
    return count


def word_totals(rows: pa.Table, new: float, sweep: int) -> pa.Table:
    """Add up the words of one bucket over all blocks and seat them in the parent.

    Every entry gets the word's count, its customers in the parent (one for each
    of its tables in any context), its tables there, and the tables of the
    restaurant that the word is itself; the last three are sums over the draws.
    """
    first, index, columns, sizes = _asked(rows)
    count, *seen = (np.bincount(index, c, len(first)).astype(np.int64) for c in columns)
    guests, open_ = seen or (DRAWS * count, np.rint(DRAWS * count.astype(float) ** FIRST_TABLES).astype(np.int64))
    rng = np.random.default_rng([rows.column("bucket")[0].as_py(), sweep])
    whole = np.rint(guests / DRAWS).astype(np.int64)
    roots = sum(seat(whole, np.full(len(whole), new), ROOT_DISCOUNT, rng) for _ in range(DRAWS))
    sums = [float(x) for x in (count.sum(), (count > 0).sum(), guests.sum() / DRAWS, roots.sum() / DRAWS)]
    out = _answers(rows, [c[index] for c in (count, guests, roots, open_)], sizes)
    return pa.Table.from_pylist([*out, {"block": -1, "bucket": -1, "parts": None, "sums": sums}], schema=_ROWS)


def _seated(rows: pa.Table, sweep: int) -> pa.Table:
    """Add up the pairs of one bucket over all blocks and seat the customers of each anew.

    Every entry gets the pair's count and its tables, summed over the draws. The
    last column repeats the tables for the first block that asked only, so that
    they can be added up over blocks.
    """
    first, index, (learned, level), sizes = _asked(rows)
    count = np.bincount(index, learned, len(first)).astype(np.int64)
    rng = np.random.default_rng([rows.column("bucket")[0].as_py(), sweep])
    taken = sum(seat(count, np.exp((level[first] - 160) / 8), DISCOUNT, rng) for _ in range(DRAWS))
    once = np.zeros(len(index), np.int64)
    once[first] = taken
    return pa.Table.from_pylist(_answers(rows, [count[index], taken[index], once], sizes), schema=_ROWS)


def _root(totals: list[float]) -> float:
    """Weight of a new table in the parent, for each known word and for unknown ones."""
    _, known, _, roots = totals
    return (ROOT_STRENGTH + ROOT_DISCOUNT * roots) / (known + 1)


def _parent(guests: np.ndarray, roots: np.ndarray, totals: list[float]) -> np.ndarray:
    """Chance of each word in the restaurant of single words."""
    return ((guests - ROOT_DISCOUNT * roots) / DRAWS + _root(totals)) / (totals[2] + ROOT_STRENGTH)


def _ask_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            b = Block(batch.slice(i, 1).to_pylist()[0])
            learned = np.bincount(b.index, b.trains, len(b.words)).astype(np.int64)
            yield pa.RecordBatch.from_pylist(_ask(b.name, b.words, b.by_word, [learned], buckets), schema=_ROWS)


def _ask_pairs(block: pa.Table, about: pa.Table, totals: list[float], buckets: int) -> pa.Table:
    """Ask for all pairs of a block, each with the weight that a new table has for it."""
    b = Block(block.to_pylist()[0])
    _, guests, roots, open_ = _received(about, b.by_word)
    b.find_pairs()
    pull = (STRENGTH + DISCOUNT * open_[b.context] / DRAWS) * _parent(guests, roots, totals)[b.word]
    level = np.clip(np.rint(8 * np.log(pull)) + 160, 0, 255).astype(np.int64)
    learned = np.bincount(b.pair, b.trains, len(b.word)).astype(np.int64)
    return pa.Table.from_pylist(_ask(b.name, b.hashes, b.by_pair, [learned, level], buckets), schema=_ROWS)


def _report_tables(block: pa.Table, about: pa.Table, buckets: int) -> pa.Table:
    """Ask for all words of a block, and tell in how many tables it knows them as word and as context."""
    b = Block(block.to_pylist()[0])
    b.find_pairs()
    _, _, once = _received(about, b.by_pair)
    learned, guests, open_ = (np.bincount(*x, len(b.words)).astype(np.int64) for x in ((b.index, b.trains), (b.word, once), (b.context, once)))
    return pa.Table.from_pylist(_ask(b.name, b.words, b.by_word, [learned, guests, open_], buckets), schema=_ROWS)


_SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def _scores(block: pa.Table, about: pa.Table, totals: list[float]) -> pa.Table:
    b = Block(block.to_pylist()[0])
    of_words = pa.compute.equal(about.column("of"), "words")
    count, guests, roots, open_ = _received(about.filter(of_words), b.by_word)
    b.find_pairs()
    own, taken, _ = _received(about.filter(pa.compute.invert(of_words)), b.by_pair)
    everything, known = totals[:2]
    base = np.log10((count + ADD) / (everything + ADD * (known + 1)))
    back = STRENGTH + DISCOUNT * open_ / DRAWS
    chance = (own - DISCOUNT * taken / DRAWS + back[b.context] * _parent(guests, roots, totals)[b.word]) / (count[b.context] + STRENGTH)
    first = np.cumsum(b.sizes) - b.sizes
    return pa.table([pa.array(b.doc_ids, pa.int64()), pa.array(b.sizes), pa.array(np.add.reduceat((count > 0).astype(np.int64)[b.index], first)),
                     pa.array(np.full(len(b.sizes), int(everything))), pa.array(np.add.reduceat(base[b.index], first)),
                     pa.array(np.add.reduceat(np.log10(chance)[b.pair], first))], schema=_SCORES)


def _totals(answers: DataFrame) -> list[float]:
    """Words learned, distinct ones, and customers and tables of the parent, over all buckets."""
    sums = answers.where("block < 0").agg(*[F.sum(F.get("sums", F.lit(i))) for i in range(4)]).first()
    return [x or 0.0 for x in sums]


def text_scores(docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``trains`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (smoothed single words) and score. The
    perplexity of a text is 10 ** (-score / n_tokens). Words are runs without
    blanks, A-Z counting as a-z. ``docs`` needs doc_id and text; other columns
    are ignored.

    A null or empty text is an end alone. Repeated rows each count and are each
    scored; null ids pass through. Without training rows every
    token is the unknown word, whose chance is then 1.
    """
    spark = docs.sparkSession
    ws = tables.Workspace(spark, "language-model")
    docs = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).cast("long").alias("trains"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    buckets = size // BLOCK_BYTES + 1
    blocks = ws.store(docs.mapInArrow(_blocks, "block long, parts array<binary>, doc_ids array<long>"), "blocks")

    def beside(answers: DataFrame, use, ddl: str = _ROWS_DDL) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(use, ddl)

    def in_buckets(asked: DataFrame, use, name: str) -> DataFrame:
        before = spark.conf.get(_CLEANUP)
        spark.conf.set(_CLEANUP, "true")
        try:
            return ws.store(asked.groupBy("bucket").applyInArrow(use, _ROWS_DDL), name)
        finally:
            spark.conf.set(_CLEANUP, before)

    words_ = in_buckets(blocks.mapInArrow(lambda it: _ask_words(it, buckets), _ROWS_DDL), lambda t: word_totals(t, ROOT_DISCOUNT, 0), "words0")
    totals = _totals(words_)
    for sweep in range(1, SWEEPS + 1):
        pairs = in_buckets(beside(words_, lambda b, a: _ask_pairs(b, a, totals, buckets)), lambda t: _seated(t, sweep), f"pairs{sweep}")
        words_ = in_buckets(beside(pairs, lambda b, a: _report_tables(b, a, buckets)), lambda t: word_totals(t, _root(totals), sweep), f"words{sweep}")
        ws.drop(f"words{sweep - 1}", f"pairs{sweep - 1}")
        totals = _totals(words_)
    both = words_.withColumn("of", F.lit("words")).unionByName(pairs.withColumn("of", F.lit("pairs")))
    return beside(both, lambda b, a: _scores(b, a, totals), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned on nine of ten folds."""
    held = tables.fold(F.col("doc_id"), 10) == 0
    scored = text_scores(tables.documents(spark, data_dir), ~held)
    return scored.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
