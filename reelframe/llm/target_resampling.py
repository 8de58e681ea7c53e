"""Draw documents that resemble a target collection.

Texts are described by how often each bucket of hashed word runs occurs. The
gain of a bucket is the log of its share in the target against its share in the
corpus, and a document's weight is the sum of its gains. Adding Gumbel noise and
taking the highest scores draws without replacement in proportion to the
weights' exponentials.

A batch's texts are joined with separators, and one pass of a regular expression
finds all their words. The words' places tell which document each belongs to, so
runs that cross from one document into the next are masked before counting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.words import slices, utf8
from reelframe.operators.splits import global_rank

#: Runs of letters, digits and anything outside ASCII, in lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: Bytes searched for words at once; bounds memory, not the result.
PIECE_BYTES = 2 << 20


def _step_tables() -> np.ndarray:
    """For each power of two n, what n zero bytes after a text do to its CRC-32, by byte of the CRC."""
    base = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        base = np.where(base & 1, (base >> np.uint32(1)) ^ np.uint32(0xEDB88320), base >> np.uint32(1))
    one = np.stack([base, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3))])
    steps = [one]
    for _ in range(31):
        steps.append(np.stack([_stepped(row, steps[-1]) for row in steps[-1]]))
    return np.stack(steps)


def _stepped(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


_STEPS = _step_tables()
_SPACE = crc32(b" ")


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row, from the CRC of each and the bytes of the second."""
    crc = first.copy()
    for k in range(int(size.max(initial=0)).bit_length()):
        on = np.flatnonzero(size >> k & 1)
        crc[on] = _stepped(crc[on], _STEPS[k])
    return crc ^ second


class Found(NamedTuple):
    """Words of a piece of text: CRC-32, bytes, and the document of each. The first ``old`` were in the last piece too."""

    crc: np.ndarray
    size: np.ndarray
    doc: np.ndarray
    old: int


def _found(column: pa.Array) -> Iterator[Found]:
    """All words of the texts of a column, in pieces that overlap by the words that a run can reach back."""
    data, offsets = utf8(column)
    joined = b"\n".join([data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]).lower()
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    before, at = Found(np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), 0), 0
    while at < len(joined):
        end = at + PIECE_BYTES
        if end < len(joined):
            word = WORD.match(joined, end)
            end = word.end() if word else end
        words = [(m.start(), m.group()) for m in WORD.finditer(joined, at, min(end, len(joined)))]
        place = np.fromiter((p for p, _ in words), np.int64, len(words))
        crc = np.fromiter((crc32(w) for _, w in words), np.uint32, len(words))
        size = np.fromiter((len(w) for _, w in words), np.int64, len(words))
        doc = np.searchsorted(starts, place, "right") - 1
        old = min(LONGEST - 1, len(before.crc))
        before = Found(*(np.concatenate([a[len(a) - old :], b]) for a, b in zip(before[:3], (crc, size, doc))), old)
        yield before
        at = end


def _runs(found: Found) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and document of every run of 1 to LONGEST words that ends in this piece."""
    crc, size, doc, old = found
    own = crc
    for n in range(LONGEST):
        if n:
            # A run grows by one word in front.
            own = joined_crc(joined_crc(crc[:-n], np.full(len(crc) - n, _SPACE, np.uint32), np.ones(len(crc) - n, np.int64)), own[1:], length[1:])
            length = size[:-n] + 1 + length[1:]
        else:
            length = size
        last = np.arange(n, len(crc))
        inside = (doc[: len(own)] == doc[last]) & (last >= old)
        yield (own[inside] % BUCKETS).astype(np.int64), doc[last][inside]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts. One row of BUCKETS numbers leaves a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for found in _found(batch.column("text")):
                for bucket, _ in _runs(found):
                    counts += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": counts})

    out = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n  # a fixed number of rows
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * ln(share in the target / share in the corpus)) of each bucket, one occurrence added to each."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(((t + 1) * (all_corpus + BUCKETS)) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs of 1 to LONGEST words) and weight (the sum of their gains) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            words, features, weight = (np.zeros(n, np.int64) for _ in range(3))
            for found in _found(batch.column("text")):
                words += np.bincount(found.doc[found.old :], minlength=n)
                for bucket, doc in _runs(found):
                    features += np.bincount(doc, minlength=n)
                    # Sums of whole numbers below 2**53 are exact.
                    weight += np.bincount(doc, gains[bucket], n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, (words, features, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def _noise(key: Column) -> Column:
    """Gumbel noise in thousandths, the same for a key in every run."""
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, the likelier the more they resemble ``target``.

    Returns doc_id, n_words, n_features, weight, score and rank of every document; rank counts drawn documents from 1 by
    falling score, ties going to the smaller doc_id, and is null for the others. ``docs`` needs doc_id and text,
    ``target`` text; other columns are ignored.

    Null and empty texts have no words and a weight of 0. Repeated rows are drawn one by one. Rows without a doc_id
    have no score and are never drawn. An empty target leaves all weights to the smoothing; no documents give no rows.
    """
    ws = tables.Workspace(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    key = F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    scored = ws.store(weigh(docs, gains).withColumn("score", (F.col("weight") + _noise(key)).cast("long")), "scored")
    able = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    drawn = able.count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    ranked = global_rank(able, order, "place").withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1).cast("long"))
    rest = scored.where((F.col("n_words") < least_words) | F.col("score").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).unionByName(rest)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on for tasks like those of the benchmark."""
    drawn = resample(tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
