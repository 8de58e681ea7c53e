import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from reelframe.llm import target_resampling

TEXTS = ["the cat sat on the mat " * 5, "", None, "One, two; THREE-four", "é à ß ñandú 日本語 words", "a", "x " * 30, "\n\n", "İstanbul ÀÉ K", "the cat sat on the mat " * 5,
         "w" * 5000 + " " + "v" * 70000 + " end", *(" ".join(f"w{(i * j) % 37}" for j in range(15 + i)) for i in range(40))]
TARGET = ["the cat and the dog", None, "sat on w3 w6 w9", "THE CAT"]


def _features(text):
    # Lower-cases A-Z only.
    text = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(rows, target):
    known = [(i, *_features(t)) for i, t in rows]
    s, t = Counter(b for _, _, f in known for b in f), Counter(b for x in target for b in _features(x)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out = []
    for i, n, f in known:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        out.append([i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for place, r in enumerate(able[: len(able) * 5 // 100], 1):
        r[5] = place
    return sorted(map(tuple, out), key=str)


def test_draw_equals_plain_python(spark, monkeypatch):
    rows = [*enumerate(TEXTS), *((100 + i, "plain text of some twenty words " * 4 + str(i)) for i in range(40)), (3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = target_resampling.resample(docs, target).collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows, TARGET)


def test_real_documents(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    got = [tuple(r) for r in target_resampling.document_resampling(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted([(r[0], *r[2:]) for r in _expected(rows, target)], key=str)


def test_pieces_change_nothing(monkeypatch):
    import pyarrow as pa

    def counted(size):
        monkeypatch.setattr(target_resampling, "PIECE_BYTES", size)
        counts = Counter()
        for found in target_resampling._found(pa.array(TEXTS)):
            for bucket, doc in target_resampling._runs(found):
                counts.update(zip(bucket.tolist(), doc.tolist()))
        return counts

    assert counted(1 << 20) == counted(7)


def test_crc_of_joined_texts():
    parts = [b"", b"a", b"hello", bytes(range(256)) * 300]
    for a in parts:
        for b in parts:
            got = target_resampling.joined_crc(np.array([crc32(a)], np.uint32), np.array([crc32(b)], np.uint32), np.array([len(b)]))
            assert got[0] == crc32(a + b)


def test_draws_favour_the_target(spark):
    # Made-up documents, half of them with the words of the target.
    docs = spark.createDataFrame([(i, ("alpha beta gamma " if i % 2 else "delta epsilon zeta ") * 10) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([("alpha beta gamma",)], "text string")
    drawn = target_resampling.resample(docs, target).where("rank is not null").collect()
    assert len(drawn) == 20 and all(r.doc_id % 2 for r in drawn)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(none, none).collect() == []
