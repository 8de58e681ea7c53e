import numpy as np

from pyspark.sql import functions as F

from reelframe.llm import nearest


def _brute(rows, k):
    rows = {i: v for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in rows if i % 10 == 0):
        scored = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(5)
    centres = rng.integers(-200, 200, (6, 12))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.integers(-9, 9, 12)]) for i in range(400)]
    rows += [(i, rows[30][1]) for i in range(500, 560)]  # ties
    rows += [(600, None), (610, []), (620, [1.0, None]), (630, [float("nan")] * 12), (640, [float("inf")] * 12),
             (650, [3.0, 4.0]), (651, [1.0, 1.0]), (None, rows[0][1]), rows[20], rows[21], (660, [0.0] * 12)]
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, vector array<double>, rank int").repartition(3)
    got = [tuple(r) for r in nearest.top_k(docs, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _brute(rows, 5)
    assert nearest.top_k(docs.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_pivots_spare_most_scores():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(40, 16))[rng.integers(0, 40, 8000)] * 300 + rng.normal(size=(8000, 16)) * 5)
    search = nearest.Search(np.arange(100), vectors[:100], 5)
    search.add(np.arange(8000), vectors)
    assert search.scored < 0.2 * 100 * 8000
