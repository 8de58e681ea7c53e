import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelframe.plans import boosting, encoding, modeling


def _mean_rmse(spark, data_dir, out):
    hold = {r.id for r in modeling.holdout_films(spark, data_dir).where(F.col("holdout") == 1).collect()}
    rows = {r["id"]: r["revenue"] for r in pq.read_table(f"{data_dir}/film_train.parquet").to_pylist()}
    fit_mean = np.mean([math.log1p(v) for i, v in rows.items() if i not in hold])
    got = out.collect()
    assert {r.id for r in got} == hold
    rmse = math.sqrt(np.mean([(r.pred - r.y) ** 2 for r in got]))
    base = math.sqrt(np.mean([(fit_mean - r.y) ** 2 for r in got]))
    return rmse, base


def test_boosters_beat_the_mean_on_the_holdout(spark, sf01):
    for job in (boosting.leafwise_holdout, boosting.regularized_holdout):
        rmse, base = _mean_rmse(spark, sf01, job(spark, sf01))
        assert rmse < 0.9 * base, job.__name__


def test_tfidf_matches_a_direct_computation(spark, sf01):
    rows = {r["id"]: r["overview"] for r in pq.read_table(f"{sf01}/film_train.parquet").to_pylist()}
    docs = {}
    for i, text in rows.items():
        toks = re.findall(r"[^\W]+", (text or "").lower())
        docs[i] = Counter(toks + [a + " " + b for a, b in zip(toks, toks[1:])])
    n = len(docs)
    df = Counter(t for c in docs.values() for t in c)
    want = {}
    for i, c in docs.items():
        raw = {t: (1 + math.log(tf)) * (1 + math.log((1 + n) / (1 + df[t]))) for t, tf in c.items() if df[t] >= 5}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want.update({(i, t): v / norm for t, v in raw.items()})
    got = {(r.id, r.term): r.weight for r in encoding.overview_tfidf(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)


def test_network_beats_the_mean_on_the_holdout(spark, sf01):
    from reelframe.plans import network

    rmse, base = _mean_rmse(spark, sf01, network.mlp_holdout(spark, sf01))
    assert rmse < base
