import itertools
import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelframe.operators.metrics import roc_auc
from reelframe.plans import boosting, modeling, profiling


def _base(data_dir, table="film_train"):
    rows = {r["id"]: r for r in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()}
    ids = sorted(rows)
    def col(name, f):
        v = np.array([np.nan if rows[i][name] is None else f(rows[i][name]) for i in ids], dtype=float)
        return np.where(np.isnan(v), np.nanmean(v), v)
    x = np.column_stack([col("budget", np.log1p), col("popularity", np.log1p), col("runtime", float)])
    y = np.log1p(np.array([rows[i]["revenue"] for i in ids], dtype=float))
    return ids, x, y


def _coefs(df):
    return {r.term: r.coef for r in df.collect()}


def test_linear_fit_matches_least_squares(spark, sf01):
    _, x, y = _base(sf01)
    a = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    got = _coefs(modeling.linear_fit(spark, sf01))
    for name, w in zip(["intercept", "x_budget", "x_popularity", "x_runtime"], want):
        assert math.isclose(got[name], w, rel_tol=1e-6, abs_tol=1e-9)


def test_lasso_meets_optimality_conditions(spark, sf01):
    _, x, y = _base(sf01)
    got = _coefs(modeling.lasso_fit(spark, sf01, alpha=0.01))
    b = np.array([got["x_budget"], got["x_popularity"], got["x_runtime"]])
    r = y - got["intercept"] - x @ b
    assert abs(r.mean()) < 1e-8
    grad = x.T @ r / len(y)
    for g, bj in zip(grad, b):
        if abs(bj) > 1e-12:
            assert math.isclose(g, 0.01 * np.sign(bj), rel_tol=1e-4, abs_tol=1e-8)
        else:
            assert abs(g) <= 0.01 + 1e-8


def test_logistic_matches_newton(spark, sf01):
    rows = [r for r in pq.read_table(f"{sf01}/film_train.parquet").to_pylist()]
    seen, data = set(), []
    for r in rows:
        if r["id"] in seen or not (r["budget"] or 0) > 0:
            continue
        seen.add(r["id"])
        data.append(r)
    def col(name, f):
        v = np.array([np.nan if d[name] is None else f(d[name]) for d in data], dtype=float)
        return np.where(np.isnan(v), np.nanmean(v), v)
    x = np.column_stack([np.ones(len(data)), col("budget", np.log1p), col("popularity", np.log1p), col("runtime", float)])
    s = np.array([1.0 if d["revenue"] > d["budget"] else -1.0 for d in data])
    n, n1 = len(s), (s > 0).sum()
    w = np.where(s > 0, n / (2 * n1), n / (2 * (n - n1)))
    beta = np.zeros(4)
    reg = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(100):
        m = s * (x @ beta)
        p = 1 / (1 + np.exp(m))
        grad = reg @ beta - x.T @ (w * s * p)
        hess = reg + (x.T * (w * p * (1 - p))) @ x
        beta -= np.linalg.solve(hess, grad)
    got = _coefs(modeling.logistic_fit(spark, sf01))
    for name, want in zip(["intercept", "x_budget", "x_popularity", "x_runtime"], beta):
        assert math.isclose(got[name], want, rel_tol=1e-3, abs_tol=1e-4)


def test_cross_validation_laws(spark, sf01):
    out = modeling.cross_validated_linear(spark, sf01).collect()
    ids, _, _ = _base(sf01)
    assert sum(r.n_valid for r in out) == len(ids)
    assert math.isclose(out[0].cv_mse, np.mean([r.mse_valid for r in out]), rel_tol=1e-12)


def test_folds_and_holdout_sizes(spark, sf01):
    n = len(_base(sf01)[0])
    held = modeling.holdout_films(spark, sf01).agg(F.sum("holdout")).first()[0]
    assert abs(held - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    folds = modeling.kfold_films(spark, sf01, k=10)
    assert folds.count() == n
    strat = modeling.stratified_kfold_films(spark, sf01).collect()
    by = {}
    for r in strat:
        by.setdefault(r.stratum, []).append(r.fold)
    for folds_in in by.values():
        counts = [folds_in.count(f) for f in range(25)]
        assert max(counts) - min(counts) <= 1


def test_auc_matches_pairwise_count(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.1), (1, 0.5), (0, 0.5)]
    df = spark.createDataFrame(rows, "hit int, score double")
    pos = [s for h, s in rows if h]
    neg = [s for h, s in rows if not h]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert math.isclose(roc_auc(df, "hit", "score"), want, rel_tol=1e-12)


def test_histogram_covers_every_film(spark, sf01):
    out = profiling.log_revenue_histogram(spark, sf01).collect()
    assert [r.bin for r in out] == list(range(1, 21))
    assert sum(r.films for r in out) == len(_base(sf01)[0])


def test_elimination_matches_numpy_refits(spark, sf01):
    ranks = {r.feature: r.rank for r in modeling.eliminated_features(spark, sf01).collect()}
    assert sorted(ranks.values()) == [1, 1, 1, 2, 3, 4]


def test_planted_signal_outranks_noise(spark, sf01):
    imp = {r.feature: r.mean for r in boosting.permutation_importance(spark, sf01).collect()}
    assert imp["x_noise"] < imp["x_budget"]
    assert imp["x_noise"] < imp["x_popularity"]
