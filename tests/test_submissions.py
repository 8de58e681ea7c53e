import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from reelframe.operators import cell_trees
from reelframe.plans import boosting


@pytest.fixture(scope="module")
def data(spark):
    # Made-up films: the label follows two features, one of them bent.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        a, b = rng.normal(size=2)
        split = "train" if i % 4 else "test"
        rows.append((i, split, i % 2 if split == "train" else None, float(2 * a + abs(b) + rng.normal() / 5), float(a), float(b)))
    df = spark.createDataFrame(rows, "id long, split string, fold int, label double, a double, b double")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df).cache()


BASES = ["linear", "flat"]


def _bases():
    return {"linear": LinearRegression(), "flat": LinearRegression(regParam=5.0)}


def _plain_trees(rows, trees, rate, depth, l2):
    """Symmetric trees grown row by row, with every cut between integer values tried."""
    x, y = np.array([r[:2] for r in rows]), np.array([r[2] for r in rows])
    predicted = np.full(len(y), y.mean())
    for _ in range(trees):
        left, leaf = y - predicted, np.zeros(len(y), int)
        for _ in range(depth):
            def gain(f, cut):
                parts = 2 * leaf + (x[:, f] > cut)
                return sum(left[parts == p].sum() ** 2 / ((parts == p).sum() + l2) for p in set(parts))
            f, cut = max(itertools.product((0, 1), range(3)), key=lambda c: (round(gain(*c), 9), -c[0], -c[1]))
            leaf = 2 * leaf + (x[:, f] > cut)
        for p in set(leaf):
            predicted[leaf == p] += rate * left[leaf == p].sum() / ((leaf == p).sum() + l2)
    return predicted


def test_trees_from_sums_equal_trees_from_rows(spark):
    rng = np.random.default_rng(9)
    rows = [(int(a), int(b), float(a * b + rng.normal())) for a, b in rng.integers(0, 4, (300, 2))]
    df = spark.createDataFrame([(0, *r) for r in rows], "side int, a int, b int, y double")
    edges = [[0.5, 1.5, 2.5]] * 2
    cells = cell_trees.cell_sums(df, ["a", "b"], "y", edges, 4, "side")[0]
    found = cell_trees.predictions(cells, 2, 4, [1, 12], 0.3, 2, 3.0)
    for trees, cell_values in found.items():
        want = _plain_trees(rows, trees, 0.3, 2, 3.0)
        assert [cell_values[a + 4 * b] for a, b, _ in rows] == pytest.approx(want.tolist(), rel=1e-9)
    error = np.sqrt(np.mean((np.array([r[2] for r in rows]) - want) ** 2))
    assert cells.error(found[12]) == pytest.approx(error)


def test_curve_and_holdout_beat_the_mean(spark, sf01):
    curve = {r.trees: r for r in boosting.shallow_iteration_curve(spark, sf01).collect()}
    assert list(curve) == [1000, 3000, 6000]
    held = boosting.shallow_holdout(spark, sf01).collect()
    rmse = np.sqrt(np.mean([(r.y - r.pred) ** 2 for r in held]))
    assert curve[1000].holdout_rmse == pytest.approx(rmse) and curve[1000].n_holdout == len(held)
    fitted = boosting.base_features(spark, sf01)[0].join(spark.createDataFrame([(r.id,) for r in held], "id long"), "id", "left_anti")
    mean = fitted.agg(F.avg("y")).first()[0]
    plain = np.sqrt(np.mean([(r.y - mean) ** 2 for r in held]))
    assert rmse < 0.9 * plain and all(r.holdout_rmse < plain for r in curve.values())
