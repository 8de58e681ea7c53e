import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.operators.encode import gapless_index
from reelframe.operators.search import run_search
from reelframe.operators.splits import dealt_folds
from reelframe.plans.jobs import assemble
from reelframe.session import new_work_path
from reelframe.sources.store import best_trials


def test_folds_are_balanced_within_each_class(spark):
    rows = spark.range(53).withColumn("stratum", (F.col("id") % 5 == 0).cast("int"))
    seen = Counter((r.stratum, r.fold) for r in dealt_folds(rows, "id", 4, 1).collect())
    for stratum in (0, 1):
        sizes = [seen[stratum, f] for f in range(4)]
        assert max(sizes) - min(sizes) <= 1 and min(sizes) > 0


def test_names_are_numbered_without_gaps(spark):
    names = spark.createDataFrame([("b",), ("a",), ("b",), ("é",), ("B",)], "feature string")
    assert {r.feature: r["index"] for r in gapless_index(names).collect()} == {"B": 1, "a": 2, "b": 3, "é": 4}


def test_a_stopped_search_resumes_and_the_first_best_trial_wins(spark):
    path = new_work_path(spark, "trials")
    data = spark.range(1)
    space = {"x": ("choice", [1, 2, 3])}
    run = []

    def loss(params, _, fold):
        run.append(fold)
        if len(run) == 5:  # the third trial breaks off in its first fold
            raise RuntimeError("stopped")
        return None if fold else 0.5

    with pytest.raises(RuntimeError):
        run_search(spark, data, "m", dict, space, 3, [0, 1], path, 4, loss)
    run[:] = [None] * 10
    stored = run_search(spark, data, "m", dict, space, 3, [0, 1], path, 4, loss)
    assert len(run) == 12 and stored.count() == 6
    assert best_trials(stored).first()["trial"] == 0
