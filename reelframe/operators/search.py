"""Seeded settings search with a stored, resumable trial table.

The driver only draws settings; every fit and score is a Spark job. Trial t
draws its settings from a generator seeded by (seed, t), so a restarted search
draws the same settings again, skips trials already stored, and continues
with the next one. Trials are appended one at a time, so a stop loses at most
the trial in flight.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources.store import append_trials, read_trials


def draw(space: dict, seed: int, trial: int) -> dict:
    """Settings for one trial. Space entries: ``("uniform", lo, hi)``,
    ``("int", lo, hi)``, ``("choice", [values])``, ``("log_grid", lo, hi, n)``
    (n log-spaced steps) or ``("loguniform", lo, hi)``."""
    rng = np.random.default_rng([seed, trial])
    out = {}
    for name, spec in space.items():
        kind = spec[0]
        if kind == "uniform":
            out[name] = float(rng.uniform(spec[1], spec[2]))
        elif kind == "int":
            out[name] = int(rng.integers(spec[1], spec[2] + 1))
        elif kind == "choice":
            out[name] = spec[1][int(rng.integers(0, len(spec[1])))]
        elif kind == "log_grid":
            grid = np.logspace(math.log10(spec[1]), math.log10(spec[2]), spec[3])
            out[name] = float(grid[int(rng.integers(0, spec[3]))])
        elif kind == "loguniform":
            out[name] = float(math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2]))))
        else:
            raise ValueError(f"unknown space entry {spec!r} for {name}")
    return out


def params_to_text(params: dict) -> dict[str, str]:
    """Settings stored as values (never indexes), printed so they read back exactly."""
    return {k: repr(v) if isinstance(v, float) else str(v) for k, v in params.items()}


def params_from_text(text: dict[str, str]) -> dict:
    out = {}
    for k, v in text.items():
        if v in ("True", "False"):
            out[k] = v == "True"
            continue
        try:
            out[k] = int(v)
        except ValueError:
            try:
                out[k] = float(v)
            except ValueError:
                out[k] = v
    return out


def parallel_map(fn: Callable, items: list, workers: int = 4) -> list:
    """Run independent Spark fits from driver threads, as ``CrossValidator``'s
    parallelism does: each fit's jobs are small, so several share the cluster
    at once. Results keep the order of ``items``."""
    if workers <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def fold_mse(estimator, data: DataFrame, fold: int, label: str = "label") -> float | None:
    """Fit without ``fold`` and return the squared error on it, or nothing for an empty fold."""
    model = estimator.fit(data.where(F.col("fold") != fold))
    scored = model.transform(data.where(F.col("fold") == fold))
    return scored.agg(F.avg(F.pow(F.col("prediction") - F.col(label), 2))).first()[0]


def run_search(spark: SparkSession, data: DataFrame, model: str, make: Callable[[dict], object], space: dict,
               n_trials: int, folds: list[int], path: str, seed: int = 42, loss: Callable = fold_mse) -> DataFrame:
    """Score ``n_trials`` settings by ``loss(make(settings), data, fold)``, resuming from the
    trials already stored at ``path``; returns every stored trial of ``model``."""
    stored = read_trials(spark, path).where(F.col("model") == model)
    done = {r["trial"] for r in stored.groupBy("trial").count().where(F.col("count") >= len(folds)).collect()}
    for t in range(n_trials):
        if t in done:
            continue
        params = draw(space, seed, t)
        estimator = make(params)
        text = params_to_text(params)
        losses = parallel_map(lambda f: loss(estimator, data, f), folds, workers=10)
        rows = [(model, t, text, f, x) for f, x in zip(folds, losses)]
        append_trials(spark, rows, path)
    return read_trials(spark, path).where(F.col("model") == model)


def mark_best(trials: DataFrame) -> DataFrame:
    """``is_best`` = 1 on every row of the trial with the lowest mean loss per
    model, the earliest trial on ties."""
    per = trials.groupBy("model", "trial").agg(F.avg("loss").alias("mean_loss"))
    best = per.groupBy("model").agg(F.min_by("trial", F.struct("mean_loss", "trial")).alias("best"))
    return trials.join(best, on="model").withColumn(
        "is_best", (F.col("trial") == F.col("best")).cast("int")).drop("best")
