"""A feed-forward ReLU regressor trained data-parallel on Spark.

Each round is one Spark job: every partition starts from the broadcast
weights, takes a few dropout mini-batch Adam steps on its own fitting rows,
and returns its weights together with the validation error of the incoming
model. The driver averages the weights by row count (parameter averaging) and
stops when the validation RMSE has not improved for ``patience`` rounds,
keeping the best weights. Only O(parameters) per partition reaches the
driver, never data rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class NetworkSettings:
    hidden: tuple[int, ...] = (300,)
    dropout: float = 0.1
    learning_rate: float = 1e-3
    patience: int = 6
    max_rounds: int = 200
    batch: int = 16
    seed: int = 42

    def check(self) -> None:
        if not 1 <= len(self.hidden) <= 11 or not all(300 <= h <= 1100 for h in self.hidden):
            raise ValueError(f"hidden layers {self.hidden} outside 1-11 layers of 300-1,100 units")
        if not 0.1 <= self.dropout <= 0.6:
            raise ValueError(f"dropout {self.dropout} outside [0.1, 0.6]")
        if not 1e-5 <= self.learning_rate <= 1.8e-3:
            raise ValueError(f"learning rate {self.learning_rate} outside [1e-5, 1.8e-3]")
        if self.patience not in (3, 6, 9):
            raise ValueError(f"patience {self.patience} not one of 3, 6, 9")


def init_weights(n_in: int, s: NetworkSettings, bias_out: float) -> list[np.ndarray]:
    rng = np.random.default_rng(s.seed)
    sizes = [n_in, *s.hidden, 1]
    ws = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        ws.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)))
        ws.append(np.zeros(b))
    ws[-1][:] = bias_out
    return ws


def forward(ws: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    for i in range(0, len(ws) - 2, 2):
        h = np.maximum(h @ ws[i] + ws[i + 1], 0.0)
    return (h @ ws[-2] + ws[-1])[:, 0]


def _local_train(ws, x, y, s: NetworkSettings, rng) -> list[np.ndarray]:
    """Mini-batch Adam steps with dropout, one for every batch of the rows given."""
    ws = [w.copy() for w in ws]
    m = [np.zeros_like(w) for w in ws]
    v = [np.zeros_like(w) for w in ws]
    parts = np.array_split(rng.permutation(len(y)), -(-len(y) // s.batch))
    for step, idx in enumerate(parts, 1):
        xb, yb = x[idx], y[idx]
        acts, masks, h = [xb], [], xb
        for i in range(0, len(ws) - 2, 2):
            h = np.maximum(h @ ws[i] + ws[i + 1], 0.0)
            mask = (rng.random(h.shape) >= s.dropout) / (1.0 - s.dropout)
            h = h * mask
            acts.append(h)
            masks.append(mask)
        err = (h @ ws[-2] + ws[-1])[:, 0] - yb
        rmse = np.sqrt(np.mean(err ** 2)) + 1e-12
        g = (err / (len(yb) * rmse))[:, None]  # gradient of RMSE w.r.t. outputs
        grads = [None] * len(ws)
        for layer in range(len(ws) // 2 - 1, -1, -1):
            grads[2 * layer] = acts[layer].T @ g
            grads[2 * layer + 1] = g.sum(axis=0)
            if layer > 0:
                g = (g @ ws[2 * layer].T) * (acts[layer] > 0) * masks[layer - 1]
        for i, gr in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * gr
            v[i] = 0.999 * v[i] + 0.001 * gr * gr
            mh = m[i] / (1 - 0.9 ** step)
            vh = v[i] / (1 - 0.999 ** step)
            ws[i] = ws[i] - s.learning_rate * mh / (np.sqrt(vh) + 1e-8)
    return ws


def train_network(df: DataFrame, features: str, label: str, part: str, s: NetworkSettings) -> list[np.ndarray]:
    """Train on rows with ``part`` = 'fit', stop early on rows with 'valid'."""
    s.check()
    spark = df.sparkSession
    n_in = len(df.select(features).first()[0])
    bias = df.where(F.col(part) == "fit").agg(F.avg(label)).first()[0]
    ws = init_weights(n_in, s, bias)
    shapes = [w.shape for w in ws]
    data = df.select(F.col(features).alias("x"), F.col(label).alias("y"), F.col(part).alias("part")).cache()
    best, best_err, waited = ws, float("inf"), 0
    for rnd in range(s.max_rounds):
        bc = spark.sparkContext.broadcast(ws)

        def run(batches, rnd=rnd, bc=bc):
            # Batches stream through; every fitting row is used once a round.
            w0 = ws_now = bc.value
            n, sse, nv = 0, 0.0, 0
            rng = np.random.default_rng([s.seed, rnd, TaskContext.get().partitionId()])
            for pdf in batches:
                fit, val = pdf[pdf.part == "fit"], pdf[pdf.part == "valid"]
                if len(val):
                    sse += float(np.sum((forward(w0, np.stack(val.x.to_numpy())) - val.y.to_numpy()) ** 2))
                    nv += len(val)
                if len(fit):
                    ws_now = _local_train(ws_now, np.stack(fit.x.to_numpy()), fit.y.to_numpy(), s, rng)
                    n += len(fit)
            flat = np.concatenate([w.ravel() for w in ws_now]) * n
            yield pd.DataFrame({"i": np.arange(-3, len(flat)), "v": np.concatenate([[n, sse, nv], flat])})

        # Weights are summed on the executors: one number per weight comes back.
        rows = data.mapInPandas(run, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        sums = np.zeros(len(rows))
        for r in rows:
            sums[r.i + 3] = r.v
        bc.unpersist()
        total, sse, nv = sums[:3]
        err = np.sqrt(sse / nv) if nv else 0.0
        if err < best_err:
            best, best_err, waited = ws, err, 0
        else:
            waited += 1
            if waited >= s.patience:
                break
        avg = sums[3:] / total
        ws, pos = [], 0
        for shp in shapes:
            size = int(np.prod(shp))
            ws.append(avg[pos:pos + size].reshape(shp))
            pos += size
    data.unpersist()
    return best


def predict_network(df: DataFrame, ws: list[np.ndarray], features: str, keep: list[str]) -> DataFrame:
    """Score rows with trained weights, batch by batch inside each partition."""
    bc = df.sparkSession.sparkContext.broadcast(ws)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields] + ["pred double"])

    def score(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            out["pred"] = forward(bc.value, np.stack(pdf[features].to_numpy())) if len(pdf) else []
            yield out

    return df.select(*keep, features).mapInPandas(score, schema)
