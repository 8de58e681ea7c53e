"""Boosted symmetric trees on a few numeric features, grown from sums.

Features are cut into bins, and one aggregate returns the rows, labels and
squared labels of every cell of the grid. Boosting with squared loss needs
nothing else, so thousands of trees cost one pass over the rows, however many
there are. The grid has ``bins ** features`` cells at most, which bounds what
reaches the driver.

All nodes of one level of a symmetric tree split at the same place, and an L2
penalty shrinks the leaves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_CELLS = 100_000


class Cells(NamedTuple):
    """Sums over the rows of each cell of the grid."""

    n: np.ndarray
    y: np.ndarray
    yy: np.ndarray

    def error(self, predicted: np.ndarray) -> float:
        """Root mean squared error of one prediction per cell; not a number without rows."""
        total = self.n.sum()
        return float(np.sqrt(max((self.yy - 2 * predicted * self.y + self.n * predicted**2).sum(), 0.0) / total)) if total else float("nan")


def no_cells(features: int, bins: int) -> Cells:
    return Cells(*np.zeros((3, bins**features)))


def bin_edges(df: DataFrame, features: list[str], bins: int) -> list[list[float]]:
    """Inner borders of about equally filled bins of each feature."""
    if bins ** len(features) > MOST_CELLS:
        raise ValueError(f"{bins} bins of {len(features)} features make more than {MOST_CELLS} cells")
    shares = [i / bins for i in range(1, bins)]
    return [sorted(set(q)) for q in df.approxQuantile(features, shares, 0.001)]


def _bin(feature: str, edges: list[float]) -> Column:
    return F.size(F.filter(F.lit(edges), lambda e: e < F.col(feature))) if edges else F.lit(0)


def cell_of(features: list[str], edges: list[list[float]], bins: int) -> Column:
    """The number of a row's cell."""
    return sum((_bin(f, e) * bins**i for i, (f, e) in enumerate(zip(features, edges))), F.lit(0))


def cell_sums(df: DataFrame, features: list[str], label: str, edges: list[list[float]], bins: int, by: str) -> dict:
    """Cells of the rows for each value of the column ``by``, in one job."""
    cell = cell_of(features, edges, bins)
    y = F.col(label).cast("double")
    rows = df.groupBy(by, cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy")).collect()
    out = {}
    for r in rows:
        cells = out.setdefault(r[by], no_cells(len(features), bins))
        cells.n[r.cell], cells.y[r.cell], cells.yy[r.cell] = r.n, r.y, r.yy
    return out


def predictions(cells: Cells, features: int, bins: int, trees: list[int], learning_rate: float, depth: int, l2: float) -> dict[int, np.ndarray]:
    """What the ensemble predicts for every cell after its first so many trees, for each number in ``trees``."""
    grid = np.arange(bins**features)
    place = [grid // bins**i % bins for i in range(features)]
    out, held = {}, cells.n > 0
    predicted = np.full(len(grid), cells.y.sum() / max(cells.n.sum(), 1))
    n, own = cells.n[held], [p[held] for p in place]
    for tree in range(1, max(trees) + 1):
        left = cells.y[held] - n * predicted[held]
        leaf, leaf_held = np.zeros(len(grid), np.int64), np.zeros(len(n), np.int64)
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for f in range(features):
                sums = [np.bincount(leaf_held * bins + own[f], x, bins << level).reshape(-1, bins) for x in (left, n)]
                low = [s.cumsum(1)[:, :-1] for s in sums]
                high = [s.sum(1, keepdims=True) - a for s, a in zip(sums, low)]
                gain = (low[0] ** 2 / (low[1] + l2) + high[0] ** 2 / (high[1] + l2)).sum(0)
                cut = int(gain.argmax())
                best = max(best, (float(gain[cut]), -f, -cut))
            f, cut = -best[1], -best[2]
            leaf, leaf_held = 2 * leaf + (place[f] > cut), 2 * leaf_held + (own[f] > cut)
        value = np.bincount(leaf_held, left, 1 << depth) / (np.bincount(leaf_held, n, 1 << depth) + l2)
        predicted = predicted + learning_rate * value[leaf]
        if tree in trees:
            out[tree] = predicted
    return out
