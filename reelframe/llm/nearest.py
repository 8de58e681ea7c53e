"""Exact top-k search by inner product with pivot elimination.

Distances to a set of pivots are computed once per vector. By the triangle
inequality they bound the distance of any query and vector from below, and so
the inner product from above. Vectors are scored in the order of their bounds
until no bound reaches the k-th best score, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.session import new_work_path

PIVOTS = 24

#: Queries searched at once; a block is sent to all executors, so this bounds the broadcast.
QUERY_BLOCK = 4096

#: Vectors scored between two looks at the stopping rule.
STRIDE = 64


def spread_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other, each the farthest from those before it."""
    chosen = [int(np.argmax((vectors**2).sum(1)))]
    nearest = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        if nearest.max() == 0:
            break
        chosen.append(int(np.argmax(nearest)))
    return vectors[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id; an id counts once."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    if len(ids) > 1:
        fresh = np.append(True, (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1]))
        ids, scores = ids[fresh], scores[fresh]
    return ids[:k], scores[:k]


class Search:
    """Best vectors so far for each query of a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.pivots = spread_pivots(queries)
        self.to_pivots = _distances(queries, self.pivots)
        self.norms = (queries**2).sum(1)
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        self.scored = 0

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        table = _distances(vectors, self.pivots).T.copy()
        norms = (vectors**2).sum(1)
        for j, query in enumerate(self.queries):
            apart = np.abs(table[0] - self.to_pivots[j, 0])
            for p in range(1, len(table)):
                np.maximum(apart, np.abs(table[p] - self.to_pivots[j, p]), out=apart)
            reach = (norms + self.norms[j]) * (0.5 + 1e-9) - apart**2 / 2 + 1e-3
            best_ids, best = self.found[j]
            live = np.flatnonzero(reach >= best[-1]) if len(best) == self.k else np.arange(len(ids))
            live = live[np.argsort(-reach[live])]
            at, size = 0, STRIDE
            while at < len(live) and (len(best) < self.k or reach[live[at]] >= best[-1]):
                part = live[at : at + size]
                at, size = at + size, size * 2
                part = part[ids[part] != self.query_ids[j]]
                self.scored += len(part)
                best_ids, best = _best(np.append(best_ids, ids[part]), np.append(best, vectors[part] @ query), self.k)
            self.found[j] = best_ids, best


def _matrices(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector").flatten().to_numpy()
    return ids, vectors.reshape(-1, width)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    ``vectors`` has vec_id (long) and vector (array of double holding whole
    numbers; scores must be below 2**53). Returns query_id, rank (from 1),
    vec_id and score. A query never finds its own id. Ties go to the smaller
    id; an id given twice counts once. Rows with a null id, an empty or null
    vector, or a null or non-finite component take no part. Vectors of
    different lengths do not meet.

    Queries are searched in blocks of QUERY_BLOCK. Each block's result is written
    before the next one is read, so neither the plan nor the memory in use grows
    with the number of queries.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & sound).select("vec_id", "vector")
    schema, path = "query_id long, vec_id long, score long", f"{new_work_path(spark, 'nearest')}/found"

    def search(width: int, rows: list) -> None:
        block = spark.sparkContext.broadcast((
            np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows], float)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Search(*block.value, k)
            for batch in batches:
                if batch.num_rows:
                    found.add(*_matrices(batch, width))
            sizes = [len(ids) for ids, _ in found.found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found.query_ids, sizes)), pa.array(np.concatenate([i for i, _ in found.found])),
                 pa.array(np.concatenate([s for _, s in found.found]).astype(np.int64))], ["query_id", "vec_id", "score"])

        vectors.where(F.size("vector") == width).mapInArrow(run, schema).write.mode("append").parquet(path)
        block.destroy()

    spark.createDataFrame([], schema).write.parquet(path)

    rows: list = []
    queries = vectors.where(is_query).dropDuplicates(["vec_id"]).orderBy(F.size("vector"), "vec_id")
    for row in queries.toLocalIterator():
        if rows and (len(rows) == QUERY_BLOCK or len(row.vector) != len(rows[0].vector)):
            search(len(rows[0].vector), rows)
            rows = []
        rows.append(row)
    if rows:
        search(len(rows[0].vector), rows)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return spark.read.schema(schema).parquet(path).distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors of every 50th embedding, on components cut to 1/256."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"),
        F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("finite"))
    return top_k(vectors.where("finite"), F.col("vec_id") % 50 == 0)
