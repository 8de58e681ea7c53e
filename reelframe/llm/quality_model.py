"""Quality of documents from labels of whole documents.

A document is a bag of passages. Every passage is encoded; gated attention,
learned from document labels alone, weighs the passages; and the weighted mean
of their codes gives the score. A page of junk in a long text can thus decide,
although nobody marked it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.words import Words, gram_hashes, mix, slices, word_hashes, words

PASSAGE_WORDS = 100

#: Labelled documents to learn from.
SAMPLE = 5000
CODE, GATE = 24, 12
EPOCHS = 60

# Byte classes whose shares describe a passage: each ASCII sign, blanks, digits, letters by case, and the rest.
_KIND = np.arange(256)
_KIND[128:] = 1
_KIND[:32] = 2
_KIND[[10, 32]] = 3, 4
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 5, 6, 7
_CODES, _KIND = np.unique(_KIND, return_inverse=True)
KINDS = len(_CODES)
WIDTH = KINDS + 4


def _repeats(w: Words, size: int = 4) -> np.ndarray:
    """For each word, whether the words from it on occur again in the same text."""
    grams = gram_hashes(word_hashes(w), size)
    out = np.zeros(len(w.start))
    text = w.text
    own = text[: len(grams)] == text[size - 1 :] if len(grams) else np.zeros(0, bool)
    keys = mix(grams[own] + text[: len(grams)][own].astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    out[np.flatnonzero(own)] = counts[inverse] > 1
    return out


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Description of every passage, and the first passage of each text; a text without words has one."""
    w = words(column)
    counts = np.maximum(-(-w.counts // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    total = first[-1]
    place = np.arange(len(w.start)) - np.repeat(w.first[:-1], w.counts)
    of_word = np.repeat(first[:-1], w.counts) + place // PASSAGE_WORDS
    upto = np.append(w.start[1:], len(w.data))
    kinds = np.zeros(total * KINDS)
    if len(w.start):
        of_byte = np.repeat(of_word, upto - w.start)
        kinds = np.bincount(of_byte * KINDS + _KIND[w.data[w.start[0] :]], minlength=total * KINDS).astype(float)
    kinds = kinds.reshape(total, KINDS)
    held = np.bincount(of_word, minlength=total)
    some = np.maximum(held, 1)
    x = np.empty((total, WIDTH), np.float32)
    x[:, :KINDS] = np.sqrt(kinds / np.maximum(kinds.sum(1, keepdims=True), 1))
    x[:, KINDS] = np.bincount(of_word, w.end - w.start, total) / some / 10
    x[:, KINDS + 1] = np.bincount(of_word, _repeats(w), total) / some
    x[:, KINDS + 2] = np.log1p(held) / 5
    x[:, KINDS + 3] = held == 0
    return x, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and output layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(size=shape) / np.sqrt(shape[0])
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)
        self.p = {"encode": draw(WIDTH, CODE), "shift": np.zeros(CODE), "tanh": draw(CODE, GATE), "gate": draw(CODE, GATE),
                  "weigh": draw(GATE), "out": draw(CODE), "bias": np.zeros(1)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.diff(first)
        code = np.tanh(x @ p["encode"] + p["shift"])
        t, g = np.tanh(code @ p["tanh"]), _sigmoid(code @ p["gate"])
        a = (t * g) @ p["weigh"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first[:-1]), sizes))
        a /= np.repeat(np.add.reduceat(a, first[:-1]), sizes)
        bag = np.add.reduceat(a[:, None] * code, first[:-1])
        return {"code": code, "t": t, "g": g, "a": a, "bag": bag, "score": _sigmoid(bag @ p["out"] + p["bias"])}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each text."""
        return self._forward((x - self.mean) / self.scale, first)["score"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f, sizes = self.p, self._forward(x, first), np.diff(first)
        error = (f["score"] - label) / len(label)
        bag = np.repeat(error[:, None] * p["out"], sizes, 0)
        pull = (bag * f["code"]).sum(1)
        a = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, first[:-1]), sizes))
        t = a[:, None] * p["weigh"] * f["g"] * (1 - f["t"] ** 2)
        g = a[:, None] * p["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        code = (f["a"][:, None] * bag + t @ p["tanh"].T + g @ p["gate"].T) * (1 - f["code"] ** 2)
        return {"encode": x.T @ code, "shift": code.sum(0), "tanh": f["code"].T @ t, "gate": f["code"].T @ g,
                "weigh": (f["t"] * f["g"]).T @ a, "out": f["bag"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, seed: int = 11) -> AttentionModel:
        """Adam on shuffled batches of documents."""
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-2
        x = (x - self.mean) / self.scale
        rng = np.random.default_rng(seed)
        m, v, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(label))
            for part in np.array_split(order, max(len(order) // 64, 1)):
                sizes = first[part + 1] - first[part]
                start = np.concatenate([[0], np.cumsum(sizes)])
                rows = np.arange(start[-1]) + np.repeat(first[part] - start[:-1], sizes)
                step += 1
                for k, grad in self._gradients(x[rows], start, label[part]).items():
                    grad = grad + 1e-4 * self.p[k]
                    m[k], v[k] = 0.9 * m[k] + 0.1 * grad, 0.99 * v[k] + 0.01 * grad**2
                    rate = 0.01 * (1 - epoch / EPOCHS)
                    self.p[k] = self.p[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
        return self


def fit(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Learn from at most SAMPLE labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1; null is left out). Without any
    label the model scores everything 0.5.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, first = passages(batch.column("text"))
            bags = [x[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(bags)], ["doc_id", "label", "bag"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long"), "text", F.col("label").cast("int")).mapInArrow(run, "doc_id long, label int, bag binary").toArrow()
    model = AttentionModel()
    if not rows.num_rows:
        model.p["out"][:] = 0
        return model
    rows = rows.sort_by("doc_id")
    bags = [np.frombuffer(b, np.float32).reshape(-1, WIDTH) for b in rows.column("bag").to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return model.fit(np.concatenate(bags).astype(float), first, rows.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: AttentionModel, name: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``name``, the chance (0 to 1) that a document is good.

    Null and empty texts are scored too, as one passage without words. Other
    columns, repeated rows and null ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(text):
        column = pa.RecordBatch.from_arrays([pa.array(text, pa.string())], ["text"])
        return _series([shared.value.scores(*passages(b.column("text"))) for b in slices(iter([column]))])

    return docs.withColumn(name, rate("text"))


def _series(parts: list[np.ndarray]):
    import pandas as pd

    return pd.Series(np.concatenate(parts) if parts else np.zeros(0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned on two of three folds of the labels."""
    docs, labels = tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs, labels.where(tables.fold(F.col("doc_id"), 3) != 1))
    held = F.coalesce(tables.fold(F.col("doc_id"), 3) == 1, F.lit(False))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.5, 1).otherwise(0).alias("predicted"))
