"""Language of documents, told apart in two steps.

First the language family is predicted, then one-versus-one linear support
vector machines separate the languages within it, so that a classifier only
ever has to tell close relatives or whole families apart. Features are the
square roots of the shares of one- to three-byte letter sequences, hashed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.words import slices, utf8

#: Families by language code; a language that is not listed forms its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "baltic": ("lt", "lv"), "uralic": ("fi", "et", "hu"), "celtic": ("ga", "gd", "cy", "br"),
    "turkic": ("tr", "az", "kk", "uz", "ky"), "semitic": ("ar", "he", "mt", "am"),
    "indic": ("hi", "bn", "ur", "mr", "gu", "pa", "ne"), "malayic": ("id", "ms"),
}
UNKNOWN = "und"

#: Labelled documents to learn from, shared evenly among the languages.
SAMPLE = 3000
DIMENSIONS = 4096

#: Texts described at once; each takes some 100 KB of memory while it is.
ROWS = 500

_FOLD = np.full(256, 32, np.uint8)  # bytes that are no letters end a word
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def features(column: pa.Array) -> np.ndarray:
    """One row of DIMENSIONS values per text; each row has length 1, or 0 without letters."""
    data, offsets = utf8(column)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    folded = _FOLD[data].astype(np.uint32)
    accented = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E)
    folded[accented] += 0x20
    counts = np.zeros((len(offsets) - 1) * DIMENSIONS)
    key = np.zeros(len(folded), np.uint32)
    for size in range(min(3, len(folded))):
        key = key * np.uint32(257) + (np.roll(folded, size) if size else folded)
        same = np.append(np.zeros(size, bool), rows[size:] == rows[: len(rows) - size]) & (folded != 32)
        place = ((key + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(rows[same] * DIMENSIONS + place[same], minlength=len(counts))
    counts = counts.reshape(-1, DIMENSIONS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 400) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine with squared hinge loss.

    Works on the products of the rows, as there are fewer rows than features.
    Both sides weigh the same.
    """
    y = np.where(positive, 1.0, -1.0)
    weight = cost * np.where(positive, 1 / max(positive.sum(), 1), 1 / max((~positive).sum(), 1)) * len(y) / 2
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(float)
    products = x @ x.T
    rate = 1 / (1 + 2 * weight.max() * np.linalg.norm(products, 2))
    a = last = np.zeros(len(y))
    for step in range(steps):
        ahead = a + step / (step + 3) * (a - last)
        last, a = a, ahead - rate * (ahead - 2 * weight * y * np.maximum(0, 1 - y * (products @ ahead)))
    return (x.T @ a).astype(np.float32)


class Duels(NamedTuple):
    """One classifier for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class that wins most duels, and how surely it wins its closest one (0 to 1)."""
        n = len(self.classes)
        if n < 2:
            return np.zeros(len(x), int), np.ones(len(x))
        sure = np.full((len(x), n, n), np.nan)
        for (i, j), w in zip(combinations(range(n), 2), self.weights):
            p = 1 / (1 + np.exp(-3 * np.clip(x @ w[:-1] + w[-1], -20, 20)))
            sure[:, i, j], sure[:, j, i] = p, 1 - p
        best = np.argmax(np.nansum((sure > 0.5) + sure / (n + 1), 2), 1)
        return best, np.nanmin(sure[np.arange(len(x)), best], 1)


def _duels(x: np.ndarray, names: np.ndarray) -> Duels:
    classes = sorted(set(names.tolist()))
    fits = [fit_svm(x[(names == a) | (names == b)], names[(names == a) | (names == b)] == a) for a, b in combinations(classes, 2)]
    return Duels(classes, np.array(fits))


class Model(NamedTuple):
    families: Duels
    languages: dict[str, Duels]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        names, scores = [""] * len(x), np.zeros(len(x))
        family, sure = self.families.predict(x)
        for i, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == i)
            language, closer = self.languages[name].predict(x[rows])
            scores[rows] = sure[rows] * closer
            for row, k in zip(rows, language):
                names[row] = self.languages[name].classes[k]
        return names, scores


def fit(labelled: DataFrame) -> Model | None:
    """Learn from text and lang of at most SAMPLE rows, chosen by a hash of doc_id; None without any.

    Texts are described where they lie; the driver gets DIMENSIONS values for each.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    languages = sizes.count()
    if not languages:
        return None
    # The first rows of each language by a random draw. Rows that cannot be among them
    # go before the ranking, so that a common language doesn't fill one task.
    share = max(SAMPLE // languages, 2)
    drawn = labelled.select("doc_id", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    near = drawn.join(F.broadcast(sizes), "lang")  # sizes has one row per language
    near = near.where(F.col("draw") * F.col("n") <= 2 * share + 50)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    chosen = near.withColumn("place", place).where(F.col("place") <= share)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=ROWS):
            described = pa.array([row.tobytes() for row in features(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), described], ["lang", "x"])

    rows = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "text", F.col("lang").cast("string")).mapInArrow(describe, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    some = x.any(1)
    names = np.array(rows.column("lang").to_pylist())[some]
    x = x[some]
    if not len(x):
        return None
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    families = np.array([family_of.get(n, n) for n in names])
    return Model(_duels(x, families), {f: _duels(x[families == f], names[families == f]) for f in sorted(set(families.tolist()))})


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. A text that is
    null or has no letter is UNKNOWN with score 0, and so is every text without
    a model. Repeated rows and null ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=ROWS):
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if shared.value is not None:
                names, scores = shared.value.predict(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([n if ok else UNKNOWN for n, ok in zip(names, letters)]),
                 pa.array(np.where(letters, scores, 0.0))], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned on three of four folds."""
    docs = tables.documents(spark, data_dir)
    fold: Callable[[str], Column] = lambda c: tables.fold(F.col(c), 4)
    found = identify(docs, fit(docs.where(fold("doc_id") != 2)))
    return found.select("doc_id", F.coalesce(fold("doc_id") == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
