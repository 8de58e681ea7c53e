"""Mix document sources to target weights by entropy balancing.

Among all ways to repeat or drop documents that give every source its number of
words, take one close to the documents as they are. Its rates have the form
exp(source term + tilt * log length), cut at the most copies. The source terms
meet the word targets whatever the tilt is. The common tilt pulls the mean log
length of a word's document back to that of the corpus, so that a source made of
short texts shortens the mix less. It only pulls: where sources differ much in
length, no mix has both the words and the length. The tilt solves a convex
problem in one unknown, each step one aggregate over the sources. Rates are
then rounded to whole copies, carrying what rounding leaves from long documents
to ever shorter ones, which ends within a few words of every target unless even
the shortest documents are long.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
STEPS = 100
BUCKETS = 256


class Source(NamedTuple):
    name: str | None
    size: int  # words in its documents
    target: float  # words that the mix should take from it


def share_out(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = WEIGHTS,
              most: float = MOST_COPIES) -> list[Source]:
    """Targets of sources in the order given, whose weights repeat; all sizes together are shared.

    No target exceeds ``most`` times its source; what is over goes to the other
    sources by weight.
    """
    target = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(sum(s for _, s in sizes))
    while free:
        whole = sum(weights[i % len(weights)] for i in free)
        for i in free:
            target[i] = left * weights[i % len(weights)] / whole
        full = {i for i in free if target[i] > most * sizes[i][1]}
        if not full:
            break
        for i in full:
            target[i] = float(most * sizes[i][1])
            left -= target[i]
        free -= full
    return [Source(name, size, t) for (name, size), t in zip(sizes, target)]


def _rates(cells: pd.DataFrame, tilt: float, most: float) -> np.ndarray:
    """Rates of one source's documents, least(most, exp(term + tilt * z)), whose words add up to the target."""
    words = (cells["n"] * cells["size"]).to_numpy(float)
    pull = tilt * cells["z"].to_numpy()
    order = np.argsort(-pull, kind="stable")
    shape, sorted_words = np.exp(pull - pull.max())[order], words[order]
    # With the first k documents at the most copies, the others share the rest of the target.
    full = np.concatenate([[0.0], np.cumsum(sorted_words)[:-1]])
    factor = (cells["target"].iloc[0] - most * full) / np.cumsum((sorted_words * shape)[::-1])[::-1]
    fits = np.flatnonzero(factor * shape <= most)
    rates = np.full(len(cells), float(most))
    if len(fits):
        k = fits[0]
        rates[order[k:]] = np.maximum(factor[k], 0.0) * shape[k:]
    return rates


def _moments(cells: pd.DataFrame, tilt: float, most: float) -> pd.DataFrame:
    """What one source adds to the mix's length and to its slope in the tilt, and by how many words it misses its target."""
    cells = cells.sort_values("size")
    rates, z = _rates(cells, tilt, most), cells["z"].to_numpy()
    got = (cells["n"] * cells["size"]).to_numpy() * rates
    moves = np.where(rates < most, got, 0.0)
    middle = (moves * z).sum() / max(moves.sum(), 1e-300)
    return pd.DataFrame({"length": [(got * z).sum()], "slope": [(moves * (z - middle) ** 2).sum()],
                         "off": [abs(got.sum() - cells["target"].iloc[0])]})


def balance(cells: DataFrame, whole: float, most: float = MOST_COPIES) -> float:
    """The tilt. ``cells`` has no (of the source), target, size, n (documents) and z (log size, mean 0 and deviation 1 over words)."""
    tilt, low, high = 0.0, -np.inf, np.inf
    for _ in range(STEPS):
        r = cells.groupBy("no").applyInPandas(
            lambda c: _moments(c, tilt, most), "length double, slope double, off double").agg(
            F.sum("length").alias("length"), F.sum("slope").alias("slope"), F.sum("off").alias("off")).first()
        if r.off is None:
            return 0.0
        if r.off > 1e-6 * whole:
            raise ArithmeticError(f"the mix misses its targets by {r.off:.0f} words")
        rise = r.length / whole + tilt  # grows with the tilt, by 1 at least
        if abs(rise) <= 1e-11:
            return tilt
        low, high = (low, tilt) if rise > 0 else (tilt, high)
        # The root is no further away than the rise.
        low, high = max(low, tilt - abs(rise)), min(high, tilt + abs(rise))
        step = tilt - rise / (1 + r.slope / whole)
        tilt = step if low < step < high else (low + high) / 2
        if high - low <= 1e-11:
            return tilt
    raise ArithmeticError("no tilt balances the mix")


def _copies(cells: pd.DataFrame, tilt: float, most: int) -> pd.DataFrame:
    """Whole copies for all documents of each size in one source, longest first."""
    cells = cells.sort_values("size", ascending=False)
    carry, copies = 0.0, []
    # Rates are cut to 9 digits, so that the order of a sum cannot change a copy.
    for size, n, rate in zip(cells["size"], cells["n"], _rates(cells, tilt, most).round(9)):
        want = n * rate * size + carry
        k = min(max(round(want / size), 0), most * n)
        carry = want - k * size
        copies.append(k)
    return pd.DataFrame({"no": cells["no"], "size": cells["size"], "n": cells["n"], "copies": copies})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Sources are ordered by name, a null source last, and weigh ``weights``,
    repeating. Returns doc_id, size (words), source_size, target (words from
    its source), copies and taken (copies times size). ``docs`` needs doc_id,
    text and source; other columns are ignored.

    Documents without words have size 0 and no copies. Repeated rows count each
    time. An empty table gives an empty one. Reruns agree: copies go to
    documents by a hash of doc_id. Memory on the driver grows with the number
    of sources only.
    """
    spark = docs.sparkSession
    ws = tables.Workspace(spark, "mix")
    sized = ws.store(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    sources = share_out([(r.source, r["size"]) for r in totals], weights, most)
    named = spark.createDataFrame([(i, *s) for i, s in enumerate(sources)], "no int, name string, source_size long, target double")
    sized = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "no", "size", "source_size", "target")

    whole = sum(s.size for s in sources)
    cells = sized.where("size > 0").groupBy("no", "size").agg(F.count("*").alias("n"))
    cells = ws.store(cells, "cells")
    words, log = F.col("n") * F.col("size"), F.log("size")
    m = cells.agg(F.sum(words * log).alias("one"), F.sum(words * log * log).alias("two")).first()
    mean = (m.one or 0.0) / max(whole, 1)
    spread = max((m.two or 0.0) / max(whole, 1) - mean**2, 0.0) ** 0.5
    z = (log - F.lit(mean)) / F.lit(spread) if spread > 1e-6 else F.lit(0.0)
    cells = cells.withColumn("z", F.round(z, 12)).join(named.select("no", "target"), "no")
    tilt = round(balance(cells, max(whole, 1), most), 9)
    copies = cells.groupBy("no").applyInPandas(lambda c: _copies(c, tilt, most), "no int, size long, n long, copies long")
    copies = ws.store(copies, "copies")

    # Documents of one size in one source differ by one copy at most; a rank decides who gets it.
    # Ranks are taken within hash buckets, as one size may hold a large part of all rows.
    place = Window.partitionBy("no", "size", "bucket").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id")
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    before = sized.groupBy("no", "size", "bucket").agg(F.count("*").alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("no", "size").orderBy("bucket")) - F.col("held")).drop("held")
    ranked = sized.withColumn("place", F.row_number().over(place)).join(before, ["no", "size", "bucket"])
    extra = F.when(F.col("before") + F.col("place") <= F.col("copies") % F.col("n"), 1).otherwise(0)
    each = F.coalesce(F.expr("copies div n") + extra, F.lit(0)).cast("int")
    return ranked.join(copies, ["no", "size"], "left").select(
        "doc_id", "size", "source_size", "target", each.alias("copies"), (each * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mix_sources(tables.documents(spark, data_dir))


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it.

    Rows that share a doc_id are each taken as often as the most taken of them;
    rows without a doc_id are taken once.
    """
    name = tables.unused_name("copies", docs)
    copies = mix_sources(docs, weights, most).groupBy("doc_id").agg(F.max("copies").alias(name))
    times = F.coalesce(name, F.lit(1))
    return docs.join(copies.where("doc_id is not null"), "doc_id", "left").where(times > 0).withColumn(
        name, F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns)
