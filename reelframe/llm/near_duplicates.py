"""Near-duplicate documents by MinHash.

Texts become sets of word shingles. One-permutation signatures with optimal
densification are cut into bands; documents that agree on a band meet in a
bucket. In each bucket only the links to one centre are tried, a star, so the
number of candidate pairs grows with the rows and not with their square. The
centre is the member that meets the most others over all its buckets: edited
copies of one text all resemble the least edited copy, even when they no longer
resemble each other. Every candidate is then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.components import connected
from reelframe.llm.signatures import band_keys, shingle_sets, signatures
from reelframe.llm.words import mix, slices, words


def _set_key(items: np.ndarray) -> int:
    """One number for a whole set, equal for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(mix(items + np.uint64(len(items))).sum(dtype=np.uint64, keepdims=True))[0].view(np.int64))


def _signed(batches: Iterator[pa.RecordBatch], width: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(words(batch.column("text")), width)
        some = [i for i, s in enumerate(sets) if len(s)]
        keys: list = [None] * len(sets)
        bands: list = [None] * len(sets)
        for i, row in zip(some, band_keys(signatures([sets[i] for i in some]), rows).view(np.int64)):
            keys[i], bands[i] = _set_key(sets[i]), row
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _item_lists(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [s for s in shingle_sets(words(batch.column("text")), width) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_set_key(s) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_key", "items"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under "at least percent % of all shingles are shared".

    Returns doc_id, n_shingles (distinct shingles of ``width`` words; a shorter
    text is one shingle), component_id (smallest doc_id reachable over links)
    and kept (doc_id = component_id). ``docs`` needs doc_id and text; other
    columns are ignored.

    Null or blank texts have no shingle and are linked with nothing. Rows with
    a null doc_id keep a null component_id and are not kept. Repeated rows give
    repeated results. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    ws = tables.Workspace(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    rows = 5 if percent >= 85 else 4
    signed = ws.store(docs.mapInArrow(
        lambda it: _signed(it, width, rows), "doc_id long, n_shingles long, set_key long, bands array<long>"), "signed")

    # Equal sets act as one, so exact copies never meet in a bucket.
    classes = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = classes.select("set_key", "doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = ws.store(members.join(sizes, "bucket"), "shared")

    met = shared.groupBy("set_key").agg(F.sum("size").alias("met"))
    centres = shared.join(met, "set_key").groupBy("bucket").agg(
        F.max_by("set_key", F.struct("met", "set_key")).alias("centre"))
    pairs = shared.join(centres, "bucket").where("set_key <> centre").select(
        F.least("set_key", "centre").alias("u"), F.greatest("set_key", "centre").alias("v")).distinct()
    pairs = ws.store(pairs, "pairs")

    asked = shared.select("doc_id").distinct()
    items = ws.store(docs.join(asked, "doc_id", "left_semi").mapInArrow(
        lambda it: _item_lists(it, width), "set_key long, items array<long>"), "items")
    common = F.size(F.array_intersect("a", "b"))
    links = pairs.join(items.select(F.col("set_key").alias("u"), F.col("items").alias("a")), "u").join(
        items.select(F.col("set_key").alias("v"), F.col("items").alias("b")), "v").select(
        "u", "v", common.alias("common"), (F.size("a") + F.size("b") - common).alias("all")).where(
        F.col("common") * 100 >= F.col("all") * percent)
    tied = connected(ws, links.select("u", "v"))
    ws.drop("shared", "pairs", "items")

    # Components of classes, named by their smallest document.
    named = classes.select("set_key", "doc_id").join(tied.withColumnRenamed("u", "set_key"), "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("v", "set_key").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "root").select("set_key", "component_id")
    out = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    own = F.when(F.col("set_key").isNull() | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"),
                      F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, 85% shared."""
    return near_duplicates(tables.documents(spark, data_dir), width=3, percent=85)


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest doc_id stays.

    Rows that repeat a doc_id count as copies too. Rows without a doc_id stay.
    """
    ws = tables.Workspace(docs.sparkSession, "kept")
    found = ws.store(near_duplicates(docs, width, percent).where("doc_id is not null"), "found")
    again = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    extra = found.where("not kept").select("doc_id").unionByName(again).distinct()
    first = docs.join(found.where("kept").join(again, "doc_id", "left_semi").select("doc_id").distinct(), "doc_id", "left_semi")
    return docs.join(extra, "doc_id", "left_anti").unionByName(first.dropDuplicates(["doc_id"]).select(docs.columns))
