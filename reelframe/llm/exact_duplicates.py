"""Documents with equal texts, found against earlier snapshots of a corpus.

Texts are equal when they differ in blanks only. Every text gets a digest. An
immutable snapshot keeps the digests of its documents and a binary-fuse filter
for each range of them. When a batch arrives, its distinct digests are screened
by the filters; only those that pass meet the snapshot's own digests. Duplicates
within the batch are grouped by themselves. Wherever a digest turns up more than
once, the texts themselves are compared byte by byte, so two texts that share a
digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import tables
from reelframe.llm.fuse_filter import FuseFilter
from reelframe.llm.words import SPACES

#: Digests that one filter covers.
FILTER_KEYS = 200_000
#: A text with more than one in so many rows is joined by broadcast; there can be no more such texts than this.
HOT_SHARE = 1000


class Snapshot(NamedTuple):
    """Documents already deduplicated. Nothing in it changes later."""

    docs: DataFrame  # doc_id and text
    rows: DataFrame  # doc_id, digest, twin, n_chars, text_sha256 of each document
    filters: DataFrame  # part, parts, seed, segment, places


def without_blanks(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for blank in SPACES.decode():
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def _described(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    bare = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), without_blanks(F.col("text")).alias("bare"))
    return bare.select("doc_id", digest(F.col("bare")).alias("digest"), "n_chars", F.sha2("bare", 256).alias("text_sha256"))


def _filters(rows: DataFrame) -> DataFrame:
    """Filters of all digests in rows, each over one part of them."""
    digests = rows.select("digest").distinct()
    parts = digests.count() // FILTER_KEYS + 1

    def build(table: pa.Table) -> pa.Table:
        f = FuseFilter.of(table.column("digest").to_numpy().view(np.uint64))
        return pa.table({"part": table.column("part")[:1], "parts": [parts], "seed": [f.seed], "segment": [f.segment],
                         "places": pa.array([f.table.tobytes()], pa.binary())})

    return digests.withColumn("part", F.pmod("digest", F.lit(parts))).groupBy("part").applyInArrow(
        build, "part long, parts long, seed long, segment long, places binary")


def _screened(digests: DataFrame, filters: DataFrame) -> DataFrame:
    """The digests that a filter lets through: all that the snapshot has, and one in 256 of the others."""
    known = filters.agg(F.max("parts").alias("parts")).first().parts
    if known is None:
        return digests.limit(0)
    # A batch larger than the snapshot meets each filter in several groups, so that no group outgrows a task.
    salts = digests.count() // (known * FILTER_KEYS) + 1
    asked = digests.select("digest", F.pmod("digest", F.lit(known)).alias("part"), F.pmod(F.xxhash64("digest"), F.lit(salts)).alias("salt"))
    spread = filters.select(F.col("part").alias("of"), "seed", "segment", "places", F.explode(F.expr(f"sequence(0L, {salts - 1}L)")).alias("turn"))

    def screen(asked: pa.Table, one: pa.Table) -> pa.Table:
        if not one.num_rows or not asked.num_rows:
            return asked.select(["digest"]).slice(0, 0)
        row = one.to_pylist()[0]
        f = FuseFilter(row["seed"], row["segment"], np.frombuffer(row["places"], np.uint8))
        return asked.select(["digest"]).filter(pa.array(f.may_hold(asked.column("digest").to_numpy().view(np.uint64))))

    return asked.groupBy("part", "salt").cogroup(spread.groupBy("of", "turn")).applyInArrow(screen, "digest long")


def _joined(rows: DataFrame, groups: DataFrame, on: list[str], total: int) -> DataFrame:
    """``rows`` joined with their groups, no task getting all rows of a large one."""
    large = groups.where(F.col("group_size") * HOT_SHARE > total)
    others = groups.where(F.col("group_size") * HOT_SHARE <= total)
    return rows.join(F.broadcast(large), on).unionByName(
        rows.join(F.broadcast(large.select(on)), on, "left_anti").join(others, on))


def _twins(texts: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, digest and twin of documents whose digest belongs to several texts.

    ``texts`` holds doc_id, text and, for documents of a snapshot, their twin. Rows are grouped by the text itself,
    which leaves one row per task of a text with many copies.
    """
    bare = texts.select("doc_id", "twin", without_blanks(F.col("text")).alias("bare")).withColumn("digest", digest(F.col("bare")))
    kinds = bare.groupBy("digest", "bare").agg(F.coalesce(F.min("twin"), F.min("doc_id").cast("string")).alias("twin"))
    mixed = kinds.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    return bare.drop("twin").join(kinds.join(mixed, "digest", "left_semi"), ["digest", "bare"]).select("doc_id", "digest", "twin").distinct()


def _rows(docs: DataFrame, snapshot: Snapshot | None, digest: Callable[[Column], Column]) -> DataFrame:
    """Rows of a batch as a snapshot keeps them. Equal texts, old or new, share digest and twin."""
    ws = tables.Workspace(docs.sparkSession, "exact-duplicates")
    docs = docs.select("doc_id", "text")
    new = ws.store(_described(docs, digest), "new")
    fresh = new.groupBy("digest").agg(F.count("*").alias("group_size"))
    again, old = fresh.where("group_size > 1"), None
    if snapshot:
        passed = ws.store(_screened(fresh.select("digest"), snapshot.filters), "passed")
        met = ws.store(snapshot.rows.join(passed, "digest", "left_semi").groupBy("digest", "twin").agg(F.min("doc_id").alias("doc_id")), "met")
        again = fresh.join(met.select(F.col("digest").alias("there")).distinct(), F.col("digest") == F.col("there"), "left").where(
            "group_size > 1 or there is not null").drop("there")
        old = snapshot.docs.select("doc_id", "text").join(met.select("doc_id", "twin"), "doc_id")
    suspects = _joined(new.select("doc_id", "digest"), again, ["digest"], new.count()).select("doc_id")
    texts = docs.join(suspects, "doc_id", "left_semi").withColumn("twin", F.lit(None).cast("string"))
    twins = ws.store(_twins(texts.unionByName(old) if old else texts, digest), "twins")
    if twins.isEmpty():  # no two texts share a digest
        return new.withColumn("twin", F.lit(""))
    return ws.store(new.join(twins, ["doc_id", "digest"], "left").withColumn("twin", F.coalesce("twin", F.lit(""))), "rows")


def take_snapshot(docs: DataFrame, digest: Callable[[Column], Column] = F.xxhash64) -> Snapshot:
    """A snapshot of these documents, for later batches to be held against.

    ``digest`` maps a text to a long. It decides how often texts must be compared, not the result; later batches must
    use the same one.
    """
    rows = _rows(docs, None, digest)
    return Snapshot(docs, rows, tables.Workspace(docs.sparkSession, "snapshot").store(_filters(rows), "filters"))


def save_snapshot(snapshot: Snapshot, path: str) -> None:
    """Keep a snapshot for later sessions. Its texts stay where they are."""
    snapshot.rows.write.parquet(f"{path}/rows")
    snapshot.filters.write.parquet(f"{path}/filters")


def open_snapshot(docs: DataFrame, path: str) -> Snapshot:
    """The snapshot saved at ``path``; ``docs`` are the documents it was taken of."""
    read = docs.sparkSession.read
    return Snapshot(docs, read.parquet(f"{path}/rows"), read.parquet(f"{path}/filters"))


def equal_texts(docs: DataFrame, snapshot: Snapshot | None = None, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every document of the batch and of the snapshot, the one that stays of all equal texts.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text without blanks). The longest original text
    stays, then the smallest doc_id. ``docs`` needs doc_id and text; other columns are ignored.

    Null and blank texts are equal to each other. Repeated rows count each, and each is kept if its doc_id is. A row
    without a doc_id stays only where no other has its length; its text is compared by digest alone. No documents give
    no rows.
    """
    rows = _rows(docs, snapshot, digest)
    if snapshot:
        rows = snapshot.rows.unionByName(rows)
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id"))
    groups = rows.groupBy("digest", "twin").agg(F.count("*").alias("group_size"), best.alias("best")).select(
        "digest", "twin", "group_size", F.col("best.doc_id").alias("keep_id"))
    return _joined(rows, groups, ["digest", "twin"], rows.count()).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts among all documents, one half arriving as a batch after a snapshot of the other."""
    docs = tables.documents(spark, data_dir)
    earlier = F.coalesce(tables.fold(F.col("doc_id"), 2) == 0, F.lit(True))
    return equal_texts(docs.where(~earlier), take_snapshot(docs.where(earlier)))
