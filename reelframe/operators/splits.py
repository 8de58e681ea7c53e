"""Seeded holdouts and folds that depend only on a row's key and the seed.

``rand`` and ``randomSplit`` change with partitioning; a hash of the seed and
the key does not, so every model and every rerun sees the same split, and a
row never changes side when others are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.numeric import seeded_uniform
from reelframe.session import shared_dir


def holdout_flag(key: Column, fraction: float, seed: int) -> Column:
    """1 for held-out rows (a seeded ``fraction`` of keys), else 0."""
    return (seeded_uniform(key, seed, "holdout") < F.lit(fraction)).cast("int")


def fold_of(key: Column, k: int, seed: int) -> Column:
    """A fold in 0..k-1 from a seeded hash of the key."""
    return F.floor(seeded_uniform(key, seed, "fold") * F.lit(k)).cast("int")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Attach a gapless 0-based rank in the given total order.

    A range-partitioned sort, checkpointed to the shared folder so every later
    read sees the same order; one small job counts rows per sorted partition,
    and per-partition offsets are added to a row's place within its partition.
    No single task ever holds more than its own partition.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("n"), F.min("__mid").alias("m")).collect()
    shifts, running = [], 0
    for r in sorted(counts, key=lambda r: r["__pid"]):
        shifts.append((r["__pid"], running - r["m"]))
        running += r["n"]
    # One row per partition of the sort.
    shift = F.broadcast(df.sparkSession.createDataFrame(shifts, "__pid int, __shift long"))
    return sorted_df.join(shift, "__pid").withColumn(name, F.col("__mid") + F.col("__shift")).drop("__pid", "__mid", "__shift")


def stratified_folds(df: DataFrame, key: str, y: str, k: int, seed: int, strata: int = 10) -> DataFrame:
    """Strata from the rank of ``y`` (ties by key): stratum floor(strata*(r-1)/N).
    Fold counts in a stratum differ by at most one."""
    n = df.count()
    ranked = global_rank(df, [F.col(y).asc(), F.col(key).asc()], "__r")
    with_stratum = ranked.withColumn("stratum", F.floor(F.lit(strata) * F.col("__r") / F.lit(n)).cast("int"))
    return dealt_folds(with_stratum.drop("__r"), key, k, seed)


def dealt_folds(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Folds balanced within each value of the column ``stratum``: its rows, ordered by
    a seeded hash of the key, are dealt round-robin."""
    shuffled = global_rank(
        df.withColumn("__h", seeded_uniform(F.col(key), seed, "stratified")),
        [F.col("stratum").asc(), F.col("__h").asc(), F.col(key).asc()],
        "__p",
    )
    starts = {r["stratum"]: r["s"] for r in shuffled.groupBy("stratum").agg(F.min("__p").alias("s")).collect()}
    start = F.create_map(*[x for s, v in starts.items() for x in (F.lit(s), F.lit(v))])
    fold = ((F.col("__p") - F.element_at(start, F.col("stratum"))) % k).cast("int")
    return shuffled.withColumn("fold", fold).drop("__h", "__p")
