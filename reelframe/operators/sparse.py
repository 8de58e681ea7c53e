"""Sparse feature vectors over vocabularies of any size.

Features arrive as ``(id, feature, value)`` rows and get their positions from a
table, so neither the driver nor any single task holds the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.splits import global_rank

#: A feature that more than one film in so many holds counts as common.
COMMON_SHARE = 1000


def numbered_features(cells: DataFrame, always: list[str]) -> DataFrame:
    """``(feature, films, position)``: every feature of ``cells`` and of ``always``,
    numbered from 0 in code-point order, with the number of its rows."""
    fixed = cells.sparkSession.createDataFrame([(name, 0) for name in always], "feature string, n int")
    seen = cells.select("feature", F.lit(1).alias("n")).unionByName(fixed)
    ranked = global_rank(seen.groupBy("feature").agg(F.sum("n").alias("films")), [F.col("feature").asc()], "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def sparse_vectors(cells: DataFrame, numbered: DataFrame, films: int, keys: list[str]) -> DataFrame:
    """``positions`` and ``values`` of the features of each film, by position.

    Common features take their positions from a broadcast: there are fewer than
    COMMON_SHARE times the mean number of features per film, however many films
    there are. Only rare ones are shuffled by name, so no task gets all rows of
    a common one.
    """
    common = F.col("films") * COMMON_SHARE > films
    place = numbered.select("feature", "position", common.alias("common"))
    known = cells.join(F.broadcast(place.where("common").drop("common")), "feature", "left")
    rare = known.where(F.col("position").isNull()).drop("position").join(place.where(~F.col("common")).drop("common"), "feature")
    placed = known.where(F.col("position").isNotNull()).unionByName(rare)
    rows = placed.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("cells"))
    return rows.select(*keys, F.col("cells.position").alias("positions"), F.col("cells.value").alias("values"))
