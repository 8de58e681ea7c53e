"""Table operators: the side-table join, cell patches, and checks that list
rows still holding nulls or describe how a join multiplies rows.

No join here forces a broadcast: the side table and the patch table grow with
the catalogue, so the planner (with adaptive execution) chooses the strategy
from real sizes, and skewed join keys are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_join(df: DataFrame, side: DataFrame, on: str) -> DataFrame:
    """Left equi-join: unmatched rows get nulls, repeated side keys multiply rows."""
    return df.join(side, on=on, how="left")


def take_split(df: DataFrame, split: str) -> DataFrame:
    return df.where(F.col("split") == split)


def patch_values(df: DataFrame, patches: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Override cells listed in a ``(key, column_name, value)`` patch table.

    The patch table is pivoted to one row per key with one column per patched
    column (a fixed list, so no extra job discovers the values), then joined.
    A null patch value keeps the stored value, so patching twice is a no-op.
    """
    wide = (
        patches.where(F.col("column_name").isin(columns))
        .groupBy(key)
        .agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"__patch_{c}") for c in columns])
    )
    joined = df.join(wide, on=key, how="left")
    return joined.withColumns(
        {c: F.coalesce(F.col(f"__patch_{c}"), F.col(c)) for c in columns}
    ).drop(*[f"__patch_{c}" for c in columns])


def null_columns(columns: list[str]):
    """The names of the null columns of a row, in the given order."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.filter(flags, lambda x: x.isNotNull())


def incomplete_rows(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows with at least one null among ``columns``, once each, naming them."""
    keep = keep or []
    out = df.select(*keep, null_columns(columns).alias("null_columns"))
    out = out.withColumn("n_null", F.size("null_columns"))
    return out.where(F.col("n_null") > 0)


def side_key_profile(side: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per side key: rows (``k``) and distinct value tuples (``variants``), nulls
    counting as equal. Two aggregates that both combine map-side."""
    per_value = side.groupBy(key, *values).agg(F.count(F.lit(1)).alias("rows"))
    return per_value.groupBy(key).agg(
        F.sum("rows").alias("k"), F.count(F.lit(1)).alias("variants")
    )


def join_coverage(df: DataFrame, side: DataFrame, key: str, values: list[str], by: str = "split") -> DataFrame:
    """How rows of ``df`` (one per entity) meet a side table, per ``by``:
    matched, unmatched, multiplied, conflicting keys and the left-join size."""
    prof = side_key_profile(side, key, values)
    joined = df.join(prof, on=key, how="left")
    k = F.coalesce(F.col("k"), F.lit(0))
    return joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("films"),
        F.count(F.when(k > 0, 1)).alias("matched"),
        F.count(F.when(k == 0, 1)).alias("unmatched"),
        F.count(F.when(k >= 2, 1)).alias("multiplied"),
        F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting"),
        F.sum(F.greatest(k, F.lit(1))).cast("long").alias("joined_rows"),
    )


def null_profile(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Null count per column over distinct keys, with the number of keys.

    Each row becomes a key plus one flag per column; the de-duplication then
    shuffles only flags, and one aggregate counts them.
    """
    flags = df.select(
        F.col(key).alias("__key"), *[F.col(c).isNull().cast("long").alias(f"__null_{c}") for c in columns]
    ).dropDuplicates(["__key"])
    stats = flags.agg(F.count(F.lit(1)).alias("__films"), *[F.sum(f"__null_{c}").alias(f"__null_{c}") for c in columns])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"__null_{c}"), F.lit(0)).cast("long").alias("nulls"))
        for c in columns
    ])
    return stats.select(F.explode(rows).alias("r"), F.col("__films").alias("films")).select(
        "r.column_name", "r.nulls", "films"
    )
