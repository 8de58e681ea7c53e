"""The film catalogue tables and the working table built from them.

``film_train`` and ``film_test`` share one id space; a repeated id is an exact
copy of a row and counts once. Every job reads only the columns it needs, so
the Parquet scan prunes the wide list columns away whenever they are unused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The film columns in table order; film_test has all but revenue.
FILM_COLUMNS = [
    "id", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
    "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries",
    "release_date", "runtime", "spoken_languages", "status", "tagline",
    "title", "Keywords", "cast", "crew", "revenue",
]
FILM_TYPES = {
    "id": "bigint", "budget": "bigint", "popularity": "double",
    "runtime": "double", "revenue": "bigint",
}
FEATURE_COLUMNS = [c for c in FILM_COLUMNS if c != "revenue"]
SIDE_COLUMNS = ["popularity2", "rating", "totalVotes"]


def film_schema(columns: list[str] | None = None) -> str:
    """DDL schema of the film columns, for readers that must not infer types."""
    cols = columns or FILM_COLUMNS
    return ", ".join(f"`{c}` {FILM_TYPES.get(c, 'string')}" for c in cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_train")


def test_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_test")


def film_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_extras")


def cell_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_patches")


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack both splits by column name with a ``split`` column; the label is
    null for test rows, which lack it. Rows are not de-duplicated here."""
    return (
        train.withColumn("split", F.lit("train"))
        .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True)
    )


def distinct_films(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key. Copies of a film are identical, so any row may stand for
    the key; call this on the narrowest projection a job needs, since the
    de-duplication shuffles every column it carries."""
    return df.dropDuplicates([key])


def films(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] | None = None,
    splits: tuple[str, ...] = ("train", "test"),
    dedupe: bool = True,
) -> DataFrame:
    """Films of the requested splits with ``id``, ``split`` and ``columns``.

    ``revenue`` is null on test rows. With ``dedupe`` the result has one row per
    id; without it, copies remain so a caller can de-duplicate a narrower
    projection after per-row work.
    """
    cols = list(dict.fromkeys(["id"] + list(columns or FEATURE_COLUMNS)))
    parts = []
    if "train" in splits:
        parts.append(train_films(spark, data_dir).select(*cols).withColumn("split", F.lit("train")))
    if "test" in splits:
        test = test_films(spark, data_dir)
        sel = [c if c in test.columns else F.lit(None).cast(FILM_TYPES.get(c, "string")).alias(c) for c in cols]
        parts.append(test.select(*sel).withColumn("split", F.lit("test")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("id", "split", *[c for c in cols if c != "id"])
    return distinct_films(out) if dedupe else out
