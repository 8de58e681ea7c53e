"""Jobs that encode film columns as features: category indicators, scaled
amounts, safe feature names and overview TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.lists import parse_records, record_tokens
from reelframe.operators.encode import gapless_index, min_max_scale, one_hot_long, tfidf_weights
from reelframe.sources.films import films


def language_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """``original_language=<level>`` indicators with sorted names, none dropped."""
    df = films(spark, data_dir, ["original_language"])
    return one_hot_long(df, "original_language")


def scaled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget, popularity and runtime scaled to [0, 1] over both splits."""
    cols = ["budget", "popularity", "runtime"]
    df = films(spark, data_dir, cols)
    return min_max_scale(df, cols).select("id", "split", *cols)


def safe_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre and language feature names mapped to plain indexes 1..n, with the
    table kept to map them back."""
    df = films(spark, data_dir, ["genres", "original_language"], dedupe=False)
    genres = df.select(
        F.explode(record_tokens(parse_records(F.col("genres"), ["name"]), "name")).alias("t")
    ).select(F.concat(F.lit("genres="), "t").alias("feature"))
    langs = df.where(F.col("original_language").isNotNull()).select(
        F.concat(F.lit("original_language="), "original_language").alias("feature")
    )
    indexed = gapless_index(genres.unionByName(langs), "feature", start=1)
    return indexed.withColumn("safe_name", F.col("index").cast("string"))


def overview_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of 1- and 2-grams of training overviews, df >= 5."""
    docs = films(spark, data_dir, ["overview"], splits=("train",))
    return tfidf_weights(docs, "overview", min_df=5).select("id", "term", "weight")


# Reference SQL (DuckDB, tables as views by name) for the scaling job.
SCALED_AMOUNTS_SQL = """
WITH films AS (
    SELECT DISTINCT ON (id) id, budget::DOUBLE AS budget, popularity, runtime, 'train' AS split FROM film_train
    UNION ALL
    SELECT DISTINCT ON (id) id, budget::DOUBLE, popularity, runtime, 'test' FROM film_test
)
SELECT id, split,
""" + ",\n".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in ("budget", "popularity", "runtime")
) + "\nFROM films"
