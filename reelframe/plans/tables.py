"""Jobs that shape the working table: stacking the splits, joining the ratings
side table, applying cell patches, and the checks printed along the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.tables import (
    enrich_join,
    incomplete_rows,
    join_coverage,
    null_profile,
    patch_values,
)
from reelframe.sources.films import (
    FEATURE_COLUMNS,
    FILM_COLUMNS,
    SIDE_COLUMNS,
    cell_patches,
    distinct_films,
    film_extras,
    films,
    test_films,
    train_films,
    union_splits,
)

PATCHED_COLUMNS = ["genres", "spoken_languages", "production_countries", "release_date"]


def working_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits stacked by name, one row per id, label null on test rows."""
    stacked = union_splits(train_films(spark, data_dir), test_films(spark, data_dir))
    return distinct_films(stacked.select(*FILM_COLUMNS, "split"))


def films_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films left-joined to the ratings side table on imdb_id, side rows as stored."""
    df = films(spark, data_dir, ["imdb_id"])
    side = film_extras(spark, data_dir).select("imdb_id", *SIDE_COLUMNS)
    return enrich_join(df, side, "imdb_id").select("id", "split", "imdb_id", *SIDE_COLUMNS)


def patched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-bad cells replaced by their corrected text, by id and column name."""
    df = films(spark, data_dir, PATCHED_COLUMNS)
    patches = cell_patches(spark, data_dir)
    return patch_values(df, patches, PATCHED_COLUMNS).select("id", "split", *PATCHED_COLUMNS)


def films_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films still holding a null in any column except the label, once each."""
    df = films(spark, data_dir, FEATURE_COLUMNS, dedupe=False)
    out = incomplete_rows(df, FEATURE_COLUMNS, keep=["id", "split"])
    return distinct_films(out).select("id", "split", "null_columns", F.col("n_null").cast("int"))


def side_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: how films meet the ratings side table and the joined row count."""
    df = films(spark, data_dir, ["imdb_id"])
    side = film_extras(spark, data_dir)
    return join_coverage(df, side, "imdb_id", SIDE_COLUMNS).select(
        "split", "films", "matched", "unmatched", "multiplied", "conflicting", "joined_rows"
    )


def film_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per film column over the distinct films of both splits."""
    df = films(spark, data_dir, FEATURE_COLUMNS, dedupe=False)
    return null_profile(df, FEATURE_COLUMNS)


# Reference SQL (DuckDB, tables as views by name) for the jobs above.
_FILMS_SQL = """
WITH films AS (
    SELECT DISTINCT ON (id) *, 'train' AS split FROM film_train
    UNION ALL BY NAME
    SELECT DISTINCT ON (id) *, 'test' AS split FROM film_test
)
"""

FILMS_WITH_EXTRAS_SQL = _FILMS_SQL + """
SELECT f.id, f.split, f.imdb_id, e.popularity2, e.rating, e.totalVotes
FROM films f LEFT JOIN film_extras e ON f.imdb_id = e.imdb_id
"""

SIDE_JOIN_REPORT_SQL = _FILMS_SQL + """,
side AS (
    SELECT imdb_id, sum(n) AS k, count(*) AS variants
    FROM (SELECT imdb_id, popularity2, rating, totalVotes, count(*) AS n
          FROM film_extras GROUP BY ALL)
    GROUP BY imdb_id
)
SELECT split, count(*) AS films,
       count(*) FILTER (WHERE coalesce(k, 0) > 0) AS matched,
       count(*) FILTER (WHERE coalesce(k, 0) = 0) AS unmatched,
       count(*) FILTER (WHERE coalesce(k, 0) >= 2) AS multiplied,
       count(*) FILTER (WHERE variants > 1) AS conflicting,
       sum(greatest(coalesce(k, 0), 1))::BIGINT AS joined_rows
FROM films f LEFT JOIN side s USING (imdb_id)
GROUP BY split
"""

FILM_NULL_PROFILE_SQL = _FILMS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS films FROM films"
    for c in FEATURE_COLUMNS
)

PATCHED_FILMS_SQL = _FILMS_SQL + """,
patches AS (SELECT DISTINCT id, column_name, value FROM cell_patches)
SELECT f.id, f.split,
""" + ",\n".join(
    f"coalesce((SELECT p.value FROM patches p WHERE p.id = f.id AND p.column_name = '{c}'), f.{c}) AS {c}"
    for c in PATCHED_COLUMNS
) + "\nFROM films f"
