"""Jobs that clean the film table column by column: imputation, flags, logs,
dates and text lengths. Each takes the folder holding the film tables and
returns one row per distinct film.

Per-row work runs before de-duplication wherever the output is narrower than
the input, so the id shuffle carries a few numbers instead of whole list cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.dates import date_parts, parse_mixed_date, parse_short_date
from reelframe.functions.text import text_length, word_count
from reelframe.operators.clean import (
    fit_modes,
    impute_mean,
    impute_mode,
    inverse_target,
    log_transform,
    presence_flags,
    target_transform,
)
from reelframe.sources.films import distinct_films, films

NUMERIC_COLUMNS = ["budget", "popularity", "runtime"]
MODE_COLUMNS = ["original_language", "release_date", "genres", "cast"]
FLAG_COLUMNS = ["belongs_to_collection", "homepage", "imdb_id", "poster_path", "status"]
TEXT_COLUMNS = ["title", "tagline", "overview", "original_title"]
# The log spec of the default recipe for amounts and list sizes.
DEFAULT_LOG_SPEC = {
    "budget": "log1p",
    "popularity": "log1p",
    "production_countries": "ln_size",
    "spoken_languages": "ln_size",
    "production_companies": "ln_size",
}


def film_means_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric nulls filled with the mean over the distinct films of both splits."""
    df = films(spark, data_dir, NUMERIC_COLUMNS)
    return impute_mean(df, NUMERIC_COLUMNS).select("id", "split", *NUMERIC_COLUMNS)


def film_modes_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, date text and whole list cells filled with their mode."""
    df = films(spark, data_dir, MODE_COLUMNS)
    modes = fit_modes(df, MODE_COLUMNS)
    return impute_mode(df, MODE_COLUMNS, modes).select("id", "split", *MODE_COLUMNS)


def film_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse columns replaced by whether a value is stored."""
    df = films(spark, data_dir, FLAG_COLUMNS, dedupe=False)
    return distinct_films(presence_flags(df, FLAG_COLUMNS).select("id", "split", *FLAG_COLUMNS))


def film_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """log1p of budget and popularity; ln of three list sizes clamped at one."""
    df = films(spark, data_dir, list(DEFAULT_LOG_SPEC), dedupe=False)
    out = log_transform(df, DEFAULT_LOG_SPEC).select(
        "id", "split", "budget_log1p", "popularity_log1p",
        "production_countries_ln", "spoken_languages_ln", "production_companies_ln",
    )
    return distinct_films(out)


def film_label_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged label and its inverse, which is applied to predictions."""
    df = films(spark, data_dir, ["revenue"], splits=("train",), dedupe=False)
    label = target_transform(F.col("revenue"))
    out = df.select("id", label.alias("label")).withColumn("restored", inverse_target(F.col("label")))
    return distinct_films(out)


def film_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release text parsed as M/D/YY with the fixed century pivot."""
    df = films(spark, data_dir, ["release_date"], dedupe=False)
    return distinct_films(df.select("id", "split", parse_short_date(F.col("release_date")).alias("release_date")))


def film_mixed_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release text parsed as year-first Y/M/D or as M/D/YY."""
    df = films(spark, data_dir, ["release_date"], dedupe=False)
    return distinct_films(df.select("id", "split", parse_mixed_date(F.col("release_date")).alias("release_date")))


def film_release_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, weekday, month, ISO week, day and quarter of the release date."""
    df = films(spark, data_dir, ["release_date"], dedupe=False)
    parts = date_parts(parse_short_date(F.col("release_date")))
    return distinct_films(df.select("id", "split", *[v.alias(k) for k, v in parts.items()]))


def film_release_date_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators for every release year seen and all twelve months.

    The set of years is fitted in one small aggregate; each film then emits its
    indicator rows with a generator, never a join.
    """
    df = films(spark, data_dir, ["release_date"], dedupe=False)
    dated = distinct_films(df.select("id", parse_mixed_date(F.col("release_date")).alias("d")))
    years = sorted(r[0] for r in dated.select(F.year("d")).where(F.col("year(d)").isNotNull()).distinct().collect())
    feats = [(f"year={y}", "y", y) for y in years] + [(f"month={m}", "m", m) for m in range(1, 13)]
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("feature"),
            F.coalesce(((F.year("d") if kind == "y" else F.month("d")) == value).cast("int"), F.lit(0)).alias("value"),
        )
        for name, kind, value in feats
    ])
    return dated.select("id", F.explode(cells).alias("c")).select("id", "c.feature", "c.value")


def film_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character and space-separated word counts of the four text columns."""
    df = films(spark, data_dir, TEXT_COLUMNS, dedupe=False)
    cols = []
    for c in TEXT_COLUMNS:
        cols += [text_length(F.col(c)).alias(f"len_{c}"), word_count(F.col(c)).alias(f"words_{c}")]
    return distinct_films(df.select("id", "split", *cols))


# Reference SQL (DuckDB, tables as views by name) for the jobs above.
_FILMS_SQL = """
WITH films AS (
    SELECT DISTINCT ON (id) *, 'train' AS split FROM film_train
    UNION ALL BY NAME
    SELECT DISTINCT ON (id) *, 'test' AS split FROM film_test
)
"""

FILM_MEANS_FILLED_SQL = _FILMS_SQL + """
SELECT id, split,
       coalesce(budget::DOUBLE, avg(budget::DOUBLE) OVER ()) AS budget,
       coalesce(popularity, avg(popularity) OVER ()) AS popularity,
       coalesce(runtime, avg(runtime) OVER ()) AS runtime
FROM films
"""

FILM_PRESENCE_FLAGS_SQL = _FILMS_SQL + """
SELECT id, split,
       (belongs_to_collection IS NOT NULL)::INT AS belongs_to_collection,
       (homepage IS NOT NULL)::INT AS homepage,
       (imdb_id IS NOT NULL)::INT AS imdb_id,
       (poster_path IS NOT NULL)::INT AS poster_path,
       (status IS NOT NULL)::INT AS status
FROM films
"""

FILM_LABEL_TRANSFORM_SQL = """
SELECT id, ln(1 + revenue::DOUBLE) AS label, exp(ln(1 + revenue::DOUBLE)) - 1 AS restored
FROM (SELECT DISTINCT ON (id) id, revenue FROM film_train)
"""

FILM_TEXT_LENGTHS_SQL = _FILMS_SQL + """
SELECT id, split,
""" + ",\n".join(
    f"coalesce(length({c}), 0)::INT AS len_{c}, "
    f"(CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE len(string_split({c}, ' ')) END)::INT AS words_{c}"
    for c in TEXT_COLUMNS
) + "\nFROM films"
