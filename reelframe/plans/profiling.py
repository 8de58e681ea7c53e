"""Jobs that look at the data before modelling: label means per group,
skewness under candidate logs, the transform to use, the label histogram and
its deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.clean import target_transform
from reelframe.operators.profile import (
    approx_quantiles,
    choose_transform,
    equal_width_histogram,
    skew_profile,
    target_mean_by,
)
from reelframe.sources.films import films

SKEW_COLUMNS = ["budget", "popularity", "runtime"]
# Transforms in order of preference when their skewness ties.
TRANSFORM_ORDER = ["none", "log1p", "ln", "log2", "log10"]


def revenue_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, mean revenue and mean logged revenue per original language."""
    df = films(spark, data_dir, ["original_language", "revenue"], splits=("train",))
    return target_mean_by(df, "original_language", "revenue").select(
        "original_language", "films", "mean_revenue", "mean_log_revenue"
    )


def _numeric_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(column_name, x)``: the three amounts over both splits, and revenue
    over the training films, one value per distinct film."""
    df = films(spark, data_dir, SKEW_COLUMNS + ["revenue"])
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in SKEW_COLUMNS],
        F.struct(F.lit("revenue").alias("column_name"),
                 F.when(F.col("split") == "train", F.col("revenue").cast("double")).alias("x")),
    )
    return df.select(F.explode(cells).alias("c")).select("c.*")


def film_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted sample skewness of each amount raw and under four logs."""
    return skew_profile(_numeric_long(spark, data_dir), ["none", "ln", "log1p", "log2", "log10"])


def film_log_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per amount, the transform whose result is least skewed."""
    prof = skew_profile(_numeric_long(spark, data_dir), TRANSFORM_ORDER)
    return choose_transform(prof, TRANSFORM_ORDER)


def log_revenue_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """The logged label over training films in equal-width bins."""
    df = films(spark, data_dir, ["revenue"], splits=("train",))
    return equal_width_histogram(df.select(target_transform(F.col("revenue")).alias("y")), "y", bins)


def log_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the logged label, to bin it into strata."""
    df = films(spark, data_dir, ["revenue"], splits=("train",))
    y = df.select(target_transform(F.col("revenue")).alias("y"))
    return approx_quantiles(y, "y", [i / 10 for i in range(1, 10)])


# Reference SQL (DuckDB, tables as views by name) for the job above.
REVENUE_BY_LANGUAGE_SQL = """
SELECT original_language, count(*) AS films, avg(revenue::DOUBLE) AS mean_revenue,
       avg(ln(1 + revenue::DOUBLE)) AS mean_log_revenue
FROM (SELECT DISTINCT ON (id) id, original_language, revenue FROM film_train)
GROUP BY original_language
"""
