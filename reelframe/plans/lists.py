"""Jobs over the film list columns: tokens, sizes, vocabularies, indicators and
a parse report. Vocabularies are fitted over the distinct films of both splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.lists import LIST_FIELDS, TOP_K, parse_records, record_tokens
from reelframe.operators.lists import (
    indicators_long,
    distinct_tokens,
    list_parse_report,
    list_token_records,
    list_sizes,
    list_tokens_long,
    top_k_vocabulary,
    vocabulary,
)
from reelframe.session import new_work_path
from reelframe.sources.films import distinct_films, films

# Every list column the parse report covers, with the field it reads.
REPORTED_LISTS = {"belongs_to_collection": "name", **LIST_FIELDS}


def film_list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list column unpacked to one row per record token, ``column=token``."""
    df = films(spark, data_dir, list(LIST_FIELDS), dedupe=False)
    return list_tokens_long(df, LIST_FIELDS, keep=["split"]).select(
        "id", "split", "column_name", "position", "token", "feature"
    )


def film_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per list cell, duplicates included; null for a missing cell."""
    df = films(spark, data_dir, list(LIST_FIELDS), dedupe=False)
    out = list_sizes(df, LIST_FIELDS).select("id", "split", *[f"size_{c}" for c in LIST_FIELDS])
    return distinct_films(out)


def film_list_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct tokens per list column with occurrences and film counts."""
    df = films(spark, data_dir, list(LIST_FIELDS), dedupe=False)
    return vocabulary(list_tokens_long(df, LIST_FIELDS))


def film_top_k_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k commonest tokens of each capped list column, ranked without gaps."""
    capped = {c: LIST_FIELDS[c] for c in TOP_K}
    df = films(spark, data_dir, list(capped), dedupe=False)
    return top_k_vocabulary(vocabulary(list_tokens_long(df, capped)), TOP_K)


def _token_sets(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Per distinct film, the distinct tokens of each list column."""
    sets = df.select("id", *[distinct_tokens(parse_records(F.col(c), [f]), f).alias(c) for c, f in pairs.items()])
    return distinct_films(sets)


def genre_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0/1 indicator per genre for every film over the full genre vocabulary."""
    pairs = {"genres": LIST_FIELDS["genres"]}
    df = films(spark, data_dir, ["genres"], dedupe=False)
    vocab = vocabulary(list_tokens_long(df, pairs))
    return indicators_long(_token_sets(df, pairs), "genres", vocab)


def top_k_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators for the top-k tokens of each capped list column. Cells are
    parsed once, into a narrow table that the vocabulary and the indicators read."""
    capped = {c: LIST_FIELDS[c] for c in TOP_K}
    df = films(spark, data_dir, list(capped), dedupe=False)
    path = new_work_path(spark, "list-tokens")
    distinct_films(df.select("id", *[record_tokens(parse_records(F.col(c), [f]), f).alias(c) for c, f in capped.items()])).write.parquet(path)
    sets = spark.read.parquet(path)
    def named(column: str):
        return lambda t: F.struct(F.lit(column).alias("column_name"), t.alias("token"))

    held = F.concat(*[F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), named(c)) for c in capped])
    tokens = sets.select("id", F.explode(held).alias("t")).select("id", "t.*")
    top = top_k_vocabulary(vocabulary(tokens), TOP_K)
    kept = sorted((r["column_name"], r["token"]) for r in top.select("column_name", "token").collect())
    cells = F.array(*[
        F.struct(
            F.lit(f"{c}={t}").alias("feature"),
            F.array_contains(F.coalesce(F.col(c), F.array().cast("array<string>")), F.lit(t)).cast("int").alias("value"),
        )
        for c, t in kept
    ])
    return sets.select("id", F.explode(cells).alias("c")).select("id", "c.feature", "c.value")


def film_list_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list column, cells that parse, are empty, or fail to parse."""
    df = films(spark, data_dir, list(REPORTED_LISTS), dedupe=False)
    return list_parse_report(df, REPORTED_LISTS)


def vocabulary_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per list column and their sum, from one pass of
    HyperLogLog sketches, to size a full multi-hot matrix before building it."""
    df = films(spark, data_dir, list(LIST_FIELDS), dedupe=False)
    tokens = df.select(F.explode(list_token_records(LIST_FIELDS)).alias("t")).select("t.*")
    counted = tokens.groupBy("column_name").agg(
        F.approx_count_distinct("token", rsd=0.01).alias("tokens_estimate")
    )
    columns = spark.createDataFrame([(c,) for c in LIST_FIELDS], "column_name string")
    est = columns.join(counted, "column_name", "left").fillna(0, ["tokens_estimate"])
    # Seven aggregated rows, one per column: the total is a window over them.
    return est.withColumn("width_estimate", F.sum("tokens_estimate").over(Window.partitionBy()))
