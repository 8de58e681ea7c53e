"""What the companies, cast and crew of a film earned before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.dates import parse_short_date
from reelframe.functions.lists import LIST_FIELDS, parse_records, record_tokens
from reelframe.operators.clean import target_transform
from reelframe.session import new_work_path
from reelframe.sources.films import distinct_films, films

CREDITS = ("production_companies", "cast", "crew")


def past_means(credits: DataFrame) -> DataFrame:
    """Mean label of a token's earlier films, for each day on which it has a film.

    ``credits`` has column_name, token, date and label (null where unknown).
    Films are first summed by day, so even a token of a third of all films
    brings its window no more rows than there are days."""
    days = credits.groupBy("column_name", "token", "date").agg(F.sum("label").alias("total"), F.count("label").alias("n"))
    before = Window.partitionBy("column_name", "token").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.try_divide(F.sum("total").over(before), F.sum("n").over(before))
    return days.select("column_name", "token", "date", mean.alias("past")).where("past is not null")


def track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and credit column: tokens with an earlier training film, and the mean
    over them of each one's mean ln(1 + revenue) so far.

    Films of the same day do not count, and neither do films without a date;
    an undated film knows no token. So a film's revenue reaches later films only."""
    rows = films(spark, data_dir, ["release_date", "revenue", *CREDITS], dedupe=False)
    tokens = {c: F.array_distinct(record_tokens(parse_records(F.col(c), [LIST_FIELDS[c]]), LIST_FIELDS[c])) for c in CREDITS}
    narrow = rows.select("id", "split", parse_short_date(F.col("release_date")).alias("date"),
                         target_transform(F.col("revenue")).alias("label"), *[t.alias(c) for c, t in tokens.items()])
    path = new_work_path(spark, "credits")  # list cells are parsed once
    distinct_films(narrow).write.parquet(path)
    stored = spark.read.parquet(path)

    lists = stored.select("id", "split", "date", "label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("tokens")) for c in CREDITS])).alias("l"))
    credits = lists.where("date is not null").select(
        "id", "split", "date", "label", "l.column_name", F.explode("l.tokens").alias("token"))
    known = credits.join(past_means(credits), ["column_name", "token", "date"]).select("id", "split", "column_name", "past")
    none = lists.select("id", "split", "l.column_name", F.lit(None).cast("double").alias("past"))
    return known.unionByName(none).groupBy("id", "split", "column_name").agg(
        F.count("past").cast("int").alias("known_tokens"), F.avg("past").alias("past_mean"))
