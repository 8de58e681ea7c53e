"""List-column operators: tokens in long form, vocabularies, sizes, indicators
and a parse report.

Everything starts from the long form ``(id, column_name, position, token)``,
one row per record. Counting a vocabulary is then an ordinary aggregate with
map-side combining, so a token held by a third of all films costs one partial
count per task, not one row per film in a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.lists import list_size, parse_records, record_tokens

def list_token_records(pairs: dict[str, str]) -> Column:
    """An array of ``(column_name, position, token)`` over all list columns of a
    row; a missing cell contributes nothing, a record without a token keeps its
    position but yields no element."""
    def entry(column: str, field: str):
        return lambda r, i: F.struct(
            F.lit(column).alias("column_name"), i.alias("position"), r[field].alias("token")
        )

    parts = []
    for column, field in pairs.items():
        entries = F.transform(parse_records(F.col(column), [field]), entry(column, field))
        parts.append(F.coalesce(entries, F.array().cast(
            "array<struct<column_name:string,position:int,token:string>>")))
    return F.filter(F.concat(*parts), lambda e: e["token"].isNotNull())


def list_tokens_long(df: DataFrame, pairs: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """One row per (film, list column, record with a token). Repeated film rows
    are removed while each still holds its tokens in one array."""
    keep = keep or []
    films = df.select("id", *keep, list_token_records(pairs).alias("t")).dropDuplicates(["id"])
    out = films.select("id", *keep, F.explode("t").alias("t")).select("id", *keep, "t.column_name", "t.position", "t.token")
    return out.withColumn("feature", F.concat(F.col("column_name"), F.lit("="), F.col("token")))


def vocabulary(tokens: DataFrame) -> DataFrame:
    """``(column_name, token, occurrences, films)`` from the long token form.

    Two aggregates: per (column, token, film), then per (column, token); both
    combine map-side, which keeps hot tokens from landing in one task.
    """
    per_film = tokens.groupBy("column_name", "token", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_film.groupBy("column_name", "token").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("films")
    )


def top_k_vocabulary(vocab: DataFrame, k: dict[str, int]) -> DataFrame:
    """The k commonest tokens per column, by occurrences then token; ``rank``
    runs 1, 2, 3 without gaps. The rank filter lets Spark keep only k rows per
    column in each task before the shuffle."""
    counts = vocab.where(F.col("column_name").isin(list(k))).select(
        "column_name", "token", F.col("occurrences").alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("token"))
    limit = F.create_map(*[x for c, v in k.items() for x in (F.lit(c), F.lit(v))])
    # The plain bound first: it lets each task keep only that many rows per column before the shuffle.
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max(k.values(), default=0))
    return ranked.where(F.col("rank") <= F.element_at(limit, F.col("column_name")))


def indicators_long(df: DataFrame, tokens_col: str, vocab: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Long-form 0/1 indicators ``(id, feature, value)``: for every film and every
    ``token`` of ``vocab``, whether ``tokens_col`` holds it.

    The vocabulary travels as one row that holds them all, so its size is
    limited by memory only and it never passes through the driver.
    """
    keep = keep or []
    held = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))
    whole = vocab.agg(F.array_sort(F.collect_set("token")).alias("__all"))
    cells = F.transform("__all", lambda t: F.struct(
        F.concat(F.lit(f"{tokens_col}="), t).alias("feature"), F.array_contains(held, t).cast("int").alias("value")))
    return df.join(F.broadcast(whole)).select("id", *keep, F.explode(cells).alias("c")).select("id", *keep, "c.feature", "c.value")


def list_sizes(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """``size_<column>`` per list column: records in the cell, null when missing."""
    return df.withColumns({
        f"size_{c}": list_size(parse_records(F.col(c), [f])) for c, f in pairs.items()
    })


def list_parse_report(df: DataFrame, pairs: dict[str, str], key: str = "id") -> DataFrame:
    """Per list column: non-null cells, parsed, empty, failed and records.

    Each row is reduced to a few flags first and de-duplicated by ``key`` on
    that narrow form; one aggregate then sums them. Failed cells are counted,
    never dropped silently.
    """
    # One number per cell says it all: its records, -1 if it failed to parse, null if there was none.
    found = [F.when(F.col(c).isNotNull(), F.coalesce(F.size(parse_records(F.col(c), [f])), F.lit(-1))).alias(c) for c, f in pairs.items()]
    per_row = df.select(key, *found).dropDuplicates([key])
    metrics = {"cells": lambda n: n.isNotNull(), "parsed": lambda n: n >= 0, "empty": lambda n: n == 0, "failed": lambda n: n < 0}
    stats = per_row.agg(*[F.count_if(test(F.col(c))).alias(f"{c}__{m}") for c in pairs for m, test in metrics.items()], *[
        F.coalesce(F.sum(F.greatest(F.col(c), F.lit(0))), F.lit(0)).cast("long").alias(f"{c}__records") for c in pairs])
    metrics = [*metrics, "records"]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in metrics])
        for c in pairs
    ])
    return stats.select(F.explode(rows).alias("r")).select("r.*")


def distinct_tokens(records_col: Column, field: str) -> Column:
    """The distinct tokens of a parsed cell in code-point order."""
    return F.array_sort(F.array_distinct(record_tokens(records_col, field)))
