"""Encoding operators: category indicators, min-max scaling, gapless feature
indexes and TF-IDF weights.

The transforms are projections or generators over the fitted ranges and
levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.splits import global_rank


def one_hot_long(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """``(id, feature, feature_index, value)`` with ``feature = col=level``,
    indexed in code-point order of the names; no level is dropped and a null
    category is 0 everywhere. The levels are those of ``df``; they travel as
    one row, whatever their number."""
    keep = keep or []
    levels = df.agg(F.array_sort(F.collect_set(col)).alias("__all"))
    cells = F.transform("__all", lambda level, i: F.struct(
        F.concat(F.lit(f"{col}="), level).alias("feature"), i.alias("feature_index"),
        F.coalesce((F.col(col) == level).cast("int"), F.lit(0)).alias("value")))
    return df.join(F.broadcast(levels)).select("id", *keep, F.explode(cells).alias("c")).select("id", *keep, "c.*")


def fit_ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Smallest and largest non-null value per column, in one job."""
    row = df.agg(*[x for c in cols for x in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def min_max_scale(df: DataFrame, cols: list[str], ranges: dict | None = None) -> DataFrame:
    """(x - lo) / (hi - lo); a constant column becomes 0; null stays null."""
    ranges = ranges if ranges is not None else fit_ranges(df, cols)
    out = {}
    for c in cols:
        lo, hi = ranges[c]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return df.withColumns(out)


def gapless_index(names: DataFrame, col: str = "feature", start: int = 1) -> DataFrame:
    """Number distinct names ``start``, ``start + 1``, ... in code-point order.

    The numbering stays distributed however many names there are.
    """
    ranked = global_rank(names.select(col).distinct(), [F.col(col).asc()], "index")
    return ranked.select(col, (F.col("index") + start).cast("int").alias("index"))


def tfidf_weights(docs: DataFrame, text_col: str, min_df: int = 5) -> DataFrame:
    """Word 1- and 2-gram TF-IDF with sublinear tf, L2-normalised per document.

    Text is lower-cased; tokens are maximal runs of letters, digits and
    underscore; bigrams join adjacent tokens with one space. Weight:
    (1 + ln tf) * (1 + ln((1 + N) / (1 + df))) over terms with df >= min_df.
    Document frequencies are an aggregate over ``(term, id)`` pairs that
    combines map-side; the join of term counts to document frequencies is
    where a very common term concentrates, which adaptive skew handling splits.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(r"([\p{L}\p{N}_]+)"), 1)
    toks = docs.select("id", tokens.alias("w"))
    bigrams = F.zip_with(
        F.col("w"), F.slice(F.col("w"), 2, F.greatest(F.size("w") - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    terms = toks.select("id", F.explode(F.concat(F.col("w"), F.filter(bigrams, lambda t: t.isNotNull()))).alias("term"))
    tf = terms.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = docs.count()
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    idf = F.lit(1.0) + F.log(F.lit(float(1 + n_docs)) / (F.col("df") + 1))
    raw = tf.join(dfreq, on="term").withColumn("raw", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * idf)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("id")))
    return raw.withColumn("weight", F.col("raw") / norm).select("id", "term", "weight", "df")
