"""Jobs over every token of every list column, however rare: the full feature
table and the correlation of each feature with revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.dates import parse_mixed_date
from reelframe.functions.lists import LIST_FIELDS, parse_records
from reelframe.functions.numeric import log1p_safe
from reelframe.operators.clean import fit_modes
from reelframe.operators.lists import distinct_tokens
from reelframe.operators.sparse import numbered_features, sparse_vectors
from reelframe.session import new_work_path
from reelframe.sources.films import distinct_films, films
from reelframe.sources.store import write_features

NUMBERS = ["budget", "popularity", "runtime"]
PRESENT = ["belongs_to_collection", "homepage", "original_title", "overview", "poster_path", "tagline", "title"]
FILLED = ["release_date", "original_language", *LIST_FIELDS]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """One row per film, written so that lists are parsed once."""
    path = new_work_path(df.sparkSession, name)
    distinct_films(df).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _named_tokens() -> Column:
    """``column=token`` for every distinct token of a film's list cells."""
    named = lambda c: lambda t: F.concat(F.lit(f"{c}="), t)
    none = F.array().cast("array<string>")
    return F.concat(*[F.coalesce(F.transform(distinct_tokens(parse_records(F.col(c), [f]), f), named(c)), none)
                      for c, f in LIST_FIELDS.items()])


def write_full_features(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``<path>/features``, partitioned by split, and ``<path>/names``
    (position, feature), and return both, read back.

    Numbers are scaled to [0, 1] after their nulls were filled with means; dates,
    languages and list cells are filled with the commonest value, status with
    'null'. Everything else is an indicator. A film lists the features that are
    not 0.
    """
    rows = films(spark, data_dir, [*NUMBERS, "status", *dict.fromkeys(PRESENT + FILLED)], dedupe=False)
    modes = fit_modes(rows, FILLED, key="id")
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in modes.items()})
    held = [F.when(F.col(c).isNotNull(), F.lit(c)) for c in PRESENT]
    held += [F.concat(F.lit("original_language="), "original_language"), F.concat(F.lit("status="), F.coalesce("status", F.lit("null")))]
    held += [F.concat(F.lit(f"{part.__name__}="), part(parse_mixed_date(F.col("release_date")))) for part in (F.year, F.month)]
    known = F.filter(F.concat(F.array(*held), _named_tokens()), lambda f: f.isNotNull())
    narrow = _stored(rows.select("id", "split", *[F.col(c).cast("double").alias(c) for c in NUMBERS], known.alias("held")), "full-cells")

    fitted = narrow.agg(F.count(F.lit(1)).alias("films"), *[f(c).alias(f"{f.__name__}_{c}") for c in NUMBERS for f in (F.avg, F.min, F.max)]).first()
    scaled = []
    for c in NUMBERS:
        mean, lo, hi = (fitted[f"{f}_{c}"] for f in ("avg", "min", "max"))
        value = (F.coalesce(F.col(c), F.lit(mean)) - lo) / (hi - lo) if lo is not None and hi > lo else F.lit(0.0)
        scaled.append(F.struct(F.lit(c).alias("feature"), value.alias("value")))
    ones = F.transform("held", lambda f: F.struct(f.alias("feature"), F.lit(1.0).alias("value")))
    cells = narrow.select("id", "split", F.explode(F.concat(F.array(*scaled), ones)).alias("c")).select("id", "split", "c.*").where("value != 0")

    always = [*NUMBERS, *PRESENT, *(f"month={m}" for m in range(1, 13))]
    numbered = numbered_features(cells, always)
    numbered.select("position", "feature").write.parquet(f"{path}/names")
    names = spark.read.parquet(f"{path}/names")
    vectors = sparse_vectors(cells, numbered, fitted.films, ["id", "split"])
    table = vectors.select("id", "split", F.lit(names.count()).cast("int").alias("n_features"), "positions", "values")
    return write_features(spark, table, "features-full", f"{path}/features"), names


def film_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table over the full vocabulary, as sparse vectors."""
    table, _ = write_full_features(spark, data_dir, new_work_path(spark, "features-full"))
    return table.select("id", "split", "n_features", "positions", "values")


def feature_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's correlation of every list token and number with ln(1 + revenue).

    A token's correlation follows from how many films hold it and the sum of
    their labels, so one aggregate with map-side sums covers the vocabulary.
    It is null where the feature or the label is the same for all films.
    """
    rows = films(spark, data_dir, [*NUMBERS, "revenue", *LIST_FIELDS], splits=("train",), dedupe=False).where("revenue > -1")
    label = log1p_safe(F.col("revenue").cast("double"))
    narrow = _stored(rows.select(
        "id", label.alias("y"), log1p_safe(F.col("budget").cast("double")).alias("budget"), log1p_safe(F.col("popularity")).alias("popularity"),
        "runtime", _named_tokens().alias("held")), "correlated-cells")

    whole = narrow.agg(F.count("y").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("spread"), (F.min("y") < F.max("y")).alias("varies")).first()
    tokens = narrow.select("y", F.explode("held").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("films"), F.sum(F.col("y") - F.lit(whole.mean)).alias("above"))
    n = F.lit(float(whole.n))
    by_token = F.when(F.lit(bool(whole.varies)) & (F.col("films") < n),
                      F.col("above") / F.sqrt(F.col("films") * (n - F.col("films")) * F.lit(whole.spread)))
    tokens = tokens.select("feature", "films", by_token.alias("correlation"))

    def number(c: str) -> Column:
        y = F.when(F.col(c).isNotNull(), F.col("y"))
        varies = (F.min(c) < F.max(c)) & (F.min(y) < F.max(y))
        return F.struct(F.lit(c).alias("feature"), F.count(c).alias("films"), F.when(varies, F.corr(c, "y")).alias("correlation"))

    numbers = narrow.agg(F.array(*map(number, NUMBERS)).alias("all")).select(F.explode("all").alias("r")).select("r.*")
    return tokens.unionByName(numbers)
