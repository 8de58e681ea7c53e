"""Cleaning operators: imputation, presence flags, logs and label transforms.

Fitting operators learn a few values in one aggregate job (partial aggregation
on every executor, a tiny final merge) and apply them as literals, so the
transform step is a plain projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.lists import LIST_FIELDS, list_size, parse_records
from reelframe.functions.numeric import ln_positive, log1p_safe

#: Characters by which long cells are compared before their whole text is fetched.
HEAD = 200


def fit_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column, in one job."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: list[str], means: dict[str, float | None] | None = None) -> DataFrame:
    """Fill nulls with the column mean (fitted on ``df`` unless given); the
    columns become doubles. A column with no value at all stays null."""
    means = means if means is not None else fit_means(df, cols)
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in cols}
    )


def fit_modes(df: DataFrame, cols: list[str], key: str | None = None) -> dict[str, str | None]:
    """Commonest non-null text per column; ties go to the smallest text. With
    ``key``, rows that share it are copies and count once.

    Long cells are counted by digest and compared by their first characters, so
    no shuffle carries whole cells. Only where a long text wins is it fetched,
    among the few that begin alike.
    """
    def brief(c: str) -> Column:
        value = F.col(c).cast("string")
        long = F.length(value) > HEAD
        return F.when(value.isNotNull(), F.struct(
            F.lit(c).alias("column_name"), F.substring(value, 1, HEAD).alias("head"), long.alias("long"), F.when(long, F.md5(value)).alias("digest")))

    rows = df.select(*([key] if key else []), F.array(*map(brief, cols)).alias("cells"))
    rows = rows.dropDuplicates([key]) if key else rows
    cells = rows.select(F.explode("cells").alias("cell")).where("cell is not null").select("cell.*")
    counts = cells.groupBy("column_name", "head", "long", "digest").agg((-F.count(F.lit(1))).alias("n"))
    # Of texts that begin alike, one that ends there is the smallest.
    best = counts.groupBy("column_name").agg(F.min(F.struct("n", "head", "long")).alias("b")).select("column_name", "b.*").collect()
    found = {r.column_name: r["head"] for r in best}
    for r in (r for r in best if r.long):
        tied = counts.where((F.col("column_name") == r.column_name) & (F.col("n") == r.n) & (F.col("head") == r["head"]) & F.col("long"))
        alike = df.select(F.col(r.column_name).alias("value")).where(F.substring("value", 1, HEAD) == r["head"])
        found[r.column_name] = alike.join(tied.select("digest"), F.md5("value") == F.col("digest"), "left_semi").agg(F.min("value")).first()[0]
    return {c: found.get(c) for c in cols}


def impute_mode(df: DataFrame, cols: list[str], modes: dict[str, str | None] | None = None) -> DataFrame:
    """Fill nulls with the column's mode; whole list cells are filled as text."""
    modes = modes if modes is not None else fit_modes(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in cols})


def impute_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls with fixed values, such as ``""`` for missing text."""
    return df.fillna(values)


def presence_flags(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by 1 when the stored value is not null, else 0.
    Flags are taken before any filling, so they are never constant by accident."""
    return df.withColumns({c: F.col(c).isNotNull().cast("int") for c in cols})


def clamped_ln_size(text: Column, field: str) -> Column:
    """ln of a list cell's record count clamped to at least 1; null when the
    cell is missing or not a valid list."""
    size = list_size(parse_records(text, [field]))
    return F.when(size.isNotNull(), ln_positive(F.greatest(size, F.lit(1)).cast("double")))


def log_transform(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Apply ``{column: kind}`` where kind is log1p, ln, log2, log10 or
    ln_size (ln of a list column's size clamped at one). Adds ``column_kind``."""
    exprs = {}
    for c, kind in spec.items():
        x = F.col(c).cast("double")
        if kind == "log1p":
            exprs[f"{c}_log1p"] = log1p_safe(x)
        elif kind == "ln":
            exprs[f"{c}_ln"] = ln_positive(x)
        elif kind == "log2":
            exprs[f"{c}_log2"] = F.when(x > 0, F.log2(x))
        elif kind == "log10":
            exprs[f"{c}_log10"] = F.when(x > 0, F.log10(x))
        elif kind == "ln_size":
            exprs[f"{c}_ln"] = clamped_ln_size(F.col(c), LIST_FIELDS[c])
        else:
            raise ValueError(f"unknown log kind {kind!r} for {c}")
    return df.withColumns(exprs)


def target_transform(label: Column, kind: str = "log1p") -> Column:
    """The training label: ln(1 + y) or ln(y)."""
    y = label.cast("double")
    if kind == "log1p":
        return log1p_safe(y)
    if kind == "ln":
        return ln_positive(y)
    raise ValueError(f"unknown label transform {kind!r}")


def inverse_target(pred: Column, kind: str = "log1p") -> Column:
    """Undo ``target_transform`` on model outputs."""
    if kind == "log1p":
        return F.expm1(pred)
    if kind == "ln":
        return F.exp(pred)
    raise ValueError(f"unknown label transform {kind!r}")
