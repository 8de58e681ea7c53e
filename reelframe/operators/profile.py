"""Profiling operators: group means, skewness under candidate logs, the least
skewed transform, equal-width histograms and approximate quantiles.

Each is one or two aggregate jobs over a narrow projection. Moments use
Spark's streaming central-moment aggregates, which stay accurate for large
amounts where power sums would cancel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.numeric import TRANSFORMS


def target_mean_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """Rows, mean label and mean ln(1 + label) per value of ``key``; a null
    key forms its own group."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("films"),
        F.avg(F.col(label).cast("double")).alias("mean_revenue"),
        F.avg(F.log1p(F.col(label).cast("double"))).alias("mean_log_revenue"),
    )


def _domain_ok(transform: str, lo):
    if transform in ("ln", "log2", "log10"):
        return lo > 0
    if transform == "log1p":
        return lo > -1
    return F.lit(True)


def skew_profile(long: DataFrame, transforms: list[str] | None = None) -> DataFrame:
    """Adjusted sample skewness per ``column_name`` and transform.

    ``long`` holds ``(column_name, x)``; nulls are skipped, and a column without
    values keeps its rows. The adjusted form is
    sqrt(n(n-1))/(n-2) times the population skewness; it is null when n < 3,
    when the variance is 0, or when any value lies outside the transform's
    domain (a value <= 0 for ln, log2, log10; <= -1 for log1p).
    """
    transforms = transforms or list(TRANSFORMS)
    aggs = [F.min("x").alias("lo")]
    for t in transforms:
        tx = TRANSFORMS[t](F.col("x"))
        aggs += [
            F.count(tx).alias(f"{t}__n"),
            F.skewness(tx).alias(f"{t}__g1"),
            F.var_pop(tx).alias(f"{t}__m2"),
        ]
    stats = long.groupBy("column_name").agg(F.count("x").alias("n"), *aggs)
    rows = []
    for t in transforms:
        n = F.col("n")
        ok = _domain_ok(t, F.col("lo")) & (n >= 3) & (F.col(f"{t}__m2") > 0)
        adj = F.sqrt(n * (n - 1)) / (n - 2) * F.col(f"{t}__g1")
        rows.append(F.struct(F.lit(t).alias("transform"), n.cast("long").alias("n"), F.when(ok, adj).alias("skewness")))
    return stats.select("column_name", F.explode(F.array(*rows)).alias("r")).select(
        "column_name", "r.transform", "r.n", "r.skewness"
    )


def choose_transform(profile: DataFrame, order: list[str], rel_tol: float = 1e-9) -> DataFrame:
    """Per column, the usable transform with the least absolute skewness;
    values within ``rel_tol`` tie and the earlier transform in ``order`` wins.

    Works on the small profile table (a few rows per column), not on data rows.
    """
    pref = F.create_map(*[x for i, t in enumerate(order) for x in (F.lit(t), F.lit(i))])
    usable = profile.where(F.col("skewness").isNotNull()).withColumn("a", F.abs("skewness"))
    w = Window.partitionBy("column_name")
    best = usable.withColumn("m", F.min("a").over(w)).where(F.col("a") <= F.col("m") * (1 + rel_tol))
    picked = best.groupBy("column_name").agg(
        F.min_by(F.struct("transform", "skewness"), F.element_at(pref, F.col("transform"))).alias("p")
    ).select("column_name", "p.transform", "p.skewness")
    cols = profile.select("column_name").distinct()
    return cols.join(picked, on="column_name", how="left")


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins between the smallest and largest value, empty
    bins included; bin i holds lower <= x < upper, and the last also holds the
    maximum. One job finds the range, one counts every bin in a single pass."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, films long")
    w = (hi - lo) / bins
    x = F.col(col)
    if w == 0:
        b = F.lit(1)
    else:
        guess = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1
        # Correct the guess against the exact bounds lo + i*w.
        lower = F.lit(lo) + (guess - 1) * F.lit(w)
        upper = F.lit(lo) + guess * F.lit(w)
        b = F.when(x < lower, guess - 1).when(x >= upper, guess + 1).otherwise(guess)
        b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = df.where(x.isNotNull()).agg(*[F.count(F.when(b == i, 1)).alias(f"b{i}") for i in range(1, bins + 1)])
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("bin"),
            F.lit(lo + (i - 1) * w).cast("double").alias("lower"),
            F.lit(lo + i * w).cast("double").alias("upper"),
            F.col(f"b{i}").cast("long").alias("films"),
        )
        for i in range(1, bins + 1)
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's mergeable percentile sketch; rank error 1/accuracy."""
    cuts = df.agg(F.percentile_approx(col, probs, accuracy).alias("c"))
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("c")[i].alias("cut")) for i, q in enumerate(probs)])
    return cuts.select(F.explode(rows).alias("r")).select("r.q", "r.cut")
