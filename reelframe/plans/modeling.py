"""Splits, linear models and their evaluation on the base revenue features.

The base features of a film are x_budget = ln(1 + budget), x_popularity =
ln(1 + popularity) and x_runtime = runtime, with nulls replaced by each
feature's mean over the fitting rows; the label is y = ln(1 + revenue).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.lists import parse_records
from reelframe.functions.numeric import log1p_safe
from reelframe.operators.clean import fit_means, impute_mean, target_transform
from reelframe.operators.encode import fit_ranges, min_max_scale
from reelframe.operators.linear import (
    fold_predictions,
    grouped_moments,
    lasso,
    moments,
    ols,
    recursive_elimination,
)
from reelframe.operators.metrics import roc_auc
from reelframe.operators.splits import fold_of, holdout_flag, stratified_folds
from reelframe.sources.films import films

BASE_FEATURES = ["x_budget", "x_popularity", "x_runtime"]
SEED = 42


def raw_base_features(df: DataFrame) -> DataFrame:
    """Base features before imputation, and the label when revenue is present."""
    out = df.withColumns({
        "x_budget": log1p_safe(F.col("budget").cast("double")),
        "x_popularity": log1p_safe(F.col("popularity").cast("double")),
        "x_runtime": F.col("runtime").cast("double"),
    })
    if "revenue" in df.columns:
        out = out.withColumn("y", target_transform(F.col("revenue")))
    return out


def base_features(spark: SparkSession, data_dir: str, splits=("train",), means: dict | None = None) -> tuple[DataFrame, dict]:
    """Distinct films with imputed base features; returns the frame and the
    fitted means (over the returned rows unless given)."""
    cols = ["budget", "popularity", "runtime"] + (["revenue"] if "train" in splits else [])
    df = raw_base_features(films(spark, data_dir, cols, splits=splits))
    means = means if means is not None else fit_means(df, BASE_FEATURES)
    return impute_mean(df, BASE_FEATURES, means), means


def holdout_films(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = SEED) -> DataFrame:
    """A seeded holdout of training films that depends only on id and seed."""
    df = films(spark, data_dir, [], splits=("train",))
    return df.select("id", holdout_flag(F.col("id"), fraction, seed).alias("holdout"))


def kfold_films(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """One seeded fold per training film, shared by every model."""
    df = films(spark, data_dir, [], splits=("train",))
    return df.select("id", fold_of(F.col("id"), k, seed).alias("fold"))


def stratified_kfold_films(spark: SparkSession, data_dir: str, k: int = 25, seed: int = SEED) -> DataFrame:
    """Folds balanced within deciles of the logged label."""
    df = films(spark, data_dir, ["revenue"], splits=("train",))
    y = df.select("id", target_transform(F.col("revenue")).alias("y"))
    return stratified_folds(y, "id", "y", k, seed).select("id", "stratum", "fold")


def cross_validated_linear(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """Ten-fold CV of least squares: moments per fold in one job, each fold's
    fit from the total minus that fold, then one job scores every fold."""
    df, means = base_features(spark, data_dir)
    df = df.withColumn("fold", fold_of(F.col("id"), k, seed))
    shift = [means[f] or 0.0 for f in BASE_FEATURES]
    per_fold = grouped_moments(df, "fold", BASE_FEATURES, "y", shift)
    total = None
    for m in per_fold.values():
        total = m if total is None else total + m
    fits = {f: ols(total - m) for f, m in per_fold.items()}
    pred = fold_predictions(fits, BASE_FEATURES, "fold")
    scored = df.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_valid"), F.avg(F.pow(F.col("y") - pred, 2)).alias("mse_valid")
    )
    rows = scored.collect()
    cv = float(np.mean([r["mse_valid"] for r in rows]))
    return scored.withColumn("cv_mse", F.lit(cv)).select(
        F.col("fold").cast("int"), F.col("n_valid").cast("long"), "mse_valid", "cv_mse"
    )


def _coef_table(spark: SparkSession, intercept: float, coef, names: list[str]) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(n, float(b)) for n, b in zip(names, coef)]
    return spark.createDataFrame(rows, "term string, coef double")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of y on the base features, from one moment job."""
    df, means = base_features(spark, data_dir)
    fit = ols(moments(df, BASE_FEATURES, "y", [means[f] or 0.0 for f in BASE_FEATURES]))
    return _coef_table(spark, fit.intercept, fit.coef, BASE_FEATURES)


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """L1-penalised coefficients at the smallest penalty of the search grid."""
    df, means = base_features(spark, data_dir)
    fit = lasso(moments(df, BASE_FEATURES, "y", [means[f] or 0.0 for f in BASE_FEATURES]), alpha)
    return _coef_table(spark, fit.intercept, fit.coef, BASE_FEATURES)


def original_scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the in-sample least-squares fit on the log scale and after
    undoing the log, both sides always on one scale."""
    df, means = base_features(spark, data_dir)
    fit = ols(moments(df, BASE_FEATURES, "y", [means[f] or 0.0 for f in BASE_FEATURES]))
    s = fit.predict(BASE_FEATURES)
    scored = df.select(F.col("y"), s.alias("s")).withColumns(
        {"p": F.expm1("s"), "r": F.expm1("y")}
    )
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("s") - F.col("y"), 2)).alias("mse_log"),
        F.avg(F.pow(F.col("p") - F.col("r"), 2)).alias("mse_orig"),
        F.avg(F.pow(F.log1p(F.greatest(F.col("p"), F.lit(0.0))) - F.log1p(F.col("r")), 2)).alias("msle"),
        F.var_pop("r").alias("var_r"),
    )
    return stats.select(
        F.col("n").cast("long"),
        F.sqrt("mse_log").alias("rmse_log"),
        F.sqrt("mse_orig").alias("rmse_original"),
        F.sqrt("msle").alias("rmsle"),
        (F.lit(1.0) - F.col("mse_orig") / F.col("var_r")).alias("r2_original"),
    )


def _earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training films with a budget, labelled 1 when revenue exceeds it."""
    df = films(spark, data_dir, ["budget", "popularity", "runtime", "revenue"], splits=("train",))
    return df.where(F.col("budget") > 0).withColumn("hit", (F.col("revenue") > F.col("budget")).cast("int"))


def popularity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of popularity as a score for out-earning the budget."""
    df = _earners(spark, data_dir).where(F.col("popularity").isNotNull())
    counts = df.agg(F.sum("hit").alias("p"), F.count(F.lit(1)).alias("n")).first()
    pos = int(counts["p"] or 0)
    neg = int(counts["n"] or 0) - pos
    auc = roc_auc(df, "hit", "popularity") if pos and neg else None
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives long, negatives long")


def balanced_weights(df: DataFrame, label: str) -> tuple[DataFrame, float]:
    """Class weight n / (2 · n_class) per row; returns the frame and Σw."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.create_map(*[x for c, k in counts.items() for x in (F.lit(c), F.lit(n / (2.0 * k)))])
    return df.withColumn("w", F.element_at(w, F.col(label))), float(n)


def logistic_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression with balanced class weights for out-earning the
    budget; C scales the weighted loss against ½‖b‖², the intercept is free."""
    df = raw_base_features(_earners(spark, data_dir))
    df = impute_mean(df, BASE_FEATURES)
    df, total_w = balanced_weights(df, "hit")
    assembled = VectorAssembler(inputCols=BASE_FEATURES, outputCol="features").transform(df)
    lr = LogisticRegression(
        featuresCol="features", labelCol="hit", weightCol="w", regParam=1.0 / (c * total_w),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    model = lr.fit(assembled)
    return _coef_table(spark, model.intercept, model.coefficients.toArray(), BASE_FEATURES)


def eliminated_features(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Recursive elimination over six scaled features down to ``keep``, from
    one moment job: every refit is solved from the same statistics."""
    cols = ["budget", "popularity", "runtime", "revenue", "genres", "cast", "Keywords"]
    df = raw_base_features(films(spark, data_dir, cols, splits=("train",)))
    counts = {"n_genres": "genres", "n_cast": "cast", "n_keywords": "Keywords"}
    df = df.withColumns({
        name: F.coalesce(F.size(parse_records(F.col(src), ["name"])), F.lit(0)).cast("double")
        for name, src in counts.items()
    }).select("id", "y", *BASE_FEATURES, *counts)
    df = impute_mean(df, BASE_FEATURES)
    feats = BASE_FEATURES + list(counts)
    ranges = fit_ranges(df, feats)
    scaled = min_max_scale(df, feats, ranges)
    m = moments(scaled, feats, "y", [0.5] * len(feats))
    ranks = recursive_elimination(m, feats, keep)
    return spark.createDataFrame(sorted(ranks.items()), "feature string, rank int")


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a revenue model, save it, reload it through a new session and score
    every test film with both; saving over an existing model needs overwrite."""
    from pyspark.ml.regression import LinearRegression, LinearRegressionModel

    from reelframe.session import new_work_path
    from reelframe.sources.store import save_model

    def feats(split):
        cols = ["budget", "popularity"] + (["revenue"] if split == "train" else [])
        df = films(spark, data_dir, cols, splits=(split,))
        df = df.withColumns({
            "x_budget": F.coalesce(log1p_safe(F.col("budget").cast("double")), F.lit(0.0)),
            "x_popularity": F.coalesce(log1p_safe(F.col("popularity")), F.lit(0.0)),
        })
        return VectorAssembler(inputCols=["x_budget", "x_popularity"], outputCol="features").transform(df)

    train = feats("train").withColumn("y", target_transform(F.col("revenue")))
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal").fit(train)
    path = new_work_path(spark, "model-store")
    save_model(model, path)
    fresh = spark.newSession()
    loaded = LinearRegressionModel.read().session(fresh).load(path)
    test = feats("test")
    fitted = model.transform(test).select("id", F.col("prediction").alias("pred_fitted"))
    again = loaded.transform(test).select("id", F.col("prediction").alias("pred_loaded"))
    return fitted.join(again, on="id")
