"""Jobs that compare feature recipes and stack models."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.clean import inverse_target
from reelframe.operators.linear import lasso, moments
from reelframe.operators.search import fold_mse, parallel_map
from reelframe.operators.splits import fold_of, holdout_flag
from reelframe.operators.trees import leafwise_booster, regularized_booster
from reelframe.plans.boosting import LEAFWISE_SETTINGS, REGULARIZED_SETTINGS, assembled
from reelframe.plans.jobs import assemble
from reelframe.plans.modeling import BASE_FEATURES, SEED, base_features
from reelframe.plans.recipes import PRESETS, film_feature_table, read_films

#: One learner for all recipes. It uses every row and feature, so that only the recipes differ.
COMPARED = dict(REGULARIZED_SETTINGS, subsample=1.0, colsample_bytree=1.0, n_estimators=20)


def compare_feature_recipes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Holdout and cross-validated error of the same booster on each feature recipe, best first by the latter."""
    booster = regularized_booster(COMPARED, SEED)
    rows, read = [], read_films(spark, data_dir)
    for recipe in PRESETS:
        table, state = film_feature_table(spark, data_dir, recipe, read)
        data = assemble(table.where("split = 'train'")).select(
            "id", "label", "features", holdout_flag(F.col("id"), 0.3, SEED).alias("holdout"),
            fold_of(F.col("id"), k, SEED).alias("fold")).cache()
        rest = data.where("holdout = 0")
        errors = parallel_map(lambda f: fold_mse(booster, rest, f), list(range(k)), workers=10)
        held = booster.fit(rest).transform(data.where("holdout = 1")).agg(
            F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse")).first()
        rows.append((recipe, len(state.features), held.n, held.rmse, float(np.mean([e for e in errors if e is not None]))))
        data.unpersist()
    rows.sort(key=lambda r: (r[4], r[0]))
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows, 1)],
                                 "recipe string, n_features int, n_holdout long, holdout_rmse double, cv_mse double, rank int")


def stack_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every film from a non-negative L1 model over three base models' predictions.

    The base models have seen the films on which the upper model learns, so it
    trusts the one that fits them closest; the gap between the error on training
    films and on new ones shows how much. Prefer out-of-fold predictions."""
    train, means = base_features(spark, data_dir)
    test, _ = base_features(spark, data_dir, splits=("test",), means=means)
    columns = ["id", "split", "label", *BASE_FEATURES]
    data = assembled(train.withColumn("label", F.col("y")).select(columns).unionByName(
        test.withColumn("label", F.lit(None).cast("double")).select(columns))).cache()
    fit = data.where("split = 'train'")
    bases = {
        "linear": LinearRegression(featuresCol="features", labelCol="label", solver="normal"),
        "leafwise": leafwise_booster(LEAFWISE_SETTINGS, SEED),
        "regularized": regularized_booster(REGULARIZED_SETTINGS, SEED),
    }
    scored = data
    for name, model in zip(bases, parallel_map(lambda b: b.fit(fit), list(bases.values()))):
        scored = model.setPredictionCol(name).transform(scored)
    top = lasso(moments(scored.where("split = 'train'"), list(bases), "label"), 1e-3, positive=True)
    return scored.select("id", "split", *bases, top.predict(list(bases)).alias("pred")).withColumn(
        "revenue", inverse_target(F.col("pred")))
