"""Tree models, searches, restarts, importance and out-of-fold predictions on
the base revenue features."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.numeric import seeded_uniform
from reelframe.operators.cell_trees import Cells, bin_edges, cell_of, cell_sums, no_cells, predictions
from reelframe.operators.ensemble import oof_predict
from reelframe.operators.importance import shuffled_importance
from reelframe.operators.search import fold_mse, mark_best, parallel_map, run_search
from reelframe.operators.splits import fold_of, holdout_flag
from reelframe.operators.trees import BOOSTERS, leafwise_booster, regularized_booster
from reelframe.plans.modeling import BASE_FEATURES, SEED, base_features
from reelframe.session import new_work_path
from reelframe.sources.store import stored, write_stack

log = logging.getLogger(__name__)

# Fixed settings inside each style's search space, used by the single-fit jobs.
# Each boosting round costs a few Spark jobs, so the settings sit at the cheap
# end of each range: few, shallow trees with a larger step.
LEAFWISE_SETTINGS = {"learning_rate": 0.1, "n_estimators": 60, "max_depth": 3, "num_leaves": 21,
                     "subsample": 0.9, "colsample_bytree": 1.0, "min_child_samples": 20}
REGULARIZED_SETTINGS = {"gamma": 0.1, "max_depth": 3, "learning_rate": 0.1, "min_child_weight": 5,
                        "subsample": 0.8, "colsample_bytree": 1.0, "n_estimators": 50}
SHALLOW_SETTINGS = {"learning_rate": 0.01, "depth": 3, "l2": 9.0}
SHALLOW_TREES, SHALLOW_BINS = 1000, 32
# The leaf-wise search space.
LEAFWISE_SPACE = {
    "learning_rate": ("uniform", 0.01, 0.40),
    "n_estimators": ("int", 60, 200),
    "max_depth": ("choice", [-1, 3, 4, 6, 8]),
    "num_leaves": ("choice", [21, 31, 54]),
    "subsample": ("uniform", 0.8, 1.0),
    "colsample_bytree": ("uniform", 0.8, 1.0),
    "min_child_samples": ("int", 16, 24),
}


def assembled(df: DataFrame, features: list[str] = BASE_FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def _labelled_base(spark: SparkSession, data_dir: str) -> DataFrame:
    df, _ = base_features(spark, data_dir)
    return assembled(df).withColumn("label", F.col("y"))


def _holdout_fit(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    """Fit on a seeded 70% of the training films, score the other 30%."""
    df = _labelled_base(spark, data_dir).withColumn("holdout", holdout_flag(F.col("id"), 0.3, SEED))
    model = estimator.fit(df.where(F.col("holdout") == 0))
    return model.transform(df.where(F.col("holdout") == 1)).select("id", "y", F.col("prediction").alias("pred"))


def leafwise_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-wise booster settings, scored on a seeded 30% holdout."""
    return _holdout_fit(spark, data_dir, leafwise_booster(LEAFWISE_SETTINGS, SEED))


def regularized_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised booster settings, scored on a seeded 30% holdout."""
    return _holdout_fit(spark, data_dir, regularized_booster(REGULARIZED_SETTINGS, SEED))


def shallow_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric-depth booster settings on numeric input, 30% holdout."""
    df, edges, cells = _shallow_cells(spark, data_dir)
    predicted = predictions(cells[0], len(BASE_FEATURES), SHALLOW_BINS, [SHALLOW_TREES], **SHALLOW_SETTINGS)[SHALLOW_TREES]
    # One row per cell of the grid, whose size is fixed.
    grid = spark.createDataFrame(list(enumerate(predicted.tolist())), "cell int, pred double")
    held = df.where("holdout = 1").withColumn("cell", cell_of(BASE_FEATURES, edges, SHALLOW_BINS))
    return held.join(F.broadcast(grid), "cell").select("id", "y", "pred")


def _shallow_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[list[float]], dict[int, Cells]]:
    """Training films with their holdout flag, the bins of the base features, and the cell sums of both sides."""
    df = base_features(spark, data_dir)[0].withColumn("holdout", holdout_flag(F.col("id"), 0.3, SEED))
    edges = bin_edges(df.where("holdout = 0"), BASE_FEATURES, SHALLOW_BINS)
    cells = cell_sums(df, BASE_FEATURES, "y", edges, SHALLOW_BINS, "holdout")
    return df, edges, {side: cells.get(side, no_cells(len(BASE_FEATURES), SHALLOW_BINS)) for side in (0, 1)}


def shallow_iteration_curve(spark: SparkSession, data_dir: str, trees: tuple[int, ...] = (1000, 3000, 6000)) -> DataFrame:
    """Holdout error of one symmetric-depth ensemble after its first so many trees."""
    _, _, cells = _shallow_cells(spark, data_dir)
    curve = predictions(cells[0], len(BASE_FEATURES), SHALLOW_BINS, list(trees), **SHALLOW_SETTINGS)
    return spark.createDataFrame([(t, int(cells[1].n.sum()), cells[1].error(curve[t])) for t in trees],
                                 "trees int, n_holdout long, holdout_rmse double")


def search_trial_log(spark: SparkSession, data_dir: str, trials: int = 6, stop_after: int = 3,
                     path: str | None = None) -> DataFrame:
    """A seeded leaf-wise search over 3 folds whose trials are appended to a
    stored table. The search stops after ``stop_after`` trials and a second
    run resumes from the table, skipping what is stored."""
    df = _labelled_base(spark, data_dir).withColumn("fold", fold_of(F.col("id"), 3, SEED))
    df = stored(df.select("id", "fold", "label", "features"), "films-folds")
    path = path or new_work_path(spark, "trials-leafwise")

    def make(p):
        return BOOSTERS["leafwise"](p, SEED)
    run_search(spark, df, "leafwise", make, LEAFWISE_SPACE, stop_after, [0, 1, 2], path, SEED)
    found = run_search(spark, df, "leafwise", make, LEAFWISE_SPACE, trials, [0, 1, 2], path, SEED)
    return mark_best(found).select("model", "trial", "params", "fold", "loss", "is_best")


def best_of_restarts(spark: SparkSession, data_dir: str, restarts: int = 10, rel_tol: float = 1e-9) -> DataFrame:
    """Ten seeded fits on one 86/14 split; the lowest validation RMSE wins,
    and a later fit replaces the kept one only when clearly lower."""
    df = stored(_labelled_base(spark, data_dir).withColumn("valid", holdout_flag(F.col("id"), 0.14, SEED)), "films-restarts")
    fit_rows, valid_rows = df.where(F.col("valid") == 0), df.where(F.col("valid") == 1)
    params = dict(LEAFWISE_SETTINGS, subsample=0.8, colsample_bytree=0.8)

    def restart_rmse(r: int) -> float:
        model = leafwise_booster(params, SEED + r).fit(fit_rows)
        pred = model.transform(valid_rows)
        return float(pred.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0])

    errs = parallel_map(restart_rmse, list(range(restarts)), workers=restarts)
    rows, kept = [], None
    for r, err in enumerate(errs):
        if kept is None or (err < rows[kept][2] and abs(err - rows[kept][2]) > rel_tol * abs(rows[kept][2])):
            kept = r
        rows.append([r, SEED + r, err])
    out = [(r, s, e, int(r == kept)) for r, s, e in rows]
    return spark.createDataFrame(out, "restart int, seed long, valid_rmse double, chosen int")


def permutation_importance_table(model, df: DataFrame, features: list[str], repeats: int = 5,
                                 seed: int = SEED) -> DataFrame:
    """Mean and population spread of the R² lost when each feature column is shuffled over all rows."""
    rows = df.select("id", "label", F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    lost = shuffled_importance(model, rows, list(range(len(features))), repeats, seed)
    return lost.select(F.get(F.lit(features), F.col("place")).alias("feature"), "mean", "std")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of the base features and a seeded noise column for a boosted
    regressor fitted on all training films."""
    df, _ = base_features(spark, data_dir)
    feats = BASE_FEATURES + ["x_noise"]
    df = df.withColumn("x_noise", seeded_uniform(F.col("id"), SEED, "noise")).withColumn("label", F.col("y"))
    df = df.select("id", "label", *feats).cache()
    # No row sampling, so the fit and the importances do not depend on partitioning.
    model = regularized_booster(dict(REGULARIZED_SETTINGS, subsample=1.0), SEED).fit(assembled(df, feats))
    return permutation_importance_table(model, df, feats)


def out_of_fold_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each training film scored by the fold model that never saw it, each test
    film by the mean of the k fold models; per-fold errors are logged and the
    out-of-fold table is stored."""
    train, means = base_features(spark, data_dir)
    test, _ = base_features(spark, data_dir, splits=("test",), means=means)
    train = train.withColumn("fold", fold_of(F.col("id"), k, SEED)).withColumn("label", F.col("y"))
    test = test.withColumn("fold", F.lit(None).cast("int")).withColumn("label", F.lit(None).cast("double"))
    cols = ["id", "split", "fold", "label", *BASE_FEATURES]
    data = assembled(train.select(*cols).unionByName(test.select(*cols))).cache()
    est = LinearRegression(featuresCol="features", labelCol="label", solver="normal")
    oof, report = oof_predict(data, est, list(range(k)))
    for r in report:
        log.info("fold %(fold)s train_rmse=%(train_rmse).4f valid_rmse=%(valid_rmse).4f", r)
    base = new_work_path(spark, "oof-linear")
    spark.createDataFrame(
        [(r["fold"], r["train_rmse"], r["valid_rmse"]) for r in report],
        "fold int, train_rmse double, valid_rmse double",
    ).write.parquet(f"{base}/fold_errors")
    return write_stack(oof, f"{base}/predictions")


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """A booster on all base features against the same booster on the
    features with positive permutation importance, on one seeded 70/30
    holdout and by 10-fold CV inside the 70% part."""
    df = _labelled_base(spark, data_dir).withColumn("holdout", holdout_flag(F.col("id"), 0.3, SEED))
    df = stored(df.withColumn("fold", fold_of(F.col("id"), 10, SEED)), "films-holdout")
    fit_part, hold = df.where(F.col("holdout") == 0), df.where(F.col("holdout") == 1)
    params = REGULARIZED_SETTINGS
    full = regularized_booster(params, SEED).fit(fit_part)
    imp = permutation_importance_table(full, fit_part.select("id", "label", *BASE_FEATURES), BASE_FEATURES)
    selected = [r["feature"] for r in imp.collect() if r["mean"] > 0] or BASE_FEATURES
    rows = []
    for variant, feats in (("all", BASE_FEATURES), ("selected", sorted(selected, key=BASE_FEATURES.index))):
        est = regularized_booster(params, SEED)
        part = assembled(fit_part.drop("features"), feats)
        model = est.fit(part)
        h = model.transform(assembled(hold.drop("features"), feats))
        hold_rmse = h.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]
        mses = [v for v in parallel_map(lambda f: fold_mse(est, part, f), list(range(10)), workers=10)
                if v is not None]
        rows.append((variant, h.count(), float(hold_rmse), float(np.mean(mses))))
    return spark.createDataFrame(rows, "variant string, n_holdout long, holdout_rmse double, cv_mse double")
