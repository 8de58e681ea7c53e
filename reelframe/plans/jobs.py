"""End-to-end revenue jobs: features, fits, searches, ensembles, predictions."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.clean import inverse_target
from reelframe.operators.search import fold_mse, parallel_map, params_from_text, run_search
from reelframe.operators.splits import fold_of
from reelframe.operators.trees import leafwise_booster, regularized_booster
from reelframe.plans.boosting import LEAFWISE_SPACE
from reelframe.plans.modeling import SEED
from reelframe.plans.recipes import film_feature_table
from reelframe.session import new_work_path, shared_dir
from reelframe.sources.store import best_trials, read_predictions_csv, save_model, write_predictions_csv

# L1 penalties that the entry job chooses from by cross-validation.
ENTRY_ALPHAS = (0.01, 0.03, 0.06, 0.12)


def assemble(df: DataFrame, out: str = "features") -> DataFrame:
    """The feature array ``x`` as an ML vector column."""
    return df.withColumn(out, array_to_vector(F.col("x")))


def lasso_estimator(alpha: float, fit_intercept: bool = True, normalize: bool = False) -> LinearRegression:
    """L1 least squares minimising (1/2n)·Σ(y - c - x·b)² + alpha·Σ|b_j|.

    ``normalize`` scales features by their spread inside the solver, as a
    normalising Lasso does; coefficients come back on the original scale.
    """
    return LinearRegression(
        featuresCol="features", labelCol="label", regParam=alpha, elasticNetParam=1.0,
        standardization=normalize, fitIntercept=fit_intercept, maxIter=200, tol=1e-8,
    )


def choose_alpha(train: DataFrame, alphas: tuple[float, ...] = ENTRY_ALPHAS, k: int = 5) -> float:
    """The penalty with the least squared error over k seeded folds; a tie goes to the larger one."""
    folded = train.withColumn("fold", fold_of(F.col("id"), k, SEED)).cache()
    pairs = [(a, f) for a in alphas for f in range(k)]
    errors = parallel_map(lambda p: fold_mse(lasso_estimator(p[0]), folded, p[1]), pairs, workers=8)
    folded.unpersist()
    total = {a: sum(e for (b, _), e in zip(pairs, errors) if b == a and e is not None) for a in alphas}
    return min(alphas, key=lambda a: (total[a], -a))


def entry_model(spark: SparkSession, data_dir: str) -> tuple[LinearRegressionModel, DataFrame, list[str]]:
    """The L1 model behind ``predict_test_revenue``, its feature table and the features' names."""
    table, state = film_feature_table(spark, data_dir, "log")
    data = assemble(table).select("id", "split", "label", "features")
    train = data.where(F.col("split") == "train")
    return lasso_estimator(choose_alpha(train)).fit(train), data, state.features


def predict_test_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every unlabelled film: the default recipe's features (side
    ratings joined, fitted over both splits, scaled to [0, 1]), an L1 model on
    ln(1 + revenue) fitted on the training films, exp(pred) - 1 on the test
    films. The penalty is chosen by cross-validation on the training films.
    List cells that are no valid list count as empty; the recipe's state says
    how many there were."""
    model, data, _ = entry_model(spark, data_dir)
    return predicted_revenue(model, data)


def explain_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered each test film's prediction by
    ``predict_test_revenue``, on the log scale, against a film whose feature is
    the mean of the training films. Features without effect have no row."""
    model, data, names = entry_model(spark, data_dir)
    means = data.where((F.col("split") == "train") & F.col("label").isNotNull()).agg(Summarizer.mean(F.col("features"))).first()[0]
    used = F.array(*[F.struct(F.lit(i + 1).alias("place"), F.lit(names[i]).alias("feature"), F.lit(float(w)).alias("weight"), F.lit(float(means[i])).alias("mean"))
                     for i, w in enumerate(model.coefficients.toArray()) if w]).cast("array<struct<place:int,feature:string,weight:double,mean:double>>")
    films = data.where(F.col("split") == "test").select("id", vector_to_array("features").alias("x"), F.explode(used).alias("u"))
    return films.select("id", "u.feature", (F.col("u.weight") * (F.element_at("x", F.col("u.place")) - F.col("u.mean"))).alias("contribution")).where("contribution != 0")


# The L1 search space: 12 log-spaced penalties, intercept, normalisation.
LASSO_SPACE = {
    "alpha": ("log_grid", 1e-2, 1e3, 12),
    "fit_intercept": ("choice", [True, False]),
    "normalize": ("choice", [True, False]),
}


# The regularised booster's search space, without the leaf penalties that Spark's trees lack.
REGULARIZED_SPACE = {
    "gamma": ("uniform", 0.05, 0.9),
    "max_depth": ("int", 3, 25),
    "learning_rate": ("uniform", 0.01, 0.30),
    "min_child_weight": ("int", 1, 9),
    "subsample": ("uniform", 0.6, 1.0),
    "colsample_bytree": ("uniform", 0.6, 1.0),
    "n_estimators": ("int", 50, 300),
}


def search_path(spark: SparkSession, name: str, train: DataFrame, k: int) -> str:
    """A stable trial-table path per search, training labels and fold count, so that a
    restarted search finds its trials and a search on other films starts anew."""
    seen = train.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "label"))).first()
    key = hashlib.md5(repr((*seen, k)).encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/searches/{name}-{key}"


def search_and_predict(data: DataFrame, name: str, make: Callable[[dict], Estimator], space: dict,
                       trials: int, k: int, path: str | None = None) -> DataFrame:
    """Search settings by k-fold CV loss on ``data`` (id, split, label, features),
    resuming from stored trials; refit the winner on all training films, save
    it, and write test predictions as CSV with header id,revenue."""
    spark = data.sparkSession
    data = data.withColumn("fold", fold_of(F.col("id"), k, SEED)).cache()
    train = data.where(F.col("split") == "train")
    path = path or search_path(spark, name, train, k)
    stored = run_search(spark, train, name, make, space, trials, list(range(k)), path, SEED)
    model = make(params_from_text(best_trials(stored).first()["params"])).fit(train)
    kept = new_work_path(spark, f"winner-{name}")
    save_model(model, f"{kept}/model")
    out = write_predictions_csv(predicted_revenue(model, data), f"{kept}/predictions")
    data.unpersist()
    return read_predictions_csv(spark, out)


def predicted_revenue(model, data: DataFrame) -> DataFrame:
    """(id, revenue) of the test films in ``data`` by a model of ln(1 + revenue)."""
    return model.transform(data.where(F.col("split") == "test")).select(
        "id", inverse_target(F.col("prediction")).alias("revenue"))


def tuned_revenue(spark: SparkSession, data_dir: str, name: str, make: Callable[[dict], Estimator], space: dict,
                  trials: int, k: int, path: str | None = None) -> DataFrame:
    """``search_and_predict`` on the default recipe's features."""
    table, _ = film_feature_table(spark, data_dir, "log")
    data = assemble(table).select("id", "split", "label", "features")
    return search_and_predict(data, name, make, space, trials, k, path)


def tune_lasso_revenue(spark: SparkSession, data_dir: str, trials: int = 8, k: int = 10,
                       path: str | None = None) -> DataFrame:
    """Test revenue from the best L1 settings found."""
    def make(p):
        return lasso_estimator(p["alpha"], p["fit_intercept"], p["normalize"])
    return tuned_revenue(spark, data_dir, "lasso", make, LASSO_SPACE, trials, k, path)


def tune_leafwise_booster(spark: SparkSession, data_dir: str, trials: int = 2, k: int = 10,
                          path: str | None = None) -> DataFrame:
    """Test revenue from the best leaf-wise booster settings found."""
    return tuned_revenue(spark, data_dir, "leafwise", leafwise_booster, LEAFWISE_SPACE, trials, k, path)


def tune_regularized_booster(spark: SparkSession, data_dir: str, trials: int = 2, k: int = 10,
                             path: str | None = None) -> DataFrame:
    """Test revenue from the best regularised booster settings found."""
    return tuned_revenue(spark, data_dir, "regularized", regularized_booster, REGULARIZED_SPACE, trials, k, path)
