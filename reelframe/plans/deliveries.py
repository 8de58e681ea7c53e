"""Jobs that apply a fitted recipe elsewhere: scoring later deliveries of films
with stored state, and filling budgets that the catalogue does not know."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.numeric import log1p_safe
from reelframe.plans.jobs import assemble, choose_alpha, lasso_estimator, predicted_revenue
from reelframe.plans.recipes import apply_recipe, fit_recipe, load_recipe, prepare, save_recipe
from reelframe.session import new_work_path
from reelframe.sources.store import read_predictions_csv, save_model, write_predictions_csv


def store_revenue_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the default recipe and an L1 model of ln(1 + revenue) on the training
    films alone, and store both below ``path``, which must be free."""
    state, prepared = fit_recipe(spark, data_dir, "log", splits=("train",))
    train = assemble(apply_recipe(state, prepared)).select("id", "label", "features")
    save_recipe(spark, state, f"{path}/recipe")
    save_model(lasso_estimator(choose_alpha(train)).fit(train), f"{path}/model")


def score_delivery(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """(id, revenue) of the test films by what is stored below ``path``.

    Nothing is fitted: fill values, vocabularies and ranges are the stored ones,
    tokens and languages they do not know are ignored, and scaled values may
    leave [0, 1]. A film's revenue does not depend on the others delivered."""
    state = load_recipe(spark, f"{path}/recipe")
    model = LinearRegressionModel.read().session(spark).load(f"{path}/model")
    prepared, _ = prepare(spark, data_dir, state.preset, state.modes, splits=("test",))
    return predicted_revenue(model, assemble(apply_recipe(state, prepared)))


def score_new_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the test films, scored in a new session from the stored recipe and model."""
    path = new_work_path(spark, "revenue-model")
    store_revenue_model(spark, data_dir, path)
    scored = score_delivery(spark.newSession(), data_dir, path)
    return read_predictions_csv(spark, write_predictions_csv(scored, f"{path}/predictions"))


def fill_unknown_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's budget, with unknown ones (null or not above 0) predicted.

    An L1 model of ln(1 + budget) learns from all films with a known budget, on
    the default recipe's features without the budget; revenue is never used.
    Predictions stay within the range of known budgets, so all are above 0."""
    state, prepared = fit_recipe(spark, data_dir, "log")
    place = state.features.index("budget")
    table = apply_recipe(state, prepared, keep=("budget",)).withColumn("x", F.filter("x", lambda v, i: i != place))
    known = F.coalesce(F.col("budget") > 0, F.lit(False))
    data = assemble(table).select(
        "id", "split", "budget", known.alias("known"), log1p_safe(F.col("budget")).alias("label"), "features").cache()
    learn = data.where("known")
    least, most = learn.agg(F.min("label"), F.max("label")).first()
    model = lasso_estimator(choose_alpha(learn)).fit(learn)
    guess = F.expm1(F.greatest(F.least("prediction", F.lit(most)), F.lit(least)))
    return model.transform(data).select(
        "id", "split", F.when(F.col("known"), F.col("budget")).otherwise(guess).alias("budget"),
        (~F.col("known")).cast("int").alias("filled"))
