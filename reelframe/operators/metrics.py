"""Error metrics as single aggregate jobs, and an exact ROC AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.numeric import ln_positive


def regression_errors(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, MSE, RMSE, RMS ln error (offset 0), MSLE (offset 1) and R², with
    both sides on the scale they are given in. One pass: R² uses the running
    label variance, so no second job is needed for the mean."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    e2 = (p - y) * (p - y)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e2).alias("mse"),
        F.avg(F.pow(ln_positive(p) - ln_positive(y), 2)).alias("ln_mse"),
        F.avg(F.pow(F.log1p(p) - F.log1p(y), 2)).alias("msle"),
        F.var_pop(y).alias("var_y"),
    )
    return stats.select(
        F.col("n").cast("long"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.sqrt("ln_mse").alias("rmse_ln"),
        "msle",
        (F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"),
    )


def rmse(df: DataFrame, label: str, pred: str) -> float:
    """Root mean squared error, as a number."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(pred) - F.col(label), 2)))).first()[0]


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve, ties counting one half.

    Spark's evaluator with ``numBins=0`` groups equal scores and sums exact
    trapezoids over a distributed sort, which equals the pairwise definition.
    """
    counts = df.agg(F.sum(F.col(label)).alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts["n"] or not counts["p"] or counts["p"] == counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return ev.evaluate(df.select(F.col(score).cast("double"), F.col(label).cast("double")))
