"""Stores that let later jobs reuse earlier work: the feature table, search
trials, out-of-fold predictions, fitted models and prediction files.

Everything lives below the shared folder named by ``spark.checkpoint.dir`` (or
a path the caller gives), so any executor can read it back after a failure and
a restarted job can resume from what is already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import new_work_path
from reelframe.sources.csv import write_csv

TRIAL_SCHEMA = "model string, trial int, params map<string,string>, fold int, loss double"


def write_features(spark: SparkSession, table: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a feature table partitioned by ``split``, replacing any earlier
    content, and return it read back, so later jobs skip recomputing features
    and a read of one split prunes the other."""
    path = path or new_work_path(spark, name)
    table.write.mode("overwrite").partitionBy("split").parquet(path)
    return read_features(spark, path)


def read_features(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df


def append_trials(spark: SparkSession, rows: list[tuple], path: str) -> None:
    """Append finished trials ``(model, trial, params, fold, loss)`` to the
    trial table; each call is one atomic Parquet write."""
    if rows:
        spark.createDataFrame(rows, TRIAL_SCHEMA).write.mode("append").parquet(path)


def read_trials(spark: SparkSession, path: str) -> DataFrame:
    """The stored trials, or an empty table when none exist yet."""
    try:
        return spark.read.schema(TRIAL_SCHEMA).parquet(path)
    except Exception as err:  # a search that has not stored a trial yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], TRIAL_SCHEMA)
        raise


def best_trials(trials: DataFrame) -> DataFrame:
    """Per model, the trial with the lowest mean loss over its folds; the
    earliest trial wins a tie. Folds without a loss do not count."""
    per_trial = trials.groupBy("model", "trial").agg(
        F.avg("loss").alias("loss"), F.first("params").alias("params")
    ).where(F.col("loss").isNotNull())
    return per_trial.groupBy("model").agg(
        F.min_by(F.struct("trial", "params", "loss"), F.struct("loss", "trial")).alias("b")
    ).select("model", "b.trial", "b.params", "b.loss")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for jobs that go over it many times.

    A cached table keeps all partitions of its last shuffle, so each job over a
    small one starts hundreds of tasks. Files are read in tasks that fit their size.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_stack(df: DataFrame, path: str) -> DataFrame:
    """Store out-of-fold predictions and return them read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a fitted Spark ML model; refuses an occupied path unless asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def write_predictions_csv(df: DataFrame, path: str, id_col: str = "id", value_col: str = "revenue",
                          name: str = "revenue") -> str:
    """Write ``(id, <name>)`` as headered CSV text with full-precision doubles.

    Doubles are printed with Java's shortest round-trip form, so reading the
    file back gives the same values. The output column name is a parameter.
    One task writes the file but gets only finished rows, so scoring stays
    distributed.
    """
    out = df.select(F.col(id_col).cast("long").alias("id"), F.col(value_col).cast("double").alias(name))
    return write_csv(out.repartition(1), path, single_file=True)


def read_predictions_csv(spark: SparkSession, path: str, name: str = "revenue") -> DataFrame:
    return spark.read.option("header", True).schema(f"id long, {name} double").csv(path)
