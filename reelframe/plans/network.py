"""The feed-forward network on the base revenue features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.numeric import seeded_uniform
from reelframe.operators.encode import fit_ranges, min_max_scale
from reelframe.operators.network import NetworkSettings, predict_network, train_network
from reelframe.operators.splits import holdout_flag
from reelframe.plans.modeling import BASE_FEATURES, SEED, base_features
from reelframe.sources.store import stored

# Settings inside the network space: one hidden layer of 300 units.
MLP_SETTINGS = NetworkSettings(hidden=(300,), dropout=0.1, learning_rate=1.8e-3, patience=6, seed=SEED)


def mlp_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network on a seeded 70% of the training films (15% of it the
    validation part for early stopping) and score the held-out 30%."""
    df, _ = base_features(spark, data_dir)
    df = min_max_scale(df, BASE_FEATURES, fit_ranges(df, BASE_FEATURES))
    df = df.withColumn("holdout", holdout_flag(F.col("id"), 0.3, SEED)).withColumn(
        "part", F.when(seeded_uniform(F.col("id"), SEED, "valid") < 0.15, "valid").otherwise("fit"))
    df = stored(df.withColumn("x", F.array(*[F.col(c) for c in BASE_FEATURES])).select("id", "y", "x", "part", "holdout"), "films-network")
    ws = train_network(df.where(F.col("holdout") == 0), "x", "y", "part", MLP_SETTINGS)
    return predict_network(df.where(F.col("holdout") == 1), ws, "x", ["id", "y"])
