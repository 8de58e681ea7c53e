import math

import pytest
from pyspark.sql import functions as F

from reelframe.plans import deliveries, recipes


def test_names_describe_the_feature_array(spark, sf01):
    state, prepared = recipes.fit_recipe(spark, sf01, "log")
    assert state.features == sorted(state.features)
    genre = next(f for f in state.features if f.startswith("genres=")).removeprefix("genres=")
    rows = recipes.apply_recipe(state, prepared, keep=("tok_genres", "homepage")).collect()
    for r in rows:
        x = dict(zip(state.features, r.x, strict=True))
        assert x[f"genres={genre}"] == (genre in r.tok_genres)
        assert x["homepage"] == r.homepage


def test_a_film_scores_the_same_alone(spark, sf01, tmp_path):
    path = str(tmp_path / "model")
    deliveries.store_revenue_model(spark, sf01, path)
    whole = {r.id: r.revenue for r in deliveries.score_delivery(spark, sf01, path).collect()}
    some = min(whole)
    spark.read.parquet(f"{sf01}/film_extras.parquet").write.parquet(str(tmp_path / "film_extras.parquet"))
    alone = spark.read.parquet(f"{sf01}/film_test.parquet").where(F.col("id") == some)
    alone.withColumn("original_language", F.lit("a language never seen")).unionByName(
        alone.withColumn("id", F.lit(-1).cast("long"))).write.parquet(str(tmp_path / "film_test.parquet"))
    got = {r.id: r.revenue for r in deliveries.score_delivery(spark.newSession(), str(tmp_path), path).collect()}
    assert got[-1] == pytest.approx(whole[some], rel=1e-9)
    assert all(math.isfinite(v) for v in [*whole.values(), *got.values()])


def test_budgets_are_kept_or_filled(spark, odd):
    stored = {}
    for split in ("train", "test"):
        stored |= {r.id: r.budget for r in spark.read.parquet(f"{odd}/film_{split}.parquet").collect()}
    rows = deliveries.fill_unknown_budgets(spark, odd).collect()
    assert sorted(r.id for r in rows) == sorted(stored)
    for r in rows:
        known = (stored[r.id] or 0) > 0
        assert r.filled == (not known) and 0 < r.budget < math.inf
        assert not known or r.budget == stored[r.id]
