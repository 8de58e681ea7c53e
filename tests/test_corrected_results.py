import math

import pytest
from pyspark.sql import functions as F

from reelframe.functions.dates import parse_mixed_date, parse_short_date
from reelframe.operators.clean import log_transform
from reelframe.operators.profile import choose_transform, skew_profile
from reelframe.operators.splits import holdout_flag
from reelframe.plans import jobs, lists, recipes
from reelframe.sources.films import films


def test_missing_and_broken_lists_have_no_log_size(spark):
    df = spark.createDataFrame([(1, None), (2, "[{'name'"), (3, "[]"), (4, "[{'name': 'a'}, {'name': 'b'}]")], "id int, cast string")
    got = {r.id: r.cast_ln for r in log_transform(df, {"cast": "ln_size"}).collect()}
    assert got == {1: None, 2: None, 3: 0.0, 4: pytest.approx(math.log(2))}


def test_a_date_ends_with_its_text(spark):
    df = spark.createDataFrame([("1/2/19\n",), ("2001/1/2\n",)], "d string")
    assert df.where(parse_short_date(F.col("d")).isNotNull() | parse_mixed_date(F.col("d")).isNotNull()).count() == 0


def test_a_column_without_values_keeps_its_rows(spark):
    long = spark.createDataFrame([("a", None), ("b", 1.0), ("b", 2.0), ("b", 9.0)], "column_name string, x double")
    profile = skew_profile(long, ["none", "ln"])
    assert {(r.column_name, r.transform, r.n) for r in profile.collect()} == {(c, t, n) for c, n in (("a", 0), ("b", 3)) for t in ("none", "ln")}
    assert {r.column_name: r.transform is None for r in choose_transform(profile, ["none", "ln"]).collect()} == {"a": True, "b": False}


def test_features_fill_before_they_log(spark, sf01):
    table, state = recipes.film_feature_table(spark, sf01, "log")
    rows = {r.id: r.x for r in table.collect()}
    assert {len(x) for x in rows.values()} == {len(state.features)} and all(0 <= v <= 1 for x in rows.values() for v in x)
    failed = {r.column_name: r.failed for r in lists.film_list_parse_failures(spark, sf01).collect()}
    assert state.unparsed == {c: failed[c] for c in state.unparsed}
    raw = {r.id: r.popularity for r in films(spark, sf01, ["popularity"]).collect()}
    mean = sum(v for v in raw.values() if v is not None) / sum(v is not None for v in raw.values())
    logs = {i: math.log1p(mean if v is None else v) for i, v in raw.items()}
    lo, hi = min(logs.values()), max(logs.values())
    at = state.features.index("popularity")
    assert all(math.isclose(x[at], (logs[i] - lo) / (hi - lo), abs_tol=1e-9) for i, x in rows.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_predictions_beat_the_mean_on_held_out_films(spark, sf01, seed):
    table, _ = recipes.film_feature_table(spark, sf01, "log")
    data = jobs.assemble(table).where("split = 'train'").withColumn("held", holdout_flag(F.col("id"), 0.3, seed)).cache()
    train, held = data.where("held = 0"), data.where("held = 1")
    model = jobs.lasso_estimator(jobs.choose_alpha(train)).fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    row = model.transform(held).agg(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)), F.avg(F.pow(F.col("label") - mean, 2))).first()
    assert math.sqrt(row[0] / row[1]) < 0.9
