import ast
import math

from pyspark.sql import functions as F

from reelframe.plans import catalogue, jobs
from reelframe.plans.lists import REPORTED_LISTS
from reelframe.sources.films import FILM_TYPES


def test_catalogue_keeps_every_cell(spark, odd, tmp_path):
    typed, unreadable = catalogue.write_catalogue(spark, odd, str(tmp_path / "out"))
    got = {r.id: r for r in typed.collect()}
    aside = {(r.id, r.column_name): r.text for r in unreadable.collect()}
    patches = {(r.id, r.column_name): r.value for r in spark.read.parquet(f"{odd}/cell_patches.parquet").collect() if r.value is not None}
    films = {r.id: r for t in ("train", "test") for r in spark.read.parquet(f"{odd}/film_{t}.parquet").collect()}
    assert set(got) == set(films)
    for i, film in films.items():
        bad = []
        for c in film.__fields__:
            text = patches.get((i, c), film[c]) if c not in FILM_TYPES else film[c]
            if c == "release_date":
                bad += [c] * (text is not None and got[i][c] is None)
            elif c in REPORTED_LISTS:
                try:
                    records = ast.literal_eval(text.strip(" \t"))
                    assert isinstance(records, list) and all(isinstance(r, dict) for r in records)
                    want = [str(r[REPORTED_LISTS[c]]) for r in records if r.get(REPORTED_LISTS[c]) is not None]
                except (ValueError, SyntaxError, AttributeError, AssertionError):
                    want = None
                    bad += [c] * (text is not None)
                assert got[i][c] == want
            else:
                assert got[i][c] == text
            if c in bad:
                assert aside.pop((i, c)) == text
        assert got[i].unreadable == bad
    assert not aside


def test_contributions_add_up_to_the_prediction(spark, sf01):
    revenue = {r.id: r.revenue for r in jobs.predict_test_revenue(spark, sf01).collect()}
    rows = jobs.explain_test_predictions(spark, sf01)
    assert rows.groupBy("id", "feature").count().where("count > 1").isEmpty()
    total = {r.id: r.s for r in rows.groupBy("id").agg(F.sum("contribution").alias("s")).collect()}
    base = [math.log1p(r) - total.get(i, 0.0) for i, r in revenue.items()]
    assert max(base) - min(base) < 1e-4 and len(total) > 0.9 * len(revenue)
