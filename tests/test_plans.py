from reelframe.plans import cleaning, lists, recipes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_jobs_stay_on_the_jvm(spark, sf01):
    table, _ = recipes.film_feature_table(spark, sf01, "log")
    for df in (table, lists.film_list_tokens(spark, sf01), cleaning.film_text_lengths(spark, sf01)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(cleaning.film_text_lengths(spark, sf01))
    assert "crew" not in plan and "cast" not in plan.replace("Cast", "")


def test_recipes_share_one_reading_of_the_lists(spark, odd, monkeypatch):
    alone = {p: recipes.film_feature_table(spark, odd, p)[0].orderBy("id", "split").collect() for p in ("log", "basic")}
    read = recipes.read_films(spark, odd)
    monkeypatch.setattr(recipes, "parse_records", None)
    for preset, rows in alone.items():
        assert recipes.film_feature_table(spark, odd, preset, read)[0].orderBy("id", "split").collect() == rows
