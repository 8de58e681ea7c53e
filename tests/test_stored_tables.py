from reelframe.sources.store import stored


def test_small_tables_are_read_in_few_tasks(spark):
    df = spark.range(0, 1000, 1, 200).selectExpr("id", "id % 7 AS label")
    kept = stored(df, "small")
    assert sorted(map(tuple, kept.collect())) == [(i, i % 7) for i in range(1000)]
    assert kept.rdd.getNumPartitions() < 200
