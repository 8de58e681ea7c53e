import os

import pytest

from reelframe.streaming import films
from reelframe.streaming.films import run_to_table, stream_session


def test_a_stopped_stream_goes_on_where_it_was(spark, tmp_path):
    arrived, out, checkpoint = (str(tmp_path / p) for p in ("arrived", "out", "checkpoint"))

    def deliver(*ids):
        spark.createDataFrame([(i,) for i in ids], "id long").coalesce(1).write.mode("append").parquet(arrived)

    def drain():
        stream = stream_session(spark).readStream.schema("id long").parquet(arrived).dropDuplicates(["id"])
        return sorted(r.id for r in run_to_table(spark, stream, out, checkpoint, restarts=0).collect())

    deliver(1, 2, 2)
    assert drain() == [1, 2]
    deliver(2, 3)
    assert drain() == [1, 2, 3]
    assert drain() == [1, 2, 3]


@pytest.mark.parametrize("job", [films.stream_score_films, films.stream_genre_features])
def test_small_files_share_a_batch(spark, sf01, tmp_path, monkeypatch, job):
    spark.read.parquet(f"{sf01}/film_train.parquet").write.parquet(f"{tmp_path}/film_train.parquet")
    test = spark.read.parquet(f"{sf01}/film_test.parquet")
    test.repartition(3).write.parquet(f"{tmp_path}/film_test.parquet")
    monkeypatch.setattr(films, "new_work_path", lambda spark, name: f"{tmp_path}/{name}")
    assert job(spark, str(tmp_path)).count() == test.select("id").distinct().count()
    [base] = [p for p in os.listdir(tmp_path) if p.startswith("stream-")]
    assert [c for c in os.listdir(tmp_path / base / "checkpoint" / "commits") if c.isdigit()] == ["0"]
