from pyspark import TaskContext
from pyspark.sql import functions as F

from reelframe.sources.store import read_predictions_csv, write_predictions_csv


def test_rows_of_a_single_file_are_made_by_many_tasks(spark, tmp_path):
    task = F.udf(lambda _: float(TaskContext.get().partitionId()), "double")
    made = spark.range(0, 40, 1, 4).select("id", task("id").alias("revenue"))
    path = write_predictions_csv(made, str(tmp_path / "predictions"))
    assert len(list((tmp_path / "predictions").glob("*.csv"))) == 1
    assert {(r.id, r.revenue) for r in read_predictions_csv(spark, path).collect()} == {(i, float(i // 10)) for i in range(40)}
