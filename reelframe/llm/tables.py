"""Tables that a job writes for itself in the shared folder.

Writing a step's result cuts its lineage: an executor lost later costs a read,
not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import new_work_path


class Workspace:
    """Step results of one run. Only tables written through it can be dropped by it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_path(spark, name)
        self.made: list[str] = []

    def store(self, df: DataFrame, step: str) -> DataFrame:
        path = f"{self.path}/{len(self.made)}-{step}"
        df.write.parquet(path)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *steps: str) -> None:
        """Remove the tables of these steps, once nothing reads them any more."""
        jvm = self.spark.sparkContext._jvm
        for path in [p for p in self.made if p.rpartition("-")[2] in steps]:
            place = jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def unused_name(name: str, df: DataFrame) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id, the same in every run; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
