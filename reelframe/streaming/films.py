"""Structured Streaming jobs over arriving film rows.

Both jobs read film files as a stream, drop a film that arrives again
(``dropDuplicates`` on id keeps the seen ids in the state store), and write to
a Parquet table through a checkpointed file sink. A stopped query restarted
on the same checkpoint resumes after the last committed batch: no row is
lost and none is written twice.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.lists import parse_records, record_tokens
from reelframe.operators.clean import inverse_target
from reelframe.plans.boosting import assembled
from reelframe.plans.modeling import BASE_FEATURES, base_features, raw_base_features
from reelframe.operators.clean import impute_mean
from reelframe.session import new_work_path
from reelframe.sources.films import film_schema

#: Files taken into one batch. Every batch visits all state partitions, so many small files share one.
BATCH_BYTES = 1 << 30


def file_stream_source(path: str) -> str:
    """A path the file stream source accepts for one landed file: the file's
    name as a one-match glob (a directory of landed files works as is)."""
    head, _, tail = path.rpartition("/")
    return f"{head}/{tail[:-1]}[{tail[-1]}]" if tail else path


def run_to_table(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, restarts: int = 1) -> DataFrame:
    """Drain the stream into a Parquet table; each run processes what has
    arrived and stops. Extra runs on the same checkpoint are restarts and add
    nothing already committed."""
    for _ in range(1 + restarts):
        query = (
            stream.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(out)


def stream_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on disk: seen ids are never forgotten,
    so they must not fill the executors' memory. The caller's settings stay as they are."""
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return own


def _test_stream(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    schema = film_schema([c for c in columns])
    return (
        stream_session(spark).readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(file_stream_source(f"{data_dir}/film_test.parquet"))
    )


def stream_score_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a model on the training films, then score test films
    arriving as a stream with the stored model; predictions land in a table."""
    train, means = base_features(spark, data_dir)
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal").fit(assembled(train))
    model_path = new_work_path(spark, "model-linear")
    model.write().save(model_path)
    stored = LinearRegressionModel.load(model_path)

    cols = ["id", "budget", "popularity", "runtime"]
    stream = _test_stream(spark, data_dir, cols).select(*cols).dropDuplicates(["id"])
    feats = impute_mean(raw_base_features(stream), BASE_FEATURES, means)
    scored = stored.transform(assembled(feats)).select("id", inverse_target(F.col("prediction")).alias("revenue"))
    base = new_work_path(spark, "stream-scores")
    return run_to_table(spark, scored, f"{base}/table", f"{base}/checkpoint")


def stream_genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre size and the in-vocabulary genre tokens of test films arriving as
    a stream, with the vocabulary fitted once on the training films."""
    train = spark.read.parquet(f"{data_dir}/film_train.parquet").select("genres")
    vocab_df = train.select(F.explode(record_tokens(parse_records(F.col("genres"), ["name"]), "name")).alias("t")).distinct()
    vocab = sorted(r[0] for r in vocab_df.collect())
    vocab_arr = F.array(*[F.lit(t) for t in vocab]) if vocab else F.array().cast("array<string>")

    stream = _test_stream(spark, data_dir, ["id", "genres"]).select("id", "genres").dropDuplicates(["id"])
    recs = parse_records(F.col("genres"), ["name"])
    tokens = F.coalesce(record_tokens(recs, "name"), F.array().cast("array<string>"))
    out = stream.select(
        "id",
        F.when(recs.isNotNull(), F.size(recs)).alias("genres_size"),
        F.array_sort(F.array_distinct(F.array_intersect(tokens, vocab_arr))).alias("genres_tokens"),
    )
    base = new_work_path(spark, "stream-genres")
    return run_to_table(spark, out, f"{base}/table", f"{base}/checkpoint")
