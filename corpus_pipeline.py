"""From raw documents to training tokens.

Documents of poor quality go, one of each group of near-duplicates stays,
secrets are masked, sources are mixed to their target weights, and the result is
encoded. Every stage is written as Parquet before the next one reads it, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import byte_pairs, mixing, near_duplicates, quality_model, secrets, tables


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, finds good."""
    model = quality_model.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    name = tables.unused_name("quality_score", docs)
    return quality_model.score(docs, model, name).where(F.col(name) >= 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return near_duplicates.keep_one_of_each(docs, width=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets give way to a mask; n_chars follows the text."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the byte at which each token starts."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    ws = tables.Workspace(spark, "corpus")
    docs, before = tables.documents(spark, data_dir), None
    for name, stage in STAGES:
        docs = ws.store(stage(spark, docs, data_dir), name)
        if before:
            ws.drop(before)
        before = name
    return docs
