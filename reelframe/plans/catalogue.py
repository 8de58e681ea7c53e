"""The film catalogue as one typed table for others to query.

Cells are patched, dates and lists are read, and text that cannot be read is set
aside with the film and column it came from, so that it can be corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.dates import parse_mixed_date
from reelframe.functions.lists import parse_records, record_tokens
from reelframe.operators.tables import patch_values
from reelframe.plans.lists import REPORTED_LISTS
from reelframe.session import new_work_path
from reelframe.sources.films import FILM_COLUMNS, FILM_TYPES, cell_patches, films


def write_catalogue(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``<path>/films`` and ``<path>/unreadable`` and return both, read back.

    Films hold one row per id, with the names of their unreadable columns and the
    text of these cells beside them. The second table lists the same cells one by
    one: id, column_name, text. It is made from the first, so no text is read twice.
    """
    texts = [c for c in FILM_COLUMNS if c not in FILM_TYPES]
    rows = patch_values(films(spark, data_dir, FILM_COLUMNS), cell_patches(spark, data_dir), texts)
    read = {c: record_tokens(parse_records(F.col(c), [f]), f) for c, f in REPORTED_LISTS.items()}
    read["release_date"] = parse_mixed_date(F.col("release_date"))
    rows = rows.withColumns({f"read_{c}": v for c, v in read.items()})
    failed = F.filter(F.array(*[
        F.when(F.col(c).isNotNull() & F.col(f"read_{c}").isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")))
        for c in FILM_COLUMNS if c in read]), lambda x: x.isNotNull())
    columns = [F.col(f"read_{c}").alias(c) if c in read else F.col(c) for c in FILM_COLUMNS if c != "id"]
    rows.select("id", "split", *columns, failed.alias("failed")).select(
        "id", "split", *[c for c in FILM_COLUMNS if c != "id"], F.col("failed.column_name").alias("unreadable"),
        F.col("failed.text").alias("unreadable_text")).write.parquet(f"{path}/films")
    typed = spark.read.parquet(f"{path}/films")
    cells = typed.select("id", F.explode(F.arrays_zip("unreadable", "unreadable_text")).alias("c"))
    cells.select("id", F.col("c.unreadable").alias("column_name"), F.col("c.unreadable_text").alias("text")).write.parquet(f"{path}/unreadable")
    return typed, spark.read.parquet(f"{path}/unreadable")


def clean_film_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed film table of both splits, written and read back."""
    typed, _ = write_catalogue(spark, data_dir, new_work_path(spark, "catalogue"))
    return typed.drop("unreadable_text")
