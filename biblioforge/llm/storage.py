"""Reading the tables of a corpus folder, and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents")


def row_code() -> Column:
    """A hash of a document's doc_id and text; a doc_id alone may be null or stand for several texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
