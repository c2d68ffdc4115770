"""From raw documents to packed training sequences.

``run(spark, folder)`` applies ``STAGES`` in order to the folder's documents.
Each stage takes (spark, docs, folder) and returns a DataFrame; what it
returns is written as Parquet and read again as the next stage's documents.
All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from biblioforge.llm import decontamination, exact_dedup, jaccard_join, packing, quality
from biblioforge.llm.storage import documents, read
from biblioforge.session import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier learned from the folder's labels doesn't reject."""
    return quality.good_documents(docs, read(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by sharing four fifths of their five-word shingles."""
    return jaccard_join.without_near_copies(docs, k=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return decontamination.clean_documents(docs, read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the tokenized documents with their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
