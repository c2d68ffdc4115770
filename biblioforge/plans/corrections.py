"""Corrections of stored works whose metadata the source has changed since they were loaded."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioforge.functions.dates import real_date
from biblioforge.functions.text import clean_text, normalize_doi, unicode_strip
from biblioforge.operators import clean

PLACEHOLDERS = {"title": clean.TITLE_MISSING, "journal": clean.JOURNAL_MISSING, "publisher": clean.PUBLISHER_MISSING}
FIELDS = ("title", "authors", "published_date", "journal", "publisher")


def _present(text: Column, field: str) -> Column:
    """The text, or null where it stands for a missing value."""
    return F.when((text != "") & (text != PLACEHOLDERS.get(field, "")), text)


def _stored_texts(works: DataFrame) -> DataFrame:
    """Works with their values as the cleaning path writes them."""
    names = F.filter(F.transform("authors", lambda name: unicode_strip(name)), lambda name: name != "")
    texts = {field: clean_text(field) for field in PLACEHOLDERS}
    texts["authors"] = clean.clean_author_text(F.array_join(names, clean.AUTHOR_SEPARATOR))
    texts["published_date"] = F.date_format("published_date", "yyyy-MM-dd")
    return works.select("id", "loaded_at", normalize_doi("doi").alias("doi"),
                        F.struct(*[_present(texts[f], f).alias(f) for f in FIELDS]).alias("old")).filter(F.col("doi") != "")


def works_corrections(works: DataFrame, records: DataFrame) -> DataFrame:
    """One row per work and field whose value differs in the last record fetched after the work was loaded.

    Works and records match by normalized DOI, and each work under a DOI is
    corrected. White space makes no difference. What the source doesn't say
    corrects nothing; what a work lacks is filled, with a null ``old_value``.
    """
    flat = clean.flatten_records(records).filter(F.col("doi") != "")
    new = {field: _present(F.col(field), field) for field in FIELDS}
    new["published_date"] = F.when(real_date("published_date").isNotNull(), F.col("published_date"))
    # If any record is later than a work, the DOI's last one is: copies are folded to it before the shuffle.
    latest = flat.groupBy("doi").agg(
        F.max_by(F.struct(*[new[f].alias(f) for f in FIELDS]), F.struct(*clean.ORDER_KEYS)).alias("new"),
        F.max("run_ts").alias("source_run_ts"))
    pairs = _stored_texts(works).join(latest, "doi").filter(F.col("source_run_ts") > F.col("loaded_at"))
    compared = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"),
                                  F.col(f"new.{f}").alias("new_value")) for f in FIELDS])
    return pairs.select("id", F.explode(compared).alias("c"), "source_run_ts").select("id", "c.*", "source_run_ts").filter(
        F.col("new_value").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))


def apply_corrections(works: DataFrame, corrections: DataFrame) -> DataFrame:
    """The works with their corrected values, all other values and columns as they are."""
    by_work = corrections.groupBy("id").agg(*[
        F.max(F.when(F.col("field") == f, F.col("new_value"))).alias(f"new_{f}") for f in FIELDS])
    typed = {f: F.col(f"new_{f}") for f in FIELDS}
    typed["authors"] = F.split("new_authors", clean.AUTHOR_SEPARATOR)
    typed["published_date"] = real_date("new_published_date")
    joined = works.join(by_work, "id", "left")
    return joined.select(*[F.coalesce(typed[c], F.col(c)).alias(c) if c in FIELDS else F.col(c) for c in works.columns])


@dataclass
class CorrectedWorks:
    corrections: DataFrame
    works: DataFrame


def corrections_job(works: DataFrame, records: DataFrame, out_root: str) -> CorrectedWorks:
    """Write the list of corrections and a corrected copy of the works table under ``out_root``.

    The stored table stays as it is: readers switch to the copy once it is complete.
    """
    spark = works.sparkSession
    listed, corrected = os.path.join(out_root, "corrections"), os.path.join(out_root, "works")
    works_corrections(works, records).write.parquet(listed)
    corrections = spark.read.parquet(listed)
    apply_corrections(works, corrections).write.parquet(corrected)
    return CorrectedWorks(corrections, spark.read.parquet(corrected))
